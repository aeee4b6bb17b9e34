"""Exact ranks and quantiles without putting a whole group into one task.

Spark's ``percentile`` and a window ``rank()`` both gather every value of a
group in one task, which fails when one group holds a third of the data.  Here
values are first counted per distinct value (a map-side combined aggregate, so
a value repeated a billion times becomes one row).  The distinct values are cut
into ordered buckets at approximate quantile boundaries; a running sum inside
each (group, bucket) gives local positions and a running sum over the small
table of bucket totals gives each bucket's offset.  Every task sees only one
bucket's distinct values.

``value_ranks`` returns, per group and distinct value: its count, the number of
smaller values (``before``) and the mid-rank ``before + (count + 1) / 2`` --
tied values share the mean of their ranks.  ``exact_quantiles`` locates the
order statistics around ``1 + p (n - 1)`` and interpolates linearly between
them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_UNBOUNDED = Window.unboundedPreceding


def _bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2, 4 * parts)


def _ranked(df: DataFrame, value: str, by: Sequence[str], buckets: int | None):
    by = list(by)
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("_v", F.col(value).cast("double"))).checkpoint()  # read for the limits, the places and the offsets
    nb = buckets or _bucket_count(df)
    probs = [i / nb for i in range(1, nb)]
    cuts = sorted({c for c in counts.approxQuantile("_v", probs, 1.0 / (4 * nb)) if c == c})
    splits = [float("-inf")] + (cuts or [0.0]) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(counts)
    local = bucketed.withColumn(
        "_local", F.coalesce(F.sum("cnt").over(
            Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("cnt").alias("_bt"))
    offsets = (totals
               .withColumn("_off", F.coalesce(F.sum("_bt").over(
                   Window.partitionBy(*by).orderBy("_b").rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
               .withColumn("n", F.sum("_bt").over(Window.partitionBy(*by))))
    return local, offsets


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """by..., value, cnt, before, rank (mid-rank), n (group size) for every distinct non-NULL value."""
    by = list(by)
    local, offsets = _ranked(df, value, by, buckets)
    out = local.join(offsets.select(*by, "_b", "_off", "n"), [*by, "_b"])
    before = (F.col("_off") + F.col("_local")).cast("bigint")
    return out.select(*by, value, "cnt", before.alias("before"),
                      (before + (F.col("cnt") + 1) / 2.0).alias("rank"), "n")


def attach_ranks(df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """``df`` with the mid-rank of its ``value`` within its group (NULL values get NULL)."""
    ranks = value_ranks(df, value, by).select(*by, value, F.col("rank").alias(rank_col))
    return df.join(ranks, [*by, value], "left")


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (),
                    buckets: int | None = None) -> DataFrame:
    """One row per group: n and one column per named probability (linear interpolation, as numpy does).

    The p-th quantile sits at position ``1 + p (n - 1)`` of the sorted values; the values at the
    two surrounding whole positions are located first in their bucket (by the bucket offsets),
    then at their distinct value (by the running counts inside the bucket), and interpolated.
    """
    by = list(by)
    names = list(probs)
    local, offsets = _ranked(df, value, by, buckets)
    sizes = offsets.select(*by, "n").distinct()
    spec = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    pos = F.lit(1.0) + F.col("t.p") * (F.col("n") - 1)
    targets = (sizes.select(*by, "n", F.explode(spec).alias("t"))
               .select(*by, "n", F.col("t.q").alias("q"), pos.alias("pos"))
               .withColumn("k_lo", F.floor("pos").cast("bigint"))
               .withColumn("k_hi", F.least(F.col("k_lo") + 1, F.col("n")).cast("bigint"))
               .withColumn("frac", F.col("pos") - F.col("k_lo")))
    sides = F.array(F.struct(F.lit("lo").alias("side"), F.col("k_lo").alias("k")),
                    F.struct(F.lit("hi").alias("side"), F.col("k_hi").alias("k")))
    wanted = targets.select(*by, "q", F.explode(sides).alias("w")).select(*by, "q", "w.side", "w.k")
    # 1. the bucket holding each wanted position
    offs = offsets.select(*by, "_b", "_off", "_bt")
    in_bucket = (F.col("k") > F.col("_off")) & (F.col("k") <= F.col("_off") + F.col("_bt"))
    if by:
        located = wanted.join(offs, by).filter(in_bucket)
    else:
        # both sides are tiny: the wanted positions and one row per bucket
        located = wanted.join(F.broadcast(offs), in_bucket)
    # 2. the distinct value holding it inside that bucket
    rows = local.select(*by, "_b", F.col(value).cast("double").alias("_x"), "_local", "cnt")
    start = F.col("_off") + F.col("_local")
    hit = (located.select(*by, "q", "side", "k", "_b", "_off").join(rows, [*by, "_b"])
           .filter((F.col("k") > start) & (F.col("k") <= start + F.col("cnt"))))
    picked = hit.groupBy(*by, "q").agg(
        F.first(F.when(F.col("side") == "lo", F.col("_x")), ignorenulls=True).alias("x_lo"),
        F.first(F.when(F.col("side") == "hi", F.col("_x")), ignorenulls=True).alias("x_hi"))
    # 3. linear interpolation between the two order statistics
    interp = picked.join(targets.select(*by, "q", "frac"), [*by, "q"]).select(
        *by, "q", (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("x"))
    wide = interp.groupBy(*by).pivot("q", names).agg(F.first("x"))
    if by:
        return sizes.join(wide, by, "left").select(*by, "n", *names)
    return wide.select(*names)


def row_positions(df: DataFrame, order: str, chunk: int = 10_000) -> DataFrame:
    """``df``'s ``order`` values expanded to positions 1..n (ties in any order), one row per input row.

    Values repeated many times are expanded in chunks spread over tasks, so a
    value that holds a third of the rows does not generate them all in one task.
    """
    r = value_ranks(df, order)
    starts = r.select(order, "before", "cnt", F.explode(F.sequence(
        F.lit(0).cast("bigint"), ((F.col("cnt") - 1) / chunk).cast("bigint"))).alias("_c"))
    spread = starts.repartition(order, "_c")
    pos = spread.select(order, F.explode(F.sequence(
        F.col("before") + F.col("_c") * chunk + 1,
        F.least(F.col("before") + (F.col("_c") + 1) * chunk, F.col("before") + F.col("cnt")))).alias("i"))
    return pos
