"""Resampling: Poisson bootstrap intervals, sampling distributions and permutation tests.

Random draws depend on (row key or value, replicate, seed) alone, so a run gives the same
answer however the data is partitioned and after any task retry.  The
bootstrap weighs each row by a Poisson(1) number in every replicate.  The weights of equal values add up to
one Poisson number, whose mean is how often the value occurs, so the work grows with distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranks import exact_quantiles, value_ranks
from .describe import order_values

_UNIT = float(2 ** 53)


def uniform_hash(*cols: Column) -> Column:
    """A uniform draw in [0, 1) that is a pure function of its inputs."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def resampled(replicates: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns batches of (channel, value, times, key) into each channel's weight and weighted sum in every replicate."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for channel, value, times, key in batch.itertuples(index=False):
                weights = np.random.default_rng([seed, key]).poisson(times, replicates)
                total = sums.setdefault(channel, np.zeros((2, replicates)))
                total[0] += weights
                total[1] += weights * value
        for channel, (weights, total) in sums.items():
            yield pd.DataFrame({"channel": channel, "r": np.arange(replicates), "n_w": weights, "sw": total})

    return draw


def bootstrap_interval(spark: SparkSession, data_dir: str, replicates: int = 1000, confidence: float = 0.95,
                       seed: int = 17) -> DataFrame:
    """Percentile bootstrap interval of the mean order value per channel."""
    v = order_values(spark, data_dir).select("order_id", "channel", "value")
    exact = v.groupBy("channel").agg(F.count("value").alias("n"), F.avg("value").alias("sample_mean"),
                                     (F.stddev_samp("value") / F.sqrt(F.count("value"))).alias("se"))
    values = v.groupBy("channel", "value").agg(F.count(F.lit(1)).alias("times"))
    keyed = values.withColumn("key", F.shiftrightunsigned(F.xxhash64("channel", "value"), 1))
    boot = (keyed.mapInPandas(resampled(replicates, seed), "channel string, r int, n_w double, sw double").groupBy("channel", "r")
            .agg(F.sum("sw").alias("sw"), F.sum("n_w").alias("n_w"))
            .filter(F.col("n_w") > 0).select("channel", "r", (F.col("sw") / F.col("n_w")).alias("m")))
    tail = (1 - confidence) / 2
    q = exact_quantiles(boot, "m", {"lower": tail, "upper": 1 - tail}, ["channel"]).drop("n")
    mean = boot.groupBy("channel").agg(F.avg("m").alias("boot_mean"))
    return exact.join(mean, "channel").join(q, "channel").select(
        "channel", "n", "sample_mean", "se", "boot_mean", "lower", "upper")


def sampling_distribution(spark: SparkSession, data_dir: str, samples: int = 1000, size: int = 50,
                          seed: int = 23) -> DataFrame:
    """Means of many seeded samples of ``size`` orders drawn with replacement, against theory."""
    v = order_values(spark, data_dir).select("order_id", "value")
    pop = v.agg(F.count("value").alias("n"), F.avg("value").alias("m"), F.stddev_pop("value").alias("sd")).first()
    n = pop["n"]
    if not n:
        return spark.createDataFrame([], "population_mean double, population_sd double, mean_of_means double, "
                                         "sd_of_means double, lower double, upper double, expected_se double")
    indexed = value_ranks(v, "order_id").select("order_id", (F.col("before") + 1).alias("idx")).join(v, "order_id")
    draws = spark.range(samples * size).select(
        (F.col("id") / size).cast("bigint").alias("sample"),
        (F.floor(uniform_hash(F.col("id"), F.lit(seed)) * n) + 1).cast("bigint").alias("idx"))
    means = draws.join(indexed, "idx").groupBy("sample").agg(F.avg("value").alias("m"))
    s = means.agg(F.avg("m").alias("mm"), F.stddev_samp("m").alias("sdm"))
    return s.select(F.lit(pop["m"]).cast("double").alias("population_mean"),
                    F.lit(pop["sd"]).cast("double").alias("population_sd"),
                    F.col("mm").alias("mean_of_means"), F.col("sdm").alias("sd_of_means"),
                    (F.col("mm") - 1.96 * F.col("sdm")).alias("lower"), (F.col("mm") + 1.96 * F.col("sdm")).alias("upper"),
                    (F.lit(pop["sd"]) / F.lit(size ** 0.5)).cast("double").alias("expected_se"))


def permutation_test(spark: SparkSession, data_dir: str, a: str = "web", b: str = "app",
                     permutations: int = 1000, seed: int = 29) -> DataFrame:
    """Two-sided permutation test of mean(a) - mean(b) with groups of the original sizes."""
    v = order_values(spark, data_dir).filter(F.col("channel").isin(a, b)).select("order_id", "channel", "value")
    s = v.groupBy().agg(
        F.count_if(F.col("channel") == a).alias("n_a"), F.count_if(F.col("channel") == b).alias("n_b"),
        F.avg(F.when(F.col("channel") == a, F.col("value"))).alias("m_a"),
        F.avg(F.when(F.col("channel") == b, F.col("value"))).alias("m_b"),
        F.sum("value").alias("total")).first()
    n_a, n_b = s["n_a"], s["n_b"]
    schema = "n_a bigint, n_b bigint, observed double, p double"
    if not n_a or not n_b:
        return spark.createDataFrame([(n_a, n_b, None, None)], schema)
    observed = s["m_a"] - s["m_b"]
    big_n = n_a + n_b
    keyed = v.select("value", F.explode(F.sequence(F.lit(1), F.lit(permutations))).alias("r"), "order_id")
    keyed = keyed.withColumn("key", uniform_hash(F.col("order_id"), F.col("r"), F.lit(seed)))
    # Each permutation's group a is its n_a smallest keys.  The keys are uniform, so the cut lies in a
    # narrow band around n_a / N: rows below the band are only counted and summed, and just the band
    # rows are ranked exactly.  Permutations whose cut falls outside the band use the full ranking.
    p_cut = n_a / big_n
    width = 8.0 * (p_cut * (1 - p_cut) / big_n) ** 0.5 + 1.0 / big_n
    lo, hi = max(0.0, p_cut - width), min(1.0, p_cut + width)
    below = keyed.groupBy("r").agg(
        F.count_if(F.col("key") < lo).alias("n_below"),
        F.sum(F.when(F.col("key") < lo, F.col("value"))).alias("s_below"),
        F.count_if((F.col("key") >= lo) & (F.col("key") <= hi)).alias("n_band"))
    band = keyed.filter((F.col("key") >= lo) & (F.col("key") <= hi))
    ranked = value_ranks(band, "key", ["r"]).select("r", "key", "before", "cnt")
    need = below.select("r", "n_below", "s_below", "n_band", (F.lit(n_a) - F.col("n_below")).alias("k"))
    inside = (F.col("k") >= 1) & (F.col("k") <= F.col("n_band"))
    cut = (ranked.join(need.filter(inside), "r")
           .filter((F.col("before") < F.col("k")) & (F.col("k") <= F.col("before") + F.col("cnt")))
           .select("r", F.col("key").alias("cut")))
    sums = (band.join(cut, "r").groupBy("r")
            .agg(F.sum(F.when(F.col("key") <= F.col("cut"), F.col("value"))).alias("s_band"))
            .join(need.filter(inside), "r")
            .select("r", (F.coalesce("s_below", F.lit(0.0)) + F.coalesce("s_band", F.lit(0.0))).alias("s_a")))
    outside = [r["r"] for r in need.filter(~inside).select("r").collect()]
    if outside:
        rest = keyed.filter(F.col("r").isin(outside))
        p_exact = (n_a - 1) / (big_n - 1) if big_n > 1 else 0.0
        rest_cut = exact_quantiles(rest, "key", {"cut": p_exact}, ["r"]).select("r", "cut")
        sums = sums.unionByName(rest.join(rest_cut, "r").groupBy("r").agg(
            F.coalesce(F.sum(F.when(F.col("key") <= F.col("cut"), F.col("value"))), F.lit(0.0)).alias("s_a")))
    diff = F.col("s_a") / n_a - (F.lit(s["total"]) - F.col("s_a")) / n_b
    p = sums.agg((F.count_if(F.abs(diff) >= abs(observed) - 1e-12) / F.lit(permutations)).alias("p"))
    return p.select(F.lit(n_a).cast("bigint").alias("n_a"), F.lit(n_b).cast("bigint").alias("n_b"),
                    F.lit(observed).cast("double").alias("observed"), "p")
