"""Draw a training mix from many sources so that each has its target share of the tokens.

Weights are set for three levels: domain, language and source.  The token budget flows down that tree.
A node that cannot use its share, because even with repeats it holds too few tokens, takes what it can,
and its siblings share the rest by their weights; only what a whole family cannot use goes to the
family's own siblings.  Values without a weight of their own form one node, ``*``, on their level.

Each source then spends its tokens in epochs.  Whole epochs take every document once.  The last one
takes a prefix of the documents in an order drawn from the seed and the epoch, up to the budget.  The
prefix is found from totals of narrow ranges of that order, so no source, however large, is sorted or
moved: selecting is one more scan with a threshold for each source.

The tree is computed from one total for each leaf; there are at most as many leaves as combinations of
listed weights.  Everything that touches documents is built from DataFrame functions.

Edge cases: a NULL text counts as empty and weighs one token; a NULL domain, language or source belongs
to ``*``; rows repeated in full share their place in the order, so they are drawn together; an empty
table or a budget of zero gives an empty mix.  All columns of the input are returned, with ``epoch``
added, which replaces a column of that name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurio.llm.corpus import read_documents, whole_text

OTHER = "*"
#: The order of an epoch is cut into 2 to this power equal ranges before single documents are looked at.
_RANGE_BITS = 16

#: Share of each domain, language and source in the mix; OTHER stands for all values not listed.
DEFAULT_WEIGHTS = {
    "domain": {"web": 0.5, "books": 0.3, OTHER: 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1, OTHER: 0.05},
    "source": {"src0": 0.4, OTHER: 0.6},
}


def estimated_tokens(text_col: str = "text") -> Column:
    """Tokens of a text at about four bytes each, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(whole_text(text_col)) / 4)).cast("long")


def source_domain(source_col: str = "source") -> Column:
    """The domain that a source's number stands for: below 10 web crawls, below 15 books, else neither."""
    number = F.regexp_extract(source_col, r"^src(\d{1,4})$", 1).try_cast("int")
    return F.when(number < 10, "web").when(number < 15, "books")


def share_out(amount: float, weights: Mapping[str, float], limits: Mapping[str, float]) -> dict[str, float]:
    """Split ``amount`` by weight; what exceeds a child's limit is shared among the others."""
    given, open_ = dict.fromkeys(limits, 0.0), {k for k in limits if weights.get(k, 0) > 0}
    while open_ and amount > 1e-6:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if given[k] + amount * weights[k] / total >= limits[k]}
        if not full:
            return given | {k: given[k] + amount * weights[k] / total for k in open_}
        for k in full:
            amount -= limits[k] - given[k]
            given[k] = limits[k]
        open_ -= full
    return given


def leaf_budgets(budget: float, tokens: Mapping[tuple[str, ...], int], weights: Sequence[Mapping[str, float]],
                 max_epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens to draw from each leaf; ``tokens`` has what one epoch of each leaf holds."""
    if not weights:
        return {(): budget}
    children = sorted({path[0] for path in tokens})
    below = {c: {path[1:]: n for path, n in tokens.items() if path[0] == c} for c in children}
    shares = share_out(budget, weights[0], {c: max_epochs * sum(below[c].values()) for c in children})
    return {(c, *path): n for c in children for path, n in leaf_budgets(shares[c], below[c], weights[1:], max_epochs).items()}


@dataclass(frozen=True)
class MixPlan:
    """What to draw: shares per level, the budget as a share of all tokens, repeats allowed, and the seed."""

    weights: Mapping[str, Mapping[str, float]]
    budget_share: float = 0.8
    max_epochs: int = 2
    seed: int = 17


def _threshold(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """leaf, last_place: how far into its order the last epoch of each leaf goes."""
    before = Window.partitionBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("spent") + F.coalesce(F.sum("tokens").over(before.orderBy("place")), F.lit(0))
    drawn = rows.join(F.broadcast(plan), "leaf").withColumn("place", _place(F.col("epochs")))
    ranges = (drawn.groupBy("leaf", "rest", F.shiftright("place", 63 - _RANGE_BITS).alias("place")).agg(F.sum("tokens").alias("tokens"))
              .withColumn("spent", F.lit(0)).withColumn("spent", spent).filter("spent < rest")
              .groupBy("leaf").agg(F.max_by(F.struct(F.col("place").alias("last_range"), "spent"), "place").alias("cut"))
              .select("leaf", "cut.*"))
    return (drawn.join(F.broadcast(ranges), "leaf").filter(F.shiftright("place", 63 - _RANGE_BITS) == F.col("last_range"))
            .groupBy("leaf", "rest", "spent", "place").agg(F.sum("tokens").alias("tokens"))
            .withColumn("spent", spent).filter("spent < rest")
            .groupBy("leaf").agg(F.max("place").alias("last_place")))


def _place(epoch: Column) -> Column:
    """A row's place in the order of an epoch: 63 bits drawn from its content, the seed and the epoch."""
    return F.shiftrightunsigned(F.xxhash64("drawn", epoch), 1)


def draw_mix(docs: DataFrame, plan: MixPlan, levels: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` drawn by ``plan``, once for each ``epoch`` (from 0) that uses them."""
    named = [F.when(value.isin(*(set(plan.weights[level]) - {OTHER})), value).otherwise(OTHER)
             for level, value in levels.items()]
    keys = {"leaf": F.array(*named), "tokens": estimated_tokens(text_col),
            "drawn": F.xxhash64(F.lit(plan.seed), id_col, text_col)}
    rows = docs.select(*(value.alias(name) for name, value in keys.items()))
    totals = {tuple(r.leaf): r.tokens for r in rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(plan.budget_share * sum(totals.values()), totals, [plan.weights[x] for x in levels], plan.max_epochs)
    spark = docs.sparkSession
    spending = spark.createDataFrame(
        [(list(leaf), int(n // totals[leaf]), float(n % totals[leaf])) for leaf, n in budgets.items()] if totals else [],
        "leaf array<string>, epochs int, rest double")
    thresholds = spending.join(_threshold(rows, spending), "leaf", "left")
    epochs = F.when(_place(F.col("epochs")) <= F.col("last_place"), F.col("epochs")).otherwise(F.col("epochs") - 1)
    columns = [c for c in docs.columns if c != "epoch"]
    source = docs.select(F.struct(*columns).alias("row"), *(value.alias(name) for name, value in keys.items()))
    return (source.join(F.broadcast(thresholds), "leaf").withColumn("last", epochs).filter("last >= 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), "last")).alias("epoch")))


def document_levels() -> dict[str, Column]:
    """Domain, language and source of the stored documents."""
    return {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawn mix of the stored documents: a row for each document and epoch."""
    mix = draw_mix(read_documents(spark, data_dir), MixPlan(DEFAULT_WEIGHTS), document_levels())
    return mix.select("doc_id", "epoch", "lang", "source", source_domain().alias("domain"), estimated_tokens().alias("tokens"))
