"""Find documents whose texts are equal once white space is taken out, and keep one of each group.

Texts are too large to compare or to shuffle without need, so repeats are found in two steps.

1. Every text gets a 64-bit fingerprint.  Each partition builds a counting quotient filter of its
   fingerprints: the high bits (the quotient) name a run, which holds the remaining bits (the
   remainders) in order with a count each.  Filters merge without loss, run by run, by merging their
   sorted remainders and adding counts.  A copy repeated a million times is one entry per partition.
2. Only texts whose fingerprint was counted more than once are compared, byte by byte, by grouping on
   the texts themselves.  So two texts that merely share a fingerprint stay apart.

Of equal texts the one with the most characters as written stays, then the one with the smallest id.

Edge cases: a NULL text counts as empty, and all empty texts are equal.  A row with a NULL id stays only
where no row with an id is as long.  Of rows repeated with the same id and text, exactly one is marked
as kept.  An empty table gives an empty result.  Columns other than the two named ones play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import keep_marked, only_keys, read_documents, row_key, settled, whole_text

#: Runs of the quotient filter are named by this many high bits; a task merges one run at a time.
QUOTIENT_BITS = 12
#: Copies of one text are dealt into this many lanes when they look up their group.
LANES = 16
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_WHITE_SPACE = " \t\n\x0b\f\r"
_RUNS = pa.schema([("quotient", pa.int32()), ("remainders", pa.binary()), ("counts", pa.binary())])


def without_space(text: Column) -> Column:
    """The text as it is compared."""
    return F.translate(text, _WHITE_SPACE, "")


def partition_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counting quotient filter of one partition's fingerprints, a row for each run."""
    prints = [np.unique(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True) for b in batches]
    if not prints:
        return
    entries, counts = merged(*zip(*prints))
    quotients = (entries >> _REMAINDER_BITS).astype(np.int32)
    remainders = entries & ((np.uint64(1) << _REMAINDER_BITS) - np.uint64(1))
    runs, starts = np.unique(quotients, return_index=True)
    cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(entries)])]
    yield pa.record_batch([pa.array(runs), pa.array([remainders[c].tobytes() for c in cuts], pa.binary()),
                           pa.array([counts[c].tobytes() for c in cuts], pa.binary())], schema=_RUNS)


def merged(entries: tuple[np.ndarray, ...], counts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted array of distinct entries with the counts of equal ones added."""
    together = np.concatenate(entries)
    distinct, place = np.unique(together, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, np.concatenate(counts))
    return distinct, totals


def _repeated_in_run(run: pa.Table) -> pa.Table:
    remainders, counts = merged(*([np.frombuffer(x, kind) for x in run[name].to_pylist()]
                                  for name, kind in (("remainders", np.uint64), ("counts", np.int64))))
    quotient = np.uint64(run["quotient"][0].as_py()) << _REMAINDER_BITS
    return pa.table({"fingerprint": (remainders[counts > 1] | quotient).view(np.int64)})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of the one column of ``prints`` (long, not NULL) that occur more than once, each once."""
    runs = prints.mapInArrow(partition_filter, "quotient int, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInArrow(_repeated_in_run, "fingerprint long")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, keep_id, group_size, kept, text_sha256, row_key."""
    text = whole_text(text_col)
    compared = without_space(text)
    digests = settled(
        docs.select(F.col(id_col).alias("id"), F.length(text).alias("length"), compared.alias("compared"),
                    row_key(id_col, text_col).alias("row_key"))
        .select("id", "length", "row_key", F.xxhash64("compared").alias("fingerprint"),
                F.sha2(F.encode("compared", "UTF-8"), 256).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()))
    repeated = repeated_fingerprints(digests.select("fingerprint"))
    texts = docs.select(F.col(id_col).alias("id"), F.length(text).alias("length"), compared.alias("compared"))
    repeated = settled(repeated)
    suspects = only_keys(texts.withColumn("fingerprint", F.xxhash64("compared")), repeated, "fingerprint")
    groups = (suspects.join(repeated, "fingerprint", "left_semi")
              .groupBy("compared")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id")).alias("first"))
              .select(F.sha2(F.encode("compared", "UTF-8"), 256).alias("text_sha256"), "group_size",
                      F.col("first.id").alias("keep_id"), F.lit(True).alias("grouped")))
    # A text with very many copies is looked up in several tasks.
    spread = groups.withColumn("lane", F.explode(F.expr(f"sequence(0L, {LANES - 1}L)")))
    joined = digests.withColumn("lane", F.pmod("row", F.lit(LANES))).join(spread, ["text_sha256", "lane"], "left")
    ruled = joined.select(
        "id", "row", "row_key", "text_sha256", "length", F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"))
    return _one_kept(ruled, id_col)


def _one_kept(ruled: DataFrame, id_col: str) -> DataFrame:
    """Mark one row of each group as kept, also where the id that stays is on several rows."""
    ruled = settled(ruled)
    candidates = ruled.filter(F.col("id").eqNullSafe(F.col("keep_id")))
    again = (candidates.groupBy("id", "text_sha256").agg(F.min(F.struct(-F.col("length"), "row")).alias("first"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1").select(F.col("id").alias("again_id"), F.col("text_sha256").alias("again_text"), F.col("first.row").alias("first_row")))
    stays = F.col("id").eqNullSafe(F.col("keep_id")) & F.coalesce(F.col("row") == F.col("first_row"), F.lit(True))
    same = F.col("id").eqNullSafe(F.col("again_id")) & (F.col("text_sha256") == F.col("again_text"))
    return ruled.join(again, same, "left").select(
        F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long").alias("group_size"),
        stays.alias("kept"), "text_sha256", "row_key")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts, with all its columns."""
    return keep_marked(docs, exact_groups(docs, id_col, text_col), id_col, text_col)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document that stays for it, the size of its group and a digest of the compared text."""
    return exact_groups(read_documents(spark, data_dir)).drop("row_key")
