"""Cut a corpus into contiguous shards of nearly equal byte size.

Rows keep the order in which they are stored.  Each partition adds up its own bytes; a running sum over
those few totals tells each partition where it starts in the whole corpus, so every row's place is its
partition's start plus a running sum inside the partition.  Cutting that line at equal distances gives
shards whose sizes differ by less than one document on either side of a cut.  No row meets all others
in one task, and neither long documents nor repeated ones gather anywhere.

A row's size is the UTF-8 length of its text plus one for the separator.  A row belongs to the shard in
which its middle byte lies.

Edge cases: a NULL text counts as empty, size 1; repeated rows and NULL ids are placed row by row; an
empty table gives no rows; with fewer rows than shards some shards stay empty.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurio.llm.corpus import read_documents, settled, whole_text

_BEFORE = (Window.unboundedPreceding, -1)


def _before(column: str, window) -> F.Column:
    """The sum of ``column`` over the rows before this one."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(*_BEFORE)), F.lit(0))


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, size, text_crc32, shard (from 0), slot (place in the shard, from 0) for each row."""
    text = whole_text(text_col)
    rows = settled(
        docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.monotonically_increasing_id().alias("row"))
        .withColumn("part", F.shiftright("row", 33)))
    # One row per partition: small enough for one task at any size of the corpus.
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    line = Window.orderBy("part")
    starts = totals.select("part", _before("bytes", line).alias("first_byte"), _before("rows", line).alias("first_row"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("row")
    placed = (rows.withColumns({"bytes_before": _before("size", inside), "rows_before": F.row_number().over(inside) - 1})
              .join(starts, "part")
              .withColumn("middle", F.col("first_byte") + F.col("bytes_before") + F.expr("size div 2"))
              .withColumn("shard", F.expr(f"cast(middle * {shards} div all_bytes as int)"))
              .withColumn("place", F.col("first_row") + F.col("rows_before")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).cast("long").alias("slot"))


def shard_report(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document with its size, checksum, shard and place in the shard."""
    placed = balanced_shards(read_documents(spark, data_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
