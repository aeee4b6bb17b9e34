"""What the corpus operators share: reading stored tables and cutting lineage in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.session import ensure_checkpoint_dir

#: The table that tells which keys are asked for has 64 bits in each of at most this many rows.
MOST_KEY_WORDS = 1 << 20
_PART_ROWS = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def small_parts(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[pa.Array | pa.RecordBatch]:
    """The same rows in batches of few rows, so that what a task makes of one batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), _PART_ROWS):
            yield batch.slice(start, _PART_ROWS)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """16 bytes that identify a row by its id and its text."""
    known_id = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))
    return F.unhex(F.md5(F.concat_ws("\n", known_id, whole_text(text_col))))


def _asked_for(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_asked``: false only where ``key`` is certainly not among those of ``wanted``.

    The keys set bits in a table that is broadcast.  It grows with the number of keys, up to MOST_KEY_WORDS rows;
    with more keys than that, more rows are asked for than needed.
    """
    words = 1 << min(max(wanted.count() // 4, 1).bit_length(), MOST_KEY_WORDS.bit_length() - 1)
    spread = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(spread, 6), F.lit(words)), F.pmod(spread, F.lit(64)).cast("int")
    table = wanted.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = df.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
    return marked.select(*df.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("_asked"))


def only_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``df`` without most rows whose ``key`` is not in ``wanted``, so that a join moves fewer texts."""
    return _asked_for(df, wanted, key).filter("_asked").drop("_asked")


def keep_marked(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``marks`` (row_key, kept) keeps, with all their columns; of repeated rows, one.

    Only rows that may have to go, or to be told apart, are shuffled.
    """
    verdicts = settled(marks.groupBy("row_key").agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("times"))
                       .filter("not stays or times > 1").select("row_key", "stays"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_col, text_col).alias("row_key"))
    rows = _asked_for(rows, verdicts, "row_key")
    clear = rows.filter("not _asked").select("row.*")
    judged = rows.filter("_asked").join(verdicts, "row_key", "left").filter("coalesce(stays, true)")
    return clear.union(judged.dropDuplicates(["row_key"]).select("row.*"))
