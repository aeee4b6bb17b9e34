"""Count the tokens of texts, encoding each distinct text only once, ever.

Counts are kept in a stored table, keyed by a digest of the content and a digest of the tokenizer
file, so a new tokenizer version never reads old counts.  A run digests all texts, looks the digests
up, encodes only the distinct texts that have no count yet, appends these to the table, and then joins
every document with its count.  Copies within a run and texts known from earlier runs cost a lookup.

The content is normalised before it is digested as the tokenizer does it first of all: a space becomes
its visible mark.  Two runs that write at once may both store the count of a text; it is read once.

Edge cases: a NULL text counts as empty (no bytes, no tokens); repeated rows and NULL ids each return
their row; an empty table returns no rows and leaves the cache as it was; other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercurio.llm.corpus import only_keys, read_documents, settled, whole_text
from mercurio.llm.piece_encoding import read_model
from mercurio.plans.storage import has_data
from mercurio.session import workspace_root

#: Tokens that fit into one training window.
WINDOW_TOKENS = 4096
_CACHE_COLUMNS = "content binary, n_tokens long, tokenizer string"


def _stored_counts(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """content, n_tokens: the counts known for this tokenizer version."""
    stored = (spark.read.schema(_CACHE_COLUMNS).parquet(cache_dir) if has_data(spark, cache_dir)
              else spark.createDataFrame([], _CACHE_COLUMNS))
    return stored.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_dir: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_tokens for each row, without begin, end or other added tokens.

    Appends the counts of texts not met before to the table in ``cache_dir``.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()

    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = SentencePieceProcessor(model_proto=model)
        for batch in texts:
            yield pa.array([len(pieces.encode(text.as_py())) for text in batch], pa.int64())

    text = whole_text(text_col)
    content = F.unhex(F.sha2(F.encode(F.replace(text, F.lit(" "), F.lit("▁")), "UTF-8"), 256)).alias("content")
    missing = settled(docs.select(content).distinct().join(_stored_counts(spark, cache_dir, tokenizer), "content", "left_anti")
                      .withColumn("key", F.xxhash64("content")))
    texts = only_keys(docs.select(content, text.alias("text")).withColumn("key", F.xxhash64("content")), missing, "key")
    misses = texts.dropDuplicates(["content"]).join(missing, "content", "left_semi")
    (misses.select("content", F.arrow_udf(counted, "long")("text").alias("n_tokens"), F.lit(tokenizer).alias("tokenizer"))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_dir))
    sized = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), content)
    return sized.join(_stored_counts(spark, cache_dir, tokenizer), "content").select(id_col, "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, data_dir: str, cache_dir: str | None = None,
                       model_path: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds one training window.

    Counts are shared between runs through ``cache_dir``, by default a folder of the workspace.
    """
    cache_dir = cache_dir or f"{workspace_root(spark)}/mercurio/token-counts"
    counts = count_tokens(read_documents(spark, data_dir), cache_dir, read_model(model_path))
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)
