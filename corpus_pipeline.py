"""Prepare the stored documents for training: clean, de-duplicate, mix, encode.

``STAGES`` lists the steps.  Each takes (spark, docs, data_dir) and returns what the next one reads; its
result is written as Parquet in between, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercurio.llm.corpus import read_documents
from mercurio.llm.exact_dedup import drop_exact_copies
from mercurio.llm.mixing import DEFAULT_WEIGHTS, MixPlan, document_levels, draw_mix
from mercurio.llm.near_duplicates import drop_near_copies
from mercurio.llm.piece_encoding import encode_texts, read_model
from mercurio.llm.quality import drop_poor_texts
from mercurio.session import fresh_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; ``labels`` in ``data_dir`` teach it."""
    return drop_poor_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: texts that share 80% of their five-word sequences."""
    return drop_near_copies(docs, words=5, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the target mix of domains, languages and sources, each document at most once."""
    return draw_mix(docs, MixPlan(DEFAULT_WEIGHTS, max_epochs=1), document_levels()).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, ids, starts, ends: the pieces of each text and the bytes that they came from."""
    return encode_texts(docs, read_model()).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, storing each result in the shared workspace."""
    target, docs = fresh_location(spark, "corpus-pipeline"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
