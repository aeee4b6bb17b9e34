"""Relational databases over JDBC: parallel range extracts and batched appends.

Extracts split the key range between its minimum and maximum into
``partitions`` predicates, plus one for NULL keys, so every row is read once
and no range is read twice; each predicate becomes one task.  Appends send
rows in batches of ``batch_size`` inside one transaction per partition, and a
failure is logged and raised, never swallowed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def key_range_predicates(lo: int, hi: int, key: str, partitions: int) -> list[str]:
    """WHERE clauses covering [lo, hi] in contiguous ranges, plus the NULL keys."""
    if lo is None or hi is None:
        return [f"{key} IS NULL"]
    parts = max(1, min(partitions, hi - lo + 1))
    step = (hi - lo + 1) / parts
    edges = [lo + int(round(i * step)) for i in range(parts)] + [hi + 1]
    preds = [f"{key} >= {edges[i]} AND {key} < {edges[i + 1]}" for i in range(parts)]
    return preds + [f"{key} IS NULL"]


def read_parallel(spark: SparkSession, url: str, table: str, key: str, schema: T.StructType,
                  partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel key ranges and return it under the declared ``schema``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .options(**props).load().first())
    preds = key_range_predicates(bounds["lo"], bounds["hi"], key, partitions)
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields
                       if not isinstance(f.dataType, (T.TimestampType, T.DateType)))
    if custom:
        props.setdefault("customSchema", custom)
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows; existing rows stay."""
    try:
        (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
         .options(**(properties or {})).mode("append").save())
    except Exception:
        log.exception("append to %s failed", table)
        raise
