"""Landed API responses: unnest the stock envelope into one row per reported product.

Each landed call holds a JSON envelope ``{"status": ..., "data": [{"id", "producto",
"stock"}, ...]}``.  Parsing happens on the executors with ``from_json``; bodies
that do not parse are quarantined with their ``payload_id`` instead of failing
the job, and ``posexplode`` keeps each element's position in its array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOCK_ENVELOPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("producto", T.StringType()),
        T.StructField("stock", T.LongType()),
    ]))),
])


def unnest_stock_payloads(payloads: DataFrame) -> dict[str, DataFrame]:
    """{'rows': one row per data element of readable 'ok' bodies, 'quarantine': unreadable bodies}."""
    valid = F.try_parse_json(F.col("body")).isNotNull()
    checked = payloads.withColumn("_valid", valid)
    quarantine = checked.filter(~F.col("_valid")).select("payload_id", "received_at", "body")
    parsed = (checked.filter(F.col("_valid"))
              .withColumn("_env", F.from_json("body", STOCK_ENVELOPE, {"mode": "PERMISSIVE"}))
              .filter(F.col("_env.status") == "ok"))
    rows = parsed.select("payload_id", "received_at", F.posexplode("_env.data").alias("element_index", "e")).select(
        "payload_id", F.col("element_index").cast("int"), "received_at",
        F.col("e.id").alias("product_id"), F.col("e.producto").alias("product_name"),
        F.col("e.stock").cast("int").alias("stock"))
    return {"rows": rows, "quarantine": quarantine}
