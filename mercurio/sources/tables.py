"""Declared schemas of the raw extracts and a reader for a folder of them.

Each extract is one Parquet dataset ``<folder>/<name>.parquet``.  The schemas
below are the agreed shape of the extracts; readers of text formats and streams use
them instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", _TS),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_region", T.StringType()),
        T.StructField("updated_at", _TS),
    ]),
    "order_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", _MONEY),
        T.StructField("discount_amount", _MONEY),
        T.StructField("tax_amount", _MONEY),
        T.StructField("shipping_cost", _MONEY),
    ]),
    "shoppers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("monthly_spend", T.DoubleType()),
        T.StructField("registered_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_cost", _MONEY),
        T.StructField("current_price", _MONEY),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("min_stock", T.IntegerType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]),
    "sales_targets": T.StructType([
        T.StructField("month", T.DateType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("target_amount", T.DecimalType(12, 2)),
    ]),
    "user_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", _TS),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("received_at", _TS),
    ]),
    "stock_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", _TS),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "plans": T.StructType([
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("monthly_price", T.DecimalType(8, 2)),
        T.StructField("max_quality", T.StringType()),
        T.StructField("available", T.BooleanType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("monthly_price", T.DecimalType(8, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "playback_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("content_id", T.LongType()),
        T.StructField("event_ts", _TS),
        T.StructField("seconds_played", T.IntegerType()),
        T.StructField("position_s", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("quality", T.StringType()),
    ]),
    "titles": T.StructType([
        T.StructField("content_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("actors", T.ArrayType(T.StringType())),
        T.StructField("rating_avg", T.DoubleType()),
        T.StructField("seasons", T.IntegerType()),
        T.StructField("release_year", T.IntegerType()),
    ]),
}

# Reference tables: they stop growing at these row counts while activity keeps
# growing, which is what makes broadcasting them safe.
REFERENCE_ROW_BOUNDS = {
    "products": 20_000,
    "categories": 300,
    "plans": 40,
    "titles": 10_000,
    "sales_targets": 24 * 300,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract from ``folder``; Parquet carries its own schema."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the extracts of one folder: ``Tables(spark, folder).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
