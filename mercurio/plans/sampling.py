"""Sampling and approximate answers: seeded samples, sketches for distinct users and quantiles.

Sketches (HLL for distinct counts, GK summaries for quantiles) merge map-side,
so a day or a channel holding a third of all rows costs one small state per
task instead of one big group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc
from ..sources.payloads import unnest_stock_payloads
from ..session import fresh_location
from ..sources.tables import Tables
from . import facts
from .describe import order_values
from .resampling import uniform_hash
from .storage import store_and_read, write_table


def approx_daily_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per UTC day from an HLL sketch (exact for small days)."""
    use_utc(spark)
    ev = Tables(spark, data_dir).user_events
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0)).cast("long").alias("users"))


APPROX_DAILY_USERS_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS users
FROM user_events GROUP BY 1"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate order-value quantiles per channel (rank error at most n / accuracy)."""
    v = order_values(spark, data_dir)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("value", probs, accuracy)
    out = v.groupBy("channel").agg(F.count("value").alias("n"), q.alias("q"))
    return out.select("channel", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


def sample_orders(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 11) -> DataFrame:
    """A seeded uniform sample of ``n`` distinct current orders, independent of partitioning."""
    orders = facts.current_orders(Tables(spark, data_dir).shop_orders)
    keyed = orders.withColumn("_k", uniform_hash(F.col("order_id"), F.lit(seed)))
    return keyed.orderBy("_k", "order_id").limit(n).drop("_k")


def stock_payload_unnest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per reported product of readable 'ok' stock responses; unreadable bodies quarantined."""
    parts = unnest_stock_payloads(Tables(spark, data_dir).stock_payloads)
    base = target or fresh_location(spark, "stock_payloads")
    write_table(parts["quarantine"], f"{base}/quarantine")
    return store_and_read(parts["rows"], f"{base}/rows")


STOCK_PAYLOAD_UNNEST_SQL = """
WITH p AS (SELECT payload_id, received_at, body FROM stock_payloads
           WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'ok')
SELECT p.payload_id, CAST(u.i AS INT) AS element_index, p.received_at,
       TRY_CAST(json_extract_string(json_extract(p.body, '$.data'), '$[' || u.i || '].id') AS BIGINT) AS product_id,
       json_extract_string(json_extract(p.body, '$.data'), '$[' || u.i || '].producto') AS product_name,
       TRY_CAST(json_extract_string(json_extract(p.body, '$.data'), '$[' || u.i || '].stock') AS INT) AS stock
FROM p, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(p.body, '$.data')), 0) AS BIGINT))) AS i) u"""
