"""Physical layouts: partitioned, bucketed and range-clustered writes, inventories, retention, refreshes.

Layouts are chosen for the filters and joins that read them: monthly
partitions let month filters prune whole folders, buckets on the customer let
joins by customer skip the shuffle, and range clustering keeps each file to a
narrow key range so Parquet min/max statistics skip unrelated files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_net
from ..operators.joins import bounded_broadcast
from ..session import fresh_location, use_utc
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .storage import refresh_partitions, store_and_read, write_table


def with_year_month(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def bucketed_orders_write(spark: SparkSession, data_dir: str, buckets: int = 32, target: str | None = None) -> DataFrame:
    """Write current orders partitioned by year and month and bucketed by customer; read them back."""
    use_utc(spark)
    target = target or fresh_location(spark, "bucketed_orders")
    orders = with_year_month(facts.current_orders(Tables(spark, data_dir).shop_orders), "order_ts")
    name = f"orders_by_customer_{uuid.uuid4().hex[:12]}"
    # one task per month and bucket, so that tasks grow with the data while each bucket stays one file
    (orders.repartition("year", "month", F.pmod(F.hash("customer_id"), F.lit(buckets))).write.mode("overwrite").partitionBy("year", "month")
     .bucketBy(buckets, "customer_id").sortBy("customer_id").option("path", target).saveAsTable(name))
    return spark.table(name).select(*orders.columns)


def clustered_orders_write(spark: SparkSession, data_dir: str, row_filter: Column | None = None,
                           files: int | None = None, target: str | None = None) -> DataFrame:
    """Write current orders range-clustered and sorted by (customer_id, order_ts); read them back."""
    target = target or fresh_location(spark, "clustered_orders")
    orders = facts.current_orders(Tables(spark, data_dir).shop_orders)
    if row_filter is not None:
        orders = orders.filter(row_filter)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = orders.repartitionByRange(n, "customer_id", "order_ts").sortWithinPartitions("customer_id", "order_ts")
    return store_and_read(laid_out, target)


def partitioned_events_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the event log partitioned by year and month of event time; read it back."""
    use_utc(spark)
    target = target or fresh_location(spark, "events_by_month")
    events = with_year_month(Tables(spark, data_dir).user_events, "event_time")
    # raw events are not shuffled by month (a month can be huge); each task writes its rows
    # sorted by partition so it keeps one open file at a time
    write_table(events.sortWithinPartitions("year", "month"), target, partition_by=["year", "month"])
    return spark.read.parquet(target).select(*events.columns)


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a year/month-partitioned table; the filter prunes to that partition's folder."""
    return spark.read.parquet(path).filter((F.col("year") == year) & (F.col("month") == month))


def partition_inventory(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rows, data files and bytes per monthly partition of the partitioned event table."""
    stored = partitioned_events_write(spark, data_dir, target)
    files = stored.select("year", "month", F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy("year", "month", "f", "size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("year", "month").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"))


def partition_retention(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 1),
                        target: str | None = None) -> DataFrame:
    """Split events into active (last 24 months) and archive months, each written partitioned."""
    use_utc(spark)
    base = target or fresh_location(spark, "partition_retention")
    first = as_of.replace(day=1)
    y, m = divmod(first.year * 12 + first.month - 1 - 24, 12)
    cutoff = dt.datetime(y, m + 1, 1, tzinfo=dt.timezone.utc)
    events = with_year_month(Tables(spark, data_dir).user_events, "event_time")
    active = F.col("event_time") >= F.lit(cutoff).cast("timestamp")
    tiered = events.withColumn("tier", F.when(active, "active").otherwise("archive"))
    write_table(tiered.filter(F.col("tier") == "active").drop("tier"), f"{base}/active", partition_by=["year", "month"])
    write_table(tiered.filter(F.col("tier") == "archive").drop("tier"), f"{base}/archive",
                partition_by=["year", "month"])
    return tiered.groupBy("year", "month", "tier").agg(F.count(F.lit(1)).alias("rows"))


def daily_metrics_report(t: Tables) -> DataFrame:
    lines = facts.unique_lines(t.order_lines).join(
        facts.current_orders(t.shop_orders, "customer_id", "order_ts", "shipping_region").select("order_id", "customer_id", "order_ts", "shipping_region"), "order_id")
    products = bounded_broadcast(t.products.select("product_id", "category_id"), REFERENCE_ROW_BOUNDS["products"])
    joined = lines.join(products, "product_id").select(
        F.to_date("order_ts").alias("day"), "category_id", F.trim("shipping_region").alias("region"), "order_id",
        "customer_id", line_net().alias("net")).filter(F.col("category_id").isNotNull() & F.col("region").isNotNull())
    agg = joined.groupBy("day", "category_id", "region").agg(
        F.sum("net").cast(MONEY_SUM).alias("sales_total"), F.countDistinct("order_id").alias("orders_total"),
        F.countDistinct("customer_id").alias("customers"))
    # orders per buying customer, as the daily report defines its conversion figure
    return agg.withColumn("conversion_rate", F.try_divide(F.col("orders_total"), F.col("customers")).cast("double"))


def daily_metrics_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the stored daily sales aggregate, replacing only the days recomputed; returns those rows."""
    use_utc(spark)
    report = daily_metrics_report(Tables(spark, data_dir))
    # aggregated rows of one day are few (categories x regions), so one file per day
    report = report.repartition("day").cache()
    refresh_partitions(report, target or fresh_location(spark, "daily_metrics"), ["day"], read_back=False)
    return report.select("day", "category_id", "region", "sales_total", "orders_total", "customers", "conversion_rate")


def partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order time, the order-id range [lower, upper) and a zero-padded partition name."""
    use_utc(spark)
    orders = with_year_month(Tables(spark, data_dir).shop_orders, "order_ts")
    return orders.groupBy("year", "month").agg(
        F.min("order_id").alias("lower"), (F.max("order_id") + 1).alias("upper")).withColumn(
        "partition_name", F.format_string("shop_orders_%04d_%02d", F.col("year"), F.col("month")))


PARTITION_BOUNDS_SQL = """
SELECT CAST(year(order_ts AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(order_ts AT TIME ZONE 'UTC') AS INT) AS month,
       min(order_id) AS lower, max(order_id) + 1 AS upper,
       printf('shop_orders_%04d_%02d', year(order_ts AT TIME ZONE 'UTC'), month(order_ts AT TIME ZONE 'UTC')) AS partition_name
FROM shop_orders GROUP BY 1, 2, 5"""

PARTITIONED_EVENTS_WRITE_SQL = """
SELECT *, CAST(year(event_time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(event_time AT TIME ZONE 'UTC') AS INT) AS month
FROM user_events"""

PARTITION_RETENTION_SQL = """
SELECT CAST(year(event_time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(event_time AT TIME ZONE 'UTC') AS INT) AS month,
       CASE WHEN event_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'active' ELSE 'archive' END AS tier, count(*) AS rows
FROM user_events GROUP BY 1, 2, 3"""

BUCKETED_ORDERS_WRITE_SQL = """
SELECT *, CAST(year(order_ts AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(order_ts AT TIME ZONE 'UTC') AS INT) AS month
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

CLUSTERED_ORDERS_WRITE_SQL = """
SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

DAILY_METRICS_REFRESH_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
ln AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) AS day, p.category_id, trim(o.shipping_region) AS region, o.order_id,
             o.customer_id, l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost AS net
      FROM ln l JOIN cur o USING (order_id) JOIN products p USING (product_id)
      WHERE p.category_id IS NOT NULL AND o.shipping_region IS NOT NULL)
SELECT day, category_id, region, CAST(sum(net) AS DECIMAL(38,2)) AS sales_total, count(DISTINCT order_id) AS orders_total,
       count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN count(DISTINCT order_id) / count(DISTINCT customer_id) END AS conversion_rate
FROM j GROUP BY 1, 2, 3"""
