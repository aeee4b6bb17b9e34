"""Star-schema warehouse: calendar, dimensions with stable surrogate keys, line-grain fact, SCD2 history.

Surrogate keys are kept in the stored dimension: a rerun reads it, keeps every
existing member's key and numbers only new members, after the current maximum,
with distributed ranks (no single-task row numbering).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..functions.money import fact_net, line_gross
from ..session import fresh_location, use_utc
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .loads import assign_keys
from .storage import publish_version, read_published, store_and_read, write_table
from .sales import WEEKDAYS


def calendar(days: DataFrame, day_col: str = "full_date") -> DataFrame:
    d = F.col(day_col)
    dow = ((F.dayofweek(d) + 5) % 7 + 1)
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), dow)
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"), F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        dow.cast("int").alias("day_of_week"), names.alias("day_name"), (dow >= 6).alias("is_weekend"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day from the first to the last order date, with yyyymmdd key and calendar parts."""
    use_utc(spark)
    orders = Tables(spark, data_dir).shop_orders
    span = orders.agg(F.min(F.to_date("order_ts")).alias("lo"), F.max(F.to_date("order_ts")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar(days)


DATE_DIMENSION_SQL = """
WITH s AS (SELECT CAST(min(order_ts AT TIME ZONE 'UTC') AS DATE) AS lo, CAST(max(order_ts AT TIME ZONE 'UTC') AS DATE) AS hi FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS full_date FROM s)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INT) AS date_key, full_date,
       CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter, CAST(month(full_date) AS INT) AS month,
       CAST(isodow(full_date) AS INT) AS day_of_week, dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM d"""


def keyed_dimension(spark: SparkSession, members: DataFrame, natural_key: str, key_name: str, path: str) -> DataFrame:
    """Store ``members`` with surrogate ``key_name``; existing members keep theirs, new ones get new keys.

    Known members take their new attributes; stored ones that are not in ``members`` stay as they are.
    """
    stored = read_published(spark, path)
    if stored is None:
        known = None
        start = 0
    else:
        known = stored.select(natural_key, key_name)
        start = stored.agg(F.max(key_name)).first()[0] or 0
    new = members if known is None else members.join(known, natural_key, "left_anti")
    keys = assign_keys(spark, new, natural_key, start).withColumnRenamed("surrogate", key_name)
    fresh = new.join(keys, natural_key)
    current = fresh
    if stored is not None:
        refreshed = members.join(known, natural_key)
        absent = stored.join(members.select(natural_key), natural_key, "left_anti")
        current = fresh.unionByName(refreshed).unionByName(absent, allowMissingColumns=True)
    version = publish_version(current, path)
    return spark.read.parquet(version)


def star_schema_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build customer, product, date, location and channel dimensions and the line-grain sales fact."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    base = target or fresh_location(spark, "star_schema")
    orders = facts.current_orders(t.shop_orders).withColumn("region", F.trim("shipping_region"))
    lines = facts.unique_lines(t.order_lines).join(orders, "order_id")
    customers = facts.current_shoppers(t.shoppers).select(
        "customer_id", "full_name", "email", "city", "region", "segment", F.to_date("registered_at").alias("registration_date"))
    cats = t.categories.select("category_id", F.col("name").alias("category_name"))
    products = t.products.join(cats, "category_id", "left").select(
        "product_id", "sku", "name", "category_id", "category_name", "brand", "unit_cost", "current_price")
    locations = orders.select("region").filter(F.col("region").isNotNull()).distinct()
    channels = orders.select("channel").filter(F.col("channel").isNotNull()).distinct()
    dim_customer = keyed_dimension(spark, customers, "customer_id", "customer_key", f"{base}/dim_customer")
    dim_product = keyed_dimension(spark, products, "product_id", "product_key", f"{base}/dim_product")
    dim_location = keyed_dimension(spark, locations, "region", "location_key", f"{base}/dim_location")
    keyed_dimension(spark, channels, "channel", "channel_key", f"{base}/dim_channel")
    days = lines.select(F.to_date("order_ts").alias("full_date")).distinct()
    write_table(calendar(days), f"{base}/dim_date")
    fact = (lines.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
            .join(bounded_broadcast(dim_product.select("product_id", "product_key"), REFERENCE_ROW_BOUNDS["products"]),
                  "product_id", "left")
            .join(dim_location.select("region", "location_key"), "region", "left"))
    fact = fact.select(
        "line_id", "order_id",
        (F.year(F.to_date("order_ts")) * 10000 + F.month(F.to_date("order_ts")) * 100 +
         F.dayofmonth(F.to_date("order_ts"))).cast("int").alias("date_key"),
        "customer_key", "product_key", "location_key", "quantity", "unit_price", "discount_amount", "tax_amount",
        "shipping_cost", line_gross().alias("gross"), fact_net().alias("net"), "channel", "payment_method")
    return store_and_read(fact, f"{base}/fact_sales")


TRACKED = ["full_name", "email", "city", "region", "segment"]


def shopper_versions(shoppers: DataFrame) -> DataFrame:
    """One row per distinct version of each customer's tracked attributes, with validity interval."""
    rows = shoppers.select("customer_id", *TRACKED, "updated_at").distinct()
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    prev = F.lag(F.struct(*TRACKED)).over(w)
    changed = rows.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*TRACKED)))
    versions = changed.drop("_prev").withColumnRenamed("updated_at", "valid_from")
    nxt = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())


def scd2_shopper_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type 2 history of shoppers merged into the history table; the previous current rows are closed."""
    base = target or fresh_location(spark, "scd2_shoppers")
    incoming = Tables(spark, data_dir).shoppers.select("customer_id", *TRACKED, "updated_at")
    stored = read_published(spark, base)
    if stored is not None:
        known = stored.select("customer_id", *TRACKED, F.col("valid_from").alias("updated_at"))
        incoming = known.unionByName(incoming)
    history = shopper_versions(incoming)
    version = publish_version(history, base)
    return spark.read.parquet(version).select("customer_id", *TRACKED, "valid_from", "valid_to", "is_current")


