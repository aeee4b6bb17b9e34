"""Customer-level reports: metrics, dimension rows, flags, rule breaches and buyer lists.

Orders are aggregated per customer before they meet the shopper table, so the
join to shoppers is one row per customer on each side; a guest account that
places a large share of all orders is combined map-side instead of landing in
one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_gross
from ..operators.hierarchy import descendants
from ..operators.joins import bounded_broadcast
from ..session import fresh_location, use_utc
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .oracle_sql import CURRENT_ORDERS, CURRENT_SHOPPERS, ORDER_VALUES, UNIQUE_LINES, with_
from .storage import store_and_read


def _per_customer_orders(t: Tables) -> DataFrame:
    orders = facts.orders_with_value(t.shop_orders, t.order_lines, columns=("customer_id", "order_ts")).filter(
        F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").cast(MONEY_SUM).alias("total_spent"),
        F.avg(F.col("order_value").cast("double")).alias("mean_spent"),
        F.max("order_value").cast(MONEY_SUM).alias("max_spent"),
        F.max("order_ts").alias("last_purchase"),
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with orders: order count, total, mean and largest order value, last purchase."""
    t = Tables(spark, data_dir)
    shoppers = facts.current_shoppers(t.shoppers, "full_name", "segment").select("customer_id", "full_name", "segment")
    return _per_customer_orders(t).join(shoppers, "customer_id").select(
        "customer_id", "full_name", "segment", "order_count", "total_spent", "mean_spent", "max_spent",
        "last_purchase")


_PER_CUSTOMER_SQL = """pc AS (
  SELECT cur.customer_id, count(*) AS order_count, CAST(sum(ov.order_value) AS DECIMAL(38,2)) AS total_spent,
         avg(CAST(ov.order_value AS DOUBLE)) AS mean_spent, CAST(max(ov.order_value) AS DECIMAL(38,2)) AS max_spent,
         max(cur.order_ts) AS last_purchase
  FROM cur LEFT JOIN ov USING (order_id) WHERE cur.customer_id IS NOT NULL GROUP BY 1)"""

CUSTOMER_METRICS_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, ORDER_VALUES, _PER_CUSTOMER_SQL) + """
SELECT pc.customer_id, shp.full_name, shp.segment, order_count, total_spent, mean_spent, max_spent, last_purchase
FROM pc JOIN shp USING (customer_id)"""


def customer_dimension_rows(t: Tables) -> DataFrame:
    shoppers = facts.current_shoppers(t.shoppers)
    per = _per_customer_orders(t)
    joined = shoppers.join(per, "customer_id", "left")
    orders = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    ltv = F.coalesce(F.col("total_spent"), F.lit(0)).cast(MONEY_SUM)
    # calendar months from the registration month to the last purchase month, both counted
    months = F.greatest(F.lit(1), F.year("last_purchase") * 12 + F.month("last_purchase")
                        - F.year("registered_at") * 12 - F.month("registered_at") + 1)
    out = joined.select(
        "customer_id", "email", F.to_date("registered_at").alias("registration_date"), "segment",
        orders.alias("total_orders"), ltv.alias("lifetime_value"), "last_purchase",
        F.when(orders > 0, orders / months).otherwise(F.lit(0.0)).alias("orders_per_month"),
    )
    value_tier = (F.when(F.col("lifetime_value") >= 5000, "Platino").when(F.col("lifetime_value") >= 2000, "Oro")
                  .when(F.col("lifetime_value") >= 500, "Plata").otherwise("Bronce"))
    behaviour = (F.when(F.col("total_orders") == 0, "sin_compras").when(F.col("total_orders") == 1, "unica_compra")
                 .when(F.col("orders_per_month") >= 1, "frecuente").otherwise("ocasional"))
    return out.withColumn("value_tier", value_tier).withColumn("behavior_segment", behaviour)


def customer_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Customer dimension rows with order count, lifetime value, frequency, tier and behaviour; written out."""
    use_utc(spark)
    rows = customer_dimension_rows(Tables(spark, data_dir))
    return store_and_read(rows, target or fresh_location(spark, "customer_dimension"))


def orders_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with its number of current orders and amount spent (zero orders included)."""
    t = Tables(spark, data_dir)
    shoppers = facts.current_shoppers(t.shoppers, "full_name").select("customer_id", "full_name")
    per = _per_customer_orders(t).select("customer_id", "order_count", "total_spent")
    return shoppers.join(per, "customer_id", "left").select(
        "customer_id", "full_name", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("orders"), "total_spent")


ORDERS_PER_SHOPPER_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, ORDER_VALUES, _PER_CUSTOMER_SQL) + """
SELECT shp.customer_id, shp.full_name, coalesce(pc.order_count, 0) AS orders, pc.total_spent
FROM shp LEFT JOIN pc USING (customer_id)"""


def purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-or-repeat and VIP flags for every current order."""
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").select("order_id", "customer_id", "order_ts")
    firsts = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min_by("order_id", F.struct("order_ts", "order_id")).alias("order_id"))
              .select("order_id", F.lit(True).alias("_first")))
    vips = (facts.current_shoppers(t.shoppers, "segment").filter(F.lower(F.trim("segment")) == "vip")
            .select("customer_id", F.lit(True).alias("_vip")))
    flagged = orders.join(firsts, "order_id", "left").join(vips, "customer_id", "left")
    known = F.col("customer_id").isNotNull()
    first = F.coalesce(F.col("_first"), F.lit(False))
    return flagged.select(
        "order_id", "customer_id",
        F.when(known, first).alias("is_first_purchase"),
        F.when(known, ~first).alias("is_repeat_purchase"),
        F.when(known, F.coalesce(F.col("_vip"), F.lit(False))).alias("is_vip"))


PURCHASE_FLAGS_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS) + """,
r AS (SELECT order_id, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS rn FROM cur)
SELECT r.order_id, r.customer_id,
       CASE WHEN r.customer_id IS NOT NULL THEN rn = 1 END AS is_first_purchase,
       CASE WHEN r.customer_id IS NOT NULL THEN rn <> 1 END AS is_repeat_purchase,
       CASE WHEN r.customer_id IS NOT NULL THEN coalesce(lower(trim(shp.segment)) = 'vip', false) END AS is_vip
FROM r LEFT JOIN shp USING (customer_id)"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue by shopper city over shoppers, their orders and lines (positive revenue only)."""
    t = Tables(spark, data_dir)
    per_order = facts.unique_lines(t.order_lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_gross()).alias("gross"))
    orders = facts.current_orders(t.shop_orders, "customer_id").select("order_id", "customer_id").join(per_order, "order_id", "left")
    per_customer = orders.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("n_lines"), F.lit(1))).alias("joined_rows"),
        F.count(F.lit(1)).alias("orders"), F.sum("gross").alias("revenue"))
    shoppers = facts.current_shoppers(t.shoppers, "city").select("customer_id", "city")
    out = shoppers.join(per_customer, "customer_id").groupBy("city").agg(
        F.sum("joined_rows").cast("bigint").alias("joined_rows"), F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return out.filter(F.col("revenue") > 0)


REVENUE_BY_CITY_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES) + """
SELECT s.city, count(o.order_id) AS joined_rows, count(DISTINCT o.order_id) AS orders,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM shp s LEFT JOIN cur o ON o.customer_id = s.customer_id LEFT JOIN ln l ON l.order_id = o.order_id
GROUP BY 1 HAVING sum(l.quantity * l.unit_price) > 0"""


def _buyers(t: Tables, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Current shoppers with at least one current order among the given lines."""
    order_ids = lines.select("order_id").distinct()
    customers = (facts.current_orders(t.shop_orders, "customer_id").join(order_ids, "order_id")
                 .select("customer_id").filter(F.col("customer_id").isNotNull()).distinct())
    return facts.current_shoppers(t.shoppers, *columns).join(customers, "customer_id", "left_semi").select(*columns)


def category_buyers(spark: SparkSession, data_dir: str, category_name: str = "Electrónica") -> DataFrame:
    """Shoppers who bought a product of the named category or any of its subcategories."""
    t = Tables(spark, data_dir)
    roots = t.categories.filter(F.col("name") == category_name).select("category_id")
    cats = descendants(t.categories, roots)
    products = t.products.join(cats, "category_id", "left_semi").select("product_id")
    products = bounded_broadcast(products, REFERENCE_ROW_BOUNDS["products"])
    lines = t.order_lines.join(products, "product_id", "left_semi")
    return _buyers(t, lines, ["customer_id", "full_name", "email"])


CATEGORY_BUYERS_SQL = with_("""RECURSIVE sub AS (
  SELECT category_id FROM categories WHERE name = 'Electrónica'
  UNION SELECT c.category_id FROM categories c JOIN sub ON c.parent_id = sub.category_id)""",
                            CURRENT_ORDERS, CURRENT_SHOPPERS) + """
SELECT customer_id, full_name, email FROM shp WHERE customer_id IN (
  SELECT o.customer_id FROM cur o JOIN order_lines l USING (order_id) JOIN products p USING (product_id)
  WHERE p.category_id IN (SELECT category_id FROM sub))"""


def big_line_buyers(spark: SparkSession, data_dir: str, threshold: float = 200) -> DataFrame:
    """Shoppers with at least one order line priced above ``threshold``."""
    t = Tables(spark, data_dir)
    lines = t.order_lines.filter(F.col("unit_price") > F.lit(threshold))
    return _buyers(t, lines, ["customer_id", "full_name", "city"])


BIG_LINE_BUYERS_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS) + """
SELECT customer_id, full_name, city FROM shp WHERE EXISTS (
  SELECT 1 FROM cur o JOIN order_lines l USING (order_id) WHERE o.customer_id = shp.customer_id AND l.unit_price > 200)"""


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's most recent current order, all orders tied at that time kept."""
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").select("order_id", "customer_id", "order_ts")
    latest = orders.groupBy("customer_id").agg(F.max("order_ts").alias("order_ts"))
    values = facts.order_totals(facts.unique_lines(t.order_lines)).select("order_id", "order_value")
    shoppers = facts.current_shoppers(t.shoppers, "full_name").select("customer_id", "full_name")
    return (orders.join(latest, ["customer_id", "order_ts"]).join(shoppers, "customer_id").join(values, "order_id", "left")
            .select("customer_id", "full_name", "order_id", "order_ts", "order_value"))


LATEST_ORDER_PER_CUSTOMER_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, ORDER_VALUES) + """
SELECT s.customer_id, s.full_name, o.order_id, o.order_ts, ov.order_value
FROM shp s JOIN cur o USING (customer_id) LEFT JOIN ov USING (order_id)
WHERE o.order_ts = (SELECT max(order_ts) FROM cur c2 WHERE c2.customer_id = s.customer_id)"""


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers breaking rules: VIPs with fewer than two orders, Premium with an order above 800."""
    t = Tables(spark, data_dir)
    shoppers = facts.current_shoppers(t.shoppers, "segment").select("customer_id", F.lower(F.trim("segment")).alias("seg"))
    per = _per_customer_orders(t).select("customer_id", "order_count", "max_spent")
    joined = shoppers.join(per, "customer_id", "left").select(
        "customer_id", "seg", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("orders"),
        F.col("max_spent").alias("max_order_value"))
    vip = joined.filter((F.col("seg") == "vip") & (F.col("orders") < 2)).withColumn("rule", F.lit("vip_few_orders"))
    premium = joined.filter((F.col("seg") == "premium") & (F.col("max_order_value") > 800)).withColumn(
        "rule", F.lit("premium_high_spend"))
    return vip.unionByName(premium).select("customer_id", "rule", "orders", "max_order_value")


BUSINESS_RULES_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, ORDER_VALUES, _PER_CUSTOMER_SQL) + """,
j AS (SELECT s.customer_id, lower(trim(s.segment)) AS seg, coalesce(pc.order_count, 0) AS orders, pc.max_spent AS max_order_value
      FROM shp s LEFT JOIN pc USING (customer_id))
SELECT customer_id, 'vip_few_orders' AS rule, orders, max_order_value FROM j WHERE seg = 'vip' AND orders < 2
UNION ALL
SELECT customer_id, 'premium_high_spend', orders, max_order_value FROM j WHERE seg = 'premium' AND max_order_value > 800"""


def shopper_subscriber_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who placed shop orders and also hold a streaming subscription."""
    t = Tables(spark, data_dir)
    orders = (t.shop_orders.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    subs = (t.subscriptions.select(F.col("user_id").alias("customer_id"), "subscription_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("subscriptions")))
    return orders.join(subs, "customer_id")


SHOPPER_SUBSCRIBER_OVERLAP_SQL = """
SELECT o.customer_id, o.orders, s.subscriptions FROM
  (SELECT customer_id, count(DISTINCT order_id) AS orders FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1) o
JOIN (SELECT user_id AS customer_id, count(DISTINCT subscription_id) AS subscriptions FROM subscriptions GROUP BY 1) s
USING (customer_id)"""


def rfm_segments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer against quintile cut points."""
    import datetime as dt

    from ..operators.ranks import exact_quantiles

    use_utc(spark)
    as_of = as_of or dt.date(2026, 1, 1)
    t = Tables(spark, data_dir)
    orders = facts.orders_with_value(t.shop_orders, t.order_lines, columns=("customer_id", "order_ts")).filter(
        F.col("customer_id").isNotNull())
    per = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max(F.to_date("order_ts"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY_SUM).alias("monetary")).cache()
    cuts = {"c1": 0.2, "c2": 0.4, "c3": 0.6, "c4": 0.8}

    def score(col: str):
        q = exact_quantiles(per, col, cuts).first()
        return sum((F.lit(q[k]) < F.col(col).cast("double")).cast("int") for k in cuts) if q else F.lit(0)

    return per.select(
        "customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
        (F.lit(5) - score("recency_days")).alias("r_score"), (F.lit(1) + score("frequency")).alias("f_score"),
        (F.lit(1) + score("monetary")).alias("m_score")).withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def subscription_command_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate subscription requests in order (user, plan, payment); rejections stored, acceptances emitted."""
    t = Tables(spark, data_dir)
    base = target or fresh_location(spark, "subscription_commands")
    subs = t.subscriptions.dropDuplicates(["subscription_id"])
    users = t.shoppers.select(F.col("customer_id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    plans = bounded_broadcast(t.plans.select("plan_id", F.col("available").alias("_available")),
                              REFERENCE_ROW_BOUNDS["plans"])
    j = subs.join(users, "user_id", "left").join(plans, "plan_id", "left")
    outcome = (F.when(F.col("_user").isNull(), "unknown_user")
               .when(~F.coalesce(F.col("_available"), F.lit(False)), "plan_unavailable")
               .when(~F.coalesce(F.col("payment_status") == "approved", F.lit(False)), "payment_failed")
               .otherwise("accepted"))
    checked = j.withColumn("outcome", outcome).cache()
    checked.filter(F.col("outcome") != "accepted").select("subscription_id", "user_id", "plan_id", "outcome") \
        .write.mode("overwrite").parquet(f"{base}/rejections")
    checked.filter(F.col("outcome") == "accepted").select(
        "subscription_id", "user_id", "plan_id", F.lit("subscription_created").alias("event_type"),
        F.col("created_at").alias("event_time")).write.mode("overwrite").parquet(f"{base}/events")
    return checked.select("subscription_id", "user_id", "plan_id", "outcome")


SUBSCRIPTION_COMMAND_VALIDATION_SQL = """
WITH s AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions)
SELECT s.subscription_id, s.user_id, s.plan_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shoppers sh WHERE sh.customer_id = s.user_id) THEN 'unknown_user'
            WHEN NOT coalesce((SELECT bool_or(available) FROM plans p WHERE p.plan_id = s.plan_id), false) THEN 'plan_unavailable'
            WHEN NOT coalesce(s.payment_status = 'approved', false) THEN 'payment_failed'
            ELSE 'accepted' END AS outcome
FROM s"""


CUSTOMER_DIMENSION_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, ORDER_VALUES, _PER_CUSTOMER_SQL) + """,
d AS (SELECT s.customer_id, s.email, CAST(s.registered_at AT TIME ZONE 'UTC' AS DATE) AS registration_date, s.segment,
             coalesce(pc.order_count, 0) AS total_orders, CAST(coalesce(pc.total_spent, 0) AS DECIMAL(38,2)) AS lifetime_value,
             pc.last_purchase, s.registered_at
      FROM shp s LEFT JOIN pc USING (customer_id)),
f AS (SELECT *, CASE WHEN total_orders > 0 THEN total_orders / greatest(1,
             datediff('month', registered_at AT TIME ZONE 'UTC', last_purchase AT TIME ZONE 'UTC') + 1) ELSE 0.0 END AS opm FROM d)
SELECT customer_id, email, registration_date, segment, total_orders, lifetime_value, last_purchase, opm AS orders_per_month,
       CASE WHEN lifetime_value >= 5000 THEN 'Platino' WHEN lifetime_value >= 2000 THEN 'Oro'
            WHEN lifetime_value >= 500 THEN 'Plata' ELSE 'Bronce' END AS value_tier,
       CASE WHEN total_orders = 0 THEN 'sin_compras' WHEN total_orders = 1 THEN 'unica_compra'
            WHEN opm >= 1 THEN 'frecuente' ELSE 'ocasional' END AS behavior_segment
FROM f"""
