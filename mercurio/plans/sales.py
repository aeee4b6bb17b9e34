"""Sales KPI reports over the shop extracts.

Every report follows the same plan shape: unique lines are reduced to one row
per order (or per order and customer) before any join, so the large line table
is combined map-side and the joins that follow are narrow.  Dimensions with a
known row bound (products, categories, targets) are broadcast after a size
check; windows run only over already-aggregated rows (months, days, products of
one category), never over raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_gross, line_margin, line_net
from ..operators.joins import bounded_broadcast
from ..session import ensure_checkpoint_dir, fresh_location, use_utc
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .oracle_sql import CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES, CATEGORY_TREE, with_
from .storage import refresh_partitions, store_and_read

CHANNELS = ["web", "app", "marketplace", "store"]  # sales channels the pivots report, in column order


def _order_net(lines: DataFrame) -> DataFrame:
    """order_id -> net (sum of line net, NULL when none) and line count."""
    return lines.groupBy("order_id").agg(
        F.sum(line_net()).alias("net"), F.count(F.lit(1)).alias("lines"))


def _orders_with_net(t: Tables) -> DataFrame:
    """Current orders that have at least one unique line, with their net."""
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts", "channel")
    return orders.join(_order_net(facts.unique_lines(t.order_lines)), "order_id")


# ---------------------------------------------------------------- executive dashboard

def executive_dashboard_report(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    orders = facts.current_orders(shop_orders, "customer_id", "order_ts").join(
        _order_net(facts.unique_lines(order_lines)), "order_id")
    monthly = orders.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.sum("net").cast(MONEY_SUM).alias("monthly_revenue"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    prev = F.lag("monthly_revenue").over(Window.orderBy("year", "month"))
    return monthly.select(
        "year", "month", "monthly_revenue", "active_customers", "total_orders",
        (F.col("monthly_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        F.when(prev != 0, (F.col("monthly_revenue") - prev).cast("double") / prev.cast("double")).alias("growth_rate"),
    )


def executive_dashboard(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Monthly revenue, active customers, orders, mean order value and growth, stored as a table."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    report = executive_dashboard_report(t.shop_orders, t.order_lines)
    return store_and_read(report, target or fresh_location(spark, "executive_dashboard"))


EXECUTIVE_DASHBOARD_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
m AS (
  SELECT year(o.order_ts AT TIME ZONE 'UTC') AS year, month(o.order_ts AT TIME ZONE 'UTC') AS month,
         CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS monthly_revenue,
         count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.order_id) AS total_orders
  FROM ln l JOIN cur o USING (order_id) GROUP BY 1, 2)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, monthly_revenue, active_customers, total_orders,
       CAST(monthly_revenue AS DOUBLE) / total_orders AS avg_order_value,
       CASE WHEN lag(monthly_revenue) OVER (ORDER BY year, month) <> 0 THEN
         CAST(monthly_revenue - lag(monthly_revenue) OVER (ORDER BY year, month) AS DOUBLE)
         / CAST(lag(monthly_revenue) OVER (ORDER BY year, month) AS DOUBLE) END AS growth_rate
FROM m"""


# ---------------------------------------------------------------- monthly sales

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, distinct customers, orders and mean ticket per calendar month."""
    use_utc(spark)
    orders = _orders_with_net(Tables(spark, data_dir))
    return orders.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.sum("net").cast(MONEY_SUM).alias("net_sales"),
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    ).withColumn("mean_ticket", F.col("net_sales").cast("double") / F.col("orders"))


MONTHLY_SALES_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """
SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS net_sales,
       count(DISTINCT o.customer_id) AS customers, count(DISTINCT o.order_id) AS orders,
       CAST(CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS DOUBLE)
         / count(DISTINCT o.order_id) AS mean_ticket
FROM ln l JOIN cur o USING (order_id) GROUP BY 1"""


# ---------------------------------------------------------------- executive summary

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total sales, orders, mean ticket, top category with its sales, top region.

    Lines are joined to their orders once and reduced to a row for each product and region, from which all figures follow.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    lines = facts.unique_lines(t.order_lines).join(
        facts.current_orders(t.shop_orders, "shipping_region"), "order_id")
    # The first line of an order counts for the order.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("line_id")) == 1
    sums = (lines.select("product_id", "shipping_region", line_net().alias("net"), first.alias("first"))
            .groupBy("product_id", "shipping_region").agg(F.sum("net").cast(MONEY_SUM).alias("net"), F.count_if("first").alias("orders")).checkpoint())
    totals = sums.agg(F.sum("net").cast(MONEY_SUM).alias("total_sales"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    products = bounded_broadcast(t.products.select("product_id", "category_id"), REFERENCE_ROW_BOUNDS["products"])
    by_cat = (sums.groupBy("product_id").agg(F.sum("net").alias("net"))
              .join(products, "product_id")
              .groupBy("category_id").agg(F.sum("net").cast(MONEY_SUM).alias("sales"))
              .filter(F.col("category_id").isNotNull())
              .orderBy(F.col("sales").desc_nulls_last(), F.col("category_id")).limit(1))
    by_region = (sums.groupBy(F.trim("shipping_region").alias("region")).agg(F.sum("net").alias("sales"))
                 .filter(F.col("region").isNotNull())
                 .orderBy(F.col("sales").desc_nulls_last(), F.col("region")).limit(1))
    tot = totals.first()
    cat = by_cat.first()
    reg = by_region.first()
    row = (tot["total_sales"], tot["orders"],
           float(tot["total_sales"]) / tot["orders"] if tot["orders"] and tot["total_sales"] is not None else None,
           cat["category_id"] if cat else None, cat["sales"] if cat else None, reg["region"] if reg else None)
    return spark.createDataFrame([row], "total_sales decimal(38,2), orders bigint, mean_ticket double, "
                                        "top_category_id int, top_category_sales decimal(38,2), top_region string")


EXECUTIVE_SUMMARY_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
l AS (SELECT ln.*, cur.shipping_region,
             ln.quantity * ln.unit_price - ln.discount_amount + ln.tax_amount + ln.shipping_cost AS net
      FROM ln JOIN cur USING (order_id)),
tot AS (SELECT CAST(sum(net) AS DECIMAL(38,2)) AS total_sales, count(DISTINCT order_id) AS orders FROM l),
cat AS (SELECT p.category_id, CAST(sum(net) AS DECIMAL(38,2)) AS sales FROM l JOIN products p USING (product_id)
        WHERE p.category_id IS NOT NULL GROUP BY 1 ORDER BY sales DESC NULLS LAST, category_id LIMIT 1),
reg AS (SELECT trim(shipping_region) AS region, sum(net) AS sales FROM l WHERE shipping_region IS NOT NULL
        GROUP BY 1 ORDER BY sales DESC NULLS LAST, region LIMIT 1)
SELECT total_sales, orders, CAST(total_sales AS DOUBLE) / orders AS mean_ticket,
       CAST((SELECT category_id FROM cat) AS INT) AS top_category_id,
       (SELECT sales FROM cat) AS top_category_sales, (SELECT region FROM reg) AS top_region
FROM tot"""


# ---------------------------------------------------------------- pivots and profiles

def monthly_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per month, one column per sales channel."""
    use_utc(spark)
    orders = _orders_with_net(Tables(spark, data_dir))
    month = F.trunc(F.to_date("order_ts"), "month").alias("month")
    agg = orders.groupBy(month, "channel").agg(F.sum("net").alias("net"))
    wide = agg.groupBy("month").pivot("channel", CHANNELS).agg(F.first("net"))
    return wide.select("month", *[F.col(c).cast(MONEY_SUM).alias(c) for c in CHANNELS])


MONTHLY_CHANNEL_PIVOT_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
m AS (SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month, o.channel,
             l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost AS net
      FROM ln l JOIN cur o USING (order_id))
SELECT month,
  CAST(sum(net) FILTER (WHERE channel = 'web') AS DECIMAL(38,2)) AS web,
  CAST(sum(net) FILTER (WHERE channel = 'app') AS DECIMAL(38,2)) AS app,
  CAST(sum(net) FILTER (WHERE channel = 'marketplace') AS DECIMAL(38,2)) AS marketplace,
  CAST(sum(net) FILTER (WHERE channel = 'store') AS DECIMAL(38,2)) AS store
FROM m GROUP BY month"""


def region_channel_mean_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value by shipping region, one column per channel."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.valued_orders(t.shop_orders, t.order_lines).filter(F.col("shipping_region").isNotNull())
    agg = orders.groupBy("shipping_region", "channel").agg(
        F.sum("order_value").alias("s"), F.count("order_value").alias("n"))
    wide = agg.groupBy("shipping_region").pivot("channel", CHANNELS).agg(
        (F.first("s").cast("double") / F.first("n")))
    return wide.select("shipping_region", *[F.col(c).cast("double").alias(c) for c in CHANNELS])


REGION_CHANNEL_MEAN_PIVOT_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
ov AS (SELECT order_id, sum(quantity * unit_price - discount_amount + tax_amount + shipping_cost) AS v FROM ln GROUP BY 1),
o AS (SELECT cur.shipping_region, cur.channel, ov.v FROM cur JOIN ov USING (order_id)
      WHERE ov.v IS NOT NULL AND cur.shipping_region IS NOT NULL)
SELECT shipping_region,
  avg(CAST(v AS DOUBLE)) FILTER (WHERE channel = 'web') AS web,
  avg(CAST(v AS DOUBLE)) FILTER (WHERE channel = 'app') AS app,
  avg(CAST(v AS DOUBLE)) FILTER (WHERE channel = 'marketplace') AS marketplace,
  avg(CAST(v AS DOUBLE)) FILTER (WHERE channel = 'store') AS store
FROM o GROUP BY 1"""


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]  # ISO order, 1..7


def weekday_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean order value per ISO weekday; all seven days listed even when empty."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.orders_with_value(t.shop_orders, t.order_lines, columns=("order_ts",))
    day = ((F.dayofweek(F.to_date("order_ts")) + 5) % 7 + 1).alias("day_number")
    agg = orders.groupBy(day).agg(F.count(F.lit(1)).alias("orders"),
                                 F.avg(F.col("order_value").cast("double")).alias("mean_order_value"))
    domain = spark.createDataFrame([(i + 1, n) for i, n in enumerate(WEEKDAYS)], "day_number int, day_name string")
    return (domain.join(agg, "day_number", "left")
            .select("day_number", "day_name", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "mean_order_value"))


WEEKDAY_ORDER_PROFILE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
ov AS (SELECT order_id, sum(quantity * unit_price - discount_amount + tax_amount + shipping_cost) AS v FROM ln GROUP BY 1),
o AS (SELECT isodow(cur.order_ts AT TIME ZONE 'UTC') AS d, ov.v FROM cur LEFT JOIN ov USING (order_id)),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                               (6, 'Saturday'), (7, 'Sunday')) t(day_number, day_name))
SELECT CAST(days.day_number AS INT) AS day_number, day_name, count(o.d) AS orders, avg(CAST(o.v AS DOUBLE)) AS mean_order_value
FROM days LEFT JOIN o ON o.d = days.day_number GROUP BY 1, 2"""


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per payment method and each method's share of them."""
    orders = facts.current_orders(Tables(spark, data_dir).shop_orders).filter(F.col("payment_method").isNotNull())
    counts = orders.groupBy("payment_method").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.withColumn("share", F.col("orders") / total)


PAYMENT_METHOD_SHARE_SQL = with_(CURRENT_ORDERS) + """
SELECT payment_method, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE payment_method IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- category reports

def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level category's net sales and share of the total."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    lines = facts.unique_lines(t.order_lines).join(
        facts.current_orders(t.shop_orders, "order_id").select("order_id"), "order_id")
    by_product = lines.groupBy("product_id").agg(F.sum(line_net()).alias("net"))
    tops = facts.product_top_category(t.products, t.categories)
    names = bounded_broadcast(t.categories.select(F.col("category_id").alias("top_category_id"), "name"),
                              REFERENCE_ROW_BOUNDS["categories"])
    sales = (by_product.join(tops, "product_id").groupBy("top_category_id")
             .agg(F.sum("net").cast(MONEY_SUM).alias("sales")).join(names, "top_category_id"))
    return sales.select(
        F.col("top_category_id").alias("category_id"), "name", "sales",
        (F.col("sales").cast("double") / F.sum(F.col("sales").cast("double")).over(Window.partitionBy())).alias("share"))


CATEGORY_REVENUE_SHARE_SQL = with_(CATEGORY_TREE, CURRENT_ORDERS, UNIQUE_LINES) + """,
s AS (SELECT tree.top_category_id AS category_id,
             CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS sales
      FROM ln l JOIN cur USING (order_id) JOIN products p USING (product_id) JOIN tree ON tree.category_id = p.category_id
      GROUP BY 1)
SELECT CAST(s.category_id AS INT) AS category_id, c.name, s.sales, CAST(s.sales AS DOUBLE) / sum(CAST(s.sales AS DOUBLE)) OVER () AS share
FROM s JOIN categories c USING (category_id)"""


def _monthly_top_category_actuals(t: Tables) -> DataFrame:
    """month, category_id (top level), actual net sales of current orders."""
    lines = facts.unique_lines(t.order_lines).join(
        facts.current_orders(t.shop_orders, "order_ts").select("order_id", "order_ts"), "order_id")
    by_month_product = lines.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"), "product_id").agg(
        F.sum(line_net()).alias("net"))
    tops = facts.product_top_category(t.products, t.categories)
    return (by_month_product.join(tops, "product_id")
            .groupBy("month", F.col("top_category_id").alias("category_id"))
            .agg(F.sum("net").alias("actual")))


def _percent_of(part, whole):
    """``part`` / ``whole`` in percent to one decimal, halves to even, rounded once from an exact enough quotient."""
    return F.bround(part.cast("decimal(20,2)") * 100 / whole.cast("decimal(20,2)"), 1)


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales against target per top-level category, as a percentage to one decimal."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    actuals = _monthly_top_category_actuals(t)
    targets = t.sales_targets
    out = targets.join(actuals, ["month", "category_id"], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0)).cast(MONEY_SUM))
    return out.select(
        "month", "category_id", "target_amount", "actual",
        F.when(F.col("target_amount") != 0,
               _percent_of(F.col("actual"), F.col("target_amount"))).cast("double").alias("attainment"))


TARGET_ATTAINMENT_SQL = with_(CATEGORY_TREE, CURRENT_ORDERS, UNIQUE_LINES) + """,
a AS (SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month, tree.top_category_id AS category_id,
             sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS actual
      FROM ln l JOIN cur o USING (order_id) JOIN products p USING (product_id) JOIN tree ON tree.category_id = p.category_id
      GROUP BY 1, 2)
SELECT st.month, st.category_id, st.target_amount, CAST(coalesce(a.actual, 0) AS DECIMAL(38,2)) AS actual,
       CASE WHEN st.target_amount <> 0 THEN round_even(CAST(coalesce(a.actual, 0) AS DECIMAL(38,6)) * 100 / st.target_amount, 1) END::DOUBLE AS attainment
FROM sales_targets st LEFT JOIN a USING (month, category_id)"""


def _attainment_band(mean):
    return F.when(mean >= 100, "cumple").when(mean >= 95, "cerca").otherwise("bajo")


def attainment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row summarising monthly attainment over all months of the targets."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    targets = t.sales_targets
    actual = _monthly_top_category_actuals(t).join(
        targets.select("month", "category_id").distinct(), ["month", "category_id"]).groupBy("month").agg(
        F.sum("actual").alias("actual"))
    monthly = (targets.groupBy("month").agg(F.sum("target_amount").alias("target"))
               .join(actual, "month", "left")
               .withColumn("actual", F.coalesce("actual", F.lit(0)))
               .withColumn("att", F.when(F.col("target") != 0,
                                         _percent_of(F.col("actual"), F.col("target"))).cast("double")))
    w_first = Window.orderBy("month")
    w_last = Window.orderBy(F.col("month").desc())
    ranked = monthly.withColumn("_first", F.row_number().over(w_first)).withColumn("_last", F.row_number().over(w_last))
    best = F.min_by(F.struct("month", "att"), F.struct(-F.col("att"), F.col("month")))
    worst = F.min_by(F.struct("month", "att"), F.struct(F.col("att"), F.col("month")))
    summary = ranked.agg(
        F.bround(F.avg("att"), 1).alias("mean_attainment"),
        best.alias("best"), worst.alias("worst"),
        F.count_if(F.col("att") >= 100).alias("months_on_target"),
        F.count_if(F.col("att") < 95).alias("months_under_95"),
        F.avg(F.when(F.col("_last") <= 3, F.col("att"))).alias("_last3"),
        F.avg(F.when(F.col("_first") <= 3, F.col("att"))).alias("_first3"),
        F.coalesce(F.sum(F.when(F.col("att") < 95, F.col("target"))), F.lit(0)).cast(MONEY_SUM).alias("gap_target"),
        F.sum("actual").cast(MONEY_SUM).alias("total_actual"),
    )
    return summary.select(
        "mean_attainment", _attainment_band(F.col("mean_attainment")).alias("band"),
        F.col("best.month").alias("best_month"), F.col("best.att").alias("best_attainment"),
        F.col("worst.month").alias("worst_month"), F.col("worst.att").alias("worst_attainment"),
        "months_on_target", "months_under_95",
        F.when(F.col("_last3") > F.col("_first3"), "positiva").otherwise("estable").alias("trend"),
        "gap_target", "total_actual")


# ---------------------------------------------------------------- product performance

def product_performance(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Per product for one year: units, revenue, mean price, buyers and revenue rank in its category."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").filter(F.year("order_ts") == year).select(
        "order_id", "customer_id")
    lines = facts.unique_lines(t.order_lines).join(orders, "order_id")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum(line_net()).cast(MONEY_SUM).alias("total_revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_selling_price"),
        F.countDistinct("customer_id").alias("unique_customers"))
    products = bounded_broadcast(t.products.select("product_id", F.col("name").alias("product_name"), "category_id", "brand"),
                                 REFERENCE_ROW_BOUNDS["products"])
    joined = per_product.join(products, "product_id")
    rank = F.row_number().over(Window.partitionBy("category_id").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id")))
    return joined.select("product_id", "product_name", "category_id", "brand", "total_units_sold", "total_revenue",
                         "avg_selling_price", "unique_customers", rank.alias("category_rank"))


PRODUCT_PERFORMANCE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
pp AS (SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS total_units_sold,
              CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS total_revenue,
              avg(CAST(l.unit_price AS DOUBLE)) AS avg_selling_price, count(DISTINCT o.customer_id) AS unique_customers
       FROM ln l JOIN cur o USING (order_id) WHERE year(o.order_ts AT TIME ZONE 'UTC') = 2025 GROUP BY 1)
SELECT pp.product_id, p.name AS product_name, p.category_id, p.brand, total_units_sold, total_revenue, avg_selling_price,
       unique_customers,
       CAST(row_number() OVER (PARTITION BY p.category_id ORDER BY total_revenue DESC NULLS LAST, pp.product_id) AS INT) AS category_rank
FROM pp JOIN products p USING (product_id)"""


# ---------------------------------------------------------------- segment reports

def _customer_segments(t: Tables) -> DataFrame:
    shoppers = facts.current_shoppers(t.shoppers, "segment")
    return shoppers.select("customer_id", facts.segment_label().alias("segment")).filter(F.col("segment").isNotNull())


def quarterly_segment_sales(spark: SparkSession, data_dir: str, year: int = 2025,
                            segments: tuple[str, ...] = ("VIP", "Premium")) -> DataFrame:
    """Lines with net above 100 by quarter and segment for one year: count, net total, mean margin."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").filter(F.year("order_ts") == year).select(
        "order_id", "customer_id", F.quarter("order_ts").alias("quarter"))
    lines = (facts.unique_lines(t.order_lines).join(orders, "order_id")
             .withColumn("net", line_net()).filter(F.col("net") > 100).withColumn("margin", line_margin()))
    per_customer = lines.groupBy("customer_id", "quarter").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("net").alias("net"),
        F.sum("margin").alias("margin_sum"), F.count("margin").alias("margin_n"))
    seg = _customer_segments(t).filter(F.col("segment").isin(list(segments)))
    out = per_customer.join(seg, "customer_id").groupBy("quarter", "segment").agg(
        F.sum("sales").alias("sales"), F.sum("net").cast(MONEY_SUM).alias("sales_total"),
        (F.sum("margin_sum").cast("double") / F.sum("margin_n")).alias("margin_mean"))
    return out.select(F.lit(year).alias("year"), F.col("quarter").cast("int"), "segment", "sales",
                      "sales_total", "margin_mean")


_SEGMENT_SQL = """CASE lower(trim(segment)) WHEN 'vip' THEN 'VIP' WHEN 'premium' THEN 'Premium'
                  WHEN 'regular' THEN 'Regular' WHEN 'nuevo' THEN 'Nuevo' END"""

QUARTERLY_SEGMENT_SALES_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES) + """,
seg AS (SELECT customer_id, """ + _SEGMENT_SQL + """ AS segment FROM shp),
x AS (SELECT quarter(o.order_ts AT TIME ZONE 'UTC') AS quarter, seg.segment,
             l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost AS net,
             (l.quantity * l.unit_price - l.discount_amount - l.shipping_cost) * 0.3 AS margin
      FROM ln l JOIN cur o USING (order_id) JOIN seg USING (customer_id)
      WHERE year(o.order_ts AT TIME ZONE 'UTC') = 2025 AND seg.segment IN ('VIP', 'Premium'))
SELECT 2025 AS year, CAST(quarter AS INT) AS quarter, segment, count(*) AS sales,
       CAST(sum(net) AS DECIMAL(38,2)) AS sales_total, avg(CAST(margin AS DOUBLE)) AS margin_mean
FROM x WHERE net > 100 GROUP BY 2, 3"""


def monthly_segment_sales_report(t: Tables) -> DataFrame:
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").select(
        "order_id", "customer_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
    lines = facts.unique_lines(t.order_lines).join(orders, "order_id").withColumn("margin", line_margin())
    per_customer = lines.groupBy("customer_id", "year", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(line_net()).alias("net"),
        F.sum("margin").alias("margin_sum"), F.count("margin").alias("margin_n"))
    return per_customer.join(_customer_segments(t), "customer_id").groupBy("year", "month", "segment").agg(
        F.sum("sales").alias("sales"), F.sum("net").cast(MONEY_SUM).alias("sales_total"),
        (F.sum("margin_sum").cast("double") / F.sum("margin_n")).alias("margin_mean"))


def monthly_segment_sales(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Monthly line count, net total and mean margin per segment, stored partitioned by month."""
    use_utc(spark)
    report = monthly_segment_sales_report(Tables(spark, data_dir))
    stored = refresh_partitions(report, target or fresh_location(spark, "monthly_segment_sales"), ["year", "month"])
    return stored.select(F.col("year").cast("int"), F.col("month").cast("int"), "segment", "sales",
                         "sales_total", "margin_mean")


MONTHLY_SEGMENT_SALES_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES) + """,
seg AS (SELECT customer_id, """ + _SEGMENT_SQL + """ AS segment FROM shp)
SELECT CAST(year(o.order_ts AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(o.order_ts AT TIME ZONE 'UTC') AS INT) AS month,
       seg.segment, count(*) AS sales,
       CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS sales_total,
       avg(CAST((l.quantity * l.unit_price - l.discount_amount - l.shipping_cost) * 0.3 AS DOUBLE)) AS margin_mean
FROM ln l JOIN cur o USING (order_id) JOIN seg USING (customer_id) WHERE seg.segment IS NOT NULL GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- name reports

def _named_sales(t: Tables, orders: DataFrame, measure) -> DataFrame:
    lines = facts.unique_lines(t.order_lines).join(orders.select("order_id", "customer_id"), "order_id")
    per_pair = lines.withColumn("_v", measure).groupBy("customer_id", "product_id").agg(
        F.sum("_v").alias("s"), F.count("_v").alias("n"))
    shoppers = facts.current_shoppers(t.shoppers, "full_name").select("customer_id", F.col("full_name").alias("customer_name"))
    products = bounded_broadcast(t.products.select("product_id", F.col("name").alias("product_name"), "category_id"),
                                 REFERENCE_ROW_BOUNDS["products"])
    cats = bounded_broadcast(t.categories.select("category_id", F.col("name").alias("category_name")),
                             REFERENCE_ROW_BOUNDS["categories"])
    joined = per_pair.join(products, "product_id").join(cats, "category_id").join(shoppers, "customer_id")
    return joined.groupBy("customer_name", "product_name", "category_name").agg(
        F.sum("s").cast(MONEY_SUM).alias("total_sales"),
        (F.sum("s").cast("double") / F.sum("n")).alias("mean_ticket"))


def normalized_sales_report(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 1, 1),
                            end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Gross sales total and mean per customer, product and category name within a date range."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").filter(F.to_date("order_ts").between(F.lit(start), F.lit(end)))
    return _named_sales(t, orders, line_gross())


NORMALIZED_SALES_REPORT_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES) + """
SELECT s.full_name AS customer_name, p.name AS product_name, c.name AS category_name,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_sales, avg(CAST(l.quantity * l.unit_price AS DOUBLE)) AS mean_ticket
FROM ln l JOIN cur o USING (order_id) JOIN shp s ON s.customer_id = o.customer_id JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3"""


def dimensional_sales_report(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Net sales total and mean per customer, product and category name for one year."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "customer_id", "order_ts").filter(F.year("order_ts") == year)
    return _named_sales(t, orders, line_net())


DIMENSIONAL_SALES_REPORT_SQL = with_(CURRENT_ORDERS, CURRENT_SHOPPERS, UNIQUE_LINES) + """
SELECT s.full_name AS customer_name, p.name AS product_name, c.name AS category_name,
       CAST(sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS DECIMAL(38,2)) AS total_sales,
       avg(CAST(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost AS DOUBLE)) AS mean_ticket
FROM ln l JOIN cur o USING (order_id) JOIN shp s ON s.customer_id = o.customer_id JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE year(o.order_ts AT TIME ZONE 'UTC') = 2025
GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- time series

def rolling_anomalies(spark: SparkSession, data_dir: str, window: int = 7, k: float = 3.0) -> DataFrame:
    """Daily net sales against the trailing window's mean and spread; flags spikes."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    lines = facts.unique_lines(t.order_lines).join(
        facts.current_orders(t.shop_orders, "order_ts").select("order_id", F.to_date("order_ts").alias("day")), "order_id")
    daily = lines.groupBy("day").agg(F.sum(line_net()).alias("sales"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = days.join(daily, "day", "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast(MONEY_SUM))
    w = Window.orderBy("day").rowsBetween(-window, -1)
    idx = F.row_number().over(Window.orderBy("day"))
    enough = idx > window
    mean = F.when(enough, F.avg(F.col("sales").cast("double")).over(w))
    sd = F.when(enough, F.stddev_samp(F.col("sales").cast("double")).over(w))
    out = series.select("day", "sales", mean.alias("rolling_mean"), sd.alias("rolling_sd"))
    return out.withColumn("is_anomaly", F.coalesce(
        F.col("sales").cast("double") > F.col("rolling_mean") + k * F.col("rolling_sd"), F.lit(False)))


ROLLING_ANOMALIES_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES) + """,
d AS (SELECT CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS sales
      FROM ln l JOIN cur o USING (order_id) GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT span.day, CAST(coalesce(d.sales, 0) AS DECIMAL(38,2)) AS sales FROM span LEFT JOIN d USING (day)),
r AS (SELECT day, sales, row_number() OVER (ORDER BY day) AS i,
             avg(CAST(sales AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m,
             stddev_samp(CAST(sales AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sd
      FROM s)
SELECT day, sales, CASE WHEN i > 7 THEN m END AS rolling_mean, CASE WHEN i > 7 THEN sd END AS rolling_sd,
       coalesce(CAST(sales AS DOUBLE) > CASE WHEN i > 7 THEN m END + 3 * CASE WHEN i > 7 THEN sd END, false) AS is_anomaly
FROM r"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort ordering in each later month."""
    use_utc(spark)
    orders = facts.current_orders(Tables(spark, data_dir).shop_orders, "customer_id", "order_ts").filter(
        F.col("customer_id").isNotNull())
    active = orders.select("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id")
    offset = (F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month"))
    counts = joined.groupBy("cohort_month", offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_SQL = with_(CURRENT_ORDERS) + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
      FROM cur WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (SELECT c.cohort_month, CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INT) AS month_offset,
             count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT x.cohort_month, month_offset, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM x JOIN sz USING (cohort_month)"""


ATTAINMENT_SUMMARY_SQL = with_(CATEGORY_TREE, CURRENT_ORDERS, UNIQUE_LINES) + """,
a AS (SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month, tree.top_category_id AS category_id,
             sum(l.quantity * l.unit_price - l.discount_amount + l.tax_amount + l.shipping_cost) AS actual
      FROM ln l JOIN cur o USING (order_id) JOIN products p USING (product_id) JOIN tree ON tree.category_id = p.category_id
      GROUP BY 1, 2),
m AS (SELECT st.month, sum(st.target_amount) AS target,
             coalesce(sum(a.actual), 0) AS actual
      FROM sales_targets st LEFT JOIN a USING (month, category_id) GROUP BY 1),
r AS (SELECT month, target, actual,
             CASE WHEN target <> 0 THEN round_even(CAST(actual AS DECIMAL(38,6)) * 100 / target, 1) END::DOUBLE AS att,
             row_number() OVER (ORDER BY month) AS i, row_number() OVER (ORDER BY month DESC) AS j FROM m),
s AS (SELECT round_even(avg(att), 1) AS mean_attainment,
             arg_max(month, att * 1000000 - epoch(month) / 1e10) AS best_month, max(att) AS best_attainment,
             arg_min(month, att * 1000000 + epoch(month) / 1e10) AS worst_month, min(att) AS worst_attainment,
             count(*) FILTER (WHERE att >= 100) AS months_on_target, count(*) FILTER (WHERE att < 95) AS months_under_95,
             avg(att) FILTER (WHERE j <= 3) AS last3, avg(att) FILTER (WHERE i <= 3) AS first3,
             CAST(coalesce(sum(target) FILTER (WHERE att < 95), 0) AS DECIMAL(38,2)) AS gap_target,
             CAST(sum(actual) AS DECIMAL(38,2)) AS total_actual FROM r)
SELECT mean_attainment,
       CASE WHEN mean_attainment >= 100 THEN 'cumple' WHEN mean_attainment >= 95 THEN 'cerca' ELSE 'bajo' END AS band,
       best_month, best_attainment, worst_month, worst_attainment, months_on_target, months_under_95,
       CASE WHEN last3 > first3 THEN 'positiva' ELSE 'estable' END AS trend, gap_target, total_actual
FROM s"""
