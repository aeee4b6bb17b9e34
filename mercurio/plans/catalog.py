"""Catalogue and order-line reports: category tree, price rules, stock alerts, line totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..functions.money import MONEY_SUM, fact_net, line_gross, line_margin
from ..session import fresh_location, use_utc
from ..sources.payloads import unnest_stock_payloads
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .oracle_sql import CURRENT_ORDERS, UNIQUE_LINES, with_
from .storage import publish_version


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's level, top-level ancestor and full name path; broken chains flagged."""
    return facts.category_tree(Tables(spark, data_dir).categories)


def above_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced strictly above the mean price of their own category."""
    t = Tables(spark, data_dir)
    cats = bounded_broadcast(t.categories.select("category_id", F.col("name").alias("category_name")),
                             REFERENCE_ROW_BOUNDS["categories"])
    products = t.products.join(cats, "category_id")
    means = products.groupBy("category_id").agg(
        F.sum("current_price").alias("total"), F.count("current_price").alias("priced"),
        F.avg(F.col("current_price").cast("double")).alias("category_mean"))
    return (products.join(means, "category_id")
            # compared without the rounding of a division: equal prices are never above their own mean
            .filter(F.col("current_price") * F.col("priced").cast("decimal(12,0)") > F.col("total"))
            .select("product_id", "name", "current_price", "category_name", "category_mean"))


ABOVE_CATEGORY_AVERAGE_SQL = """
WITH p AS (SELECT p.*, c.name AS category_name FROM products p JOIN categories c USING (category_id)),
m AS (SELECT category_id, avg(CAST(current_price AS DOUBLE)) AS category_mean, sum(current_price) AS total, count(current_price) AS priced
      FROM p GROUP BY 1)
SELECT product_id, name, current_price, category_name, category_mean FROM p JOIN m USING (category_id)
WHERE CAST(current_price AS DECIMAL(20,2)) * priced > total"""


def product_name_search(spark: SparkSession, data_dir: str, text: str = "a") -> DataFrame:
    """Products whose name contains ``text``, ignoring letter case (accents still matter)."""
    products = Tables(spark, data_dir).products
    return (products.filter(F.lower("name").contains(F.lower(F.lit(text))))
            .select("product_id", "name", "current_price"))


PRODUCT_NAME_SEARCH_SQL = """
SELECT product_id, name, current_price FROM products WHERE contains(lower(name), 'a')"""


# Default reassignment rules, applied in order (the last matching rule wins):
# audio devices to Audio (70), tools to Oficina (90), footwear to Calzado (130).
DEFAULT_CATEGORY_RULES: list[tuple[tuple[str, ...], int]] = [
    (("Auricular", "Altavoz"), 70),
    (("Taladro", "Cuaderno"), 90),
    (("Zapatilla",), 130),
]


def _ascii_lower(col):
    """Lower-case ASCII letters only, as a case-insensitive LIKE of the catalogue database does."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reassign_categories(products: DataFrame, rules: Sequence[tuple[Sequence[str], int]]) -> DataFrame:
    name = _ascii_lower(F.col("name"))
    new = F.col("category_id")
    for patterns, category_id in rules:
        hit = None
        for p in patterns:
            cond = name.contains(_ascii_lower(F.lit(p)))
            hit = cond if hit is None else (hit | cond)
        new = F.when(F.coalesce(hit, F.lit(False)), F.lit(category_id)).otherwise(new)
    return products.withColumn("old_category_id", F.col("category_id")).withColumn(
        "category_id", new.cast("int"))


def conditional_category_update(spark: SparkSession, data_dir: str,
                                rules: Sequence[tuple[Sequence[str], int]] = tuple(DEFAULT_CATEGORY_RULES),
                                target: str | None = None) -> DataFrame:
    """Reassign categories by ordered name rules and publish the updated catalogue atomically."""
    updated = reassign_categories(Tables(spark, data_dir).products, rules)
    base = target or fresh_location(spark, "catalogue")
    publish_version(updated.drop("old_category_id"), base)
    return updated.select("product_id", "old_category_id", "category_id")


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose latest known stock (feed, else catalogue) is below their minimum stock."""
    t = Tables(spark, data_dir)
    reports = unnest_stock_payloads(t.stock_payloads)["rows"].filter(F.col("stock").isNotNull())
    latest = reports.groupBy("product_id").agg(
        F.max_by(F.struct("stock", "received_at"), F.struct("received_at", "element_index")).alias("r"))
    latest = latest.select("product_id", F.col("r.stock").alias("feed_stock"), F.col("r.received_at").alias("reported_at"))
    products = t.products.join(latest, "product_id", "left")
    has_feed = F.col("feed_stock").isNotNull()
    out = products.select(
        "product_id", "name",
        F.when(has_feed, F.col("feed_stock")).otherwise(F.col("stock_quantity")).cast("int").alias("stock"),
        "min_stock",
        F.when(has_feed, "feed").otherwise("catalog").alias("stock_source"),
        F.when(has_feed, F.col("reported_at")).alias("reported_at"))
    return out.filter(F.col("stock") < F.col("min_stock"))


def inventory_cover(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, days: int = 28) -> DataFrame:
    """Per product, how many days its latest known stock lasts at the rate of sale of the last ``days`` days.

    Without ``as_of`` the days end with that of the latest order.
    """
    use_utc(spark)
    t = Tables(spark, data_dir)
    reports = unnest_stock_payloads(t.stock_payloads)["rows"].filter(F.col("stock").isNotNull())
    latest = reports.groupBy("product_id").agg(
        F.max_by("stock", F.struct("received_at", "payload_id", "element_index")).alias("reported"))
    orders = facts.current_orders(t.shop_orders, "order_ts").select("order_id", F.to_date("order_ts").alias("day"))
    as_of = as_of or orders.agg(F.max("day")).first()[0]
    recent = orders.filter(F.col("day").between(F.date_sub(F.lit(as_of).cast("date"), days - 1), F.lit(as_of).cast("date")))
    sold = (facts.unique_lines(t.order_lines.select("line_id", "order_id", "product_id", "quantity")).filter("quantity > 0")
            .join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units")))
    stock = F.coalesce("reported", "stock_quantity").cast("int")
    covered = (t.products.select("product_id", "stock_quantity").join(latest, "product_id", "left").join(sold, "product_id", "left")
               .select("product_id", stock.alias("stock"), F.coalesce("units", F.lit(0)).cast("long").alias("units_sold")))
    return covered.withColumn("daily_units", F.col("units_sold") / F.lit(days)).withColumn(
        "days_of_cover", F.try_divide(F.greatest("stock", F.lit(0)), "daily_units"))


# ---------------------------------------------------------------- order lines

def product_sales_totals(spark: SparkSession, data_dir: str, min_units: int | None = None) -> DataFrame:
    """Units sold and gross revenue per product over all unique lines."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines).filter(F.col("product_id").isNotNull())
    out = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                          F.sum(line_gross()).cast(MONEY_SUM).alias("revenue"))
    if min_units is not None:
        out = out.filter(F.col("units") > min_units)
    return out


PRODUCT_SALES_TOTALS_SQL = with_(UNIQUE_LINES) + """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM ln WHERE product_id IS NOT NULL GROUP BY 1"""


def order_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: number of lines, total quantity and mean unit price."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity_total"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_unit_price"))


ORDER_LINE_STATS_SQL = with_(UNIQUE_LINES) + """
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity_total,
       avg(CAST(unit_price AS DOUBLE)) AS mean_unit_price FROM ln GROUP BY 1"""


def order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, its products in line order (NULL products kept in place)."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines)
    items = F.sort_array(F.collect_list(F.struct("line_no", "line_id", "product_id")))
    return lines.groupBy("order_id").agg(F.transform(items, lambda s: s["product_id"]).alias("products"))


def large_orders(spark: SparkSession, data_dir: str, threshold: float = 150) -> DataFrame:
    """Orders whose gross line value exceeds ``threshold`` (no header needed)."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines)
    out = lines.groupBy("order_id").agg(F.sum(line_gross()).cast(MONEY_SUM).alias("order_value"))
    return out.filter(F.col("order_value") > F.lit(threshold))


LARGE_ORDERS_SQL = with_(UNIQUE_LINES) + """
SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS order_value FROM ln GROUP BY 1
HAVING sum(quantity * unit_price) > 150"""


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order header does not exist (repeats kept)."""
    t = Tables(spark, data_dir)
    headers = t.shop_orders.select("order_id").distinct()
    return t.order_lines.join(headers, "order_id", "left_anti").select(*t.order_lines.columns)


ORPHAN_LINES_SQL = """
SELECT * FROM order_lines l WHERE l.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)"""


def fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unique line: gross, net and margin, exact decimals."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines)
    return lines.select("line_id", line_gross().alias("gross"), fact_net().alias("net"), line_margin().alias("margin"))


FACT_MEASURES_SQL = with_(UNIQUE_LINES) + """
SELECT line_id, CAST(quantity * unit_price AS DECIMAL(21,2)) AS gross,
       CAST(quantity * unit_price - discount_amount + shipping_cost + tax_amount AS DECIMAL(24,2)) AS net,
       CAST((quantity * unit_price - discount_amount - shipping_cost) * 0.3 AS DECIMAL(25,3)) AS margin FROM ln"""


_REPORTED_STOCK = """p AS (SELECT payload_id, received_at, body FROM stock_payloads
           WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'ok'),
e AS (SELECT p.received_at, p.payload_id, CAST(u.i AS BIGINT) AS idx,
             TRY_CAST(json_extract_string(json_extract(p.body, '$.data'), '$[' || u.i || '].id') AS BIGINT) AS product_id,
             TRY_CAST(json_extract_string(json_extract(p.body, '$.data'), '$[' || u.i || '].stock') AS BIGINT) AS stock
      FROM p, LATERAL (SELECT unnest(range(CAST(json_array_length(json_extract(p.body, '$.data')) AS BIGINT))) AS i) u)"""

LOW_STOCK_ALERTS_SQL = with_(_REPORTED_STOCK) + """,
l AS (SELECT product_id, stock, received_at FROM e WHERE stock IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, idx DESC) = 1)
SELECT pr.product_id, pr.name, CAST(coalesce(l.stock, pr.stock_quantity) AS INT) AS stock, pr.min_stock,
       CASE WHEN l.stock IS NOT NULL THEN 'feed' ELSE 'catalog' END AS stock_source, l.received_at AS reported_at
FROM products pr LEFT JOIN l USING (product_id)
WHERE coalesce(l.stock, pr.stock_quantity) < pr.min_stock"""

ORDER_PRODUCT_LISTS_SQL = """
SELECT order_id, list(product_id ORDER BY line_no, line_id) AS products FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1"""

CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE t AS (
  SELECT category_id, 1 AS level, category_id AS top, name AS path FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, t.level + 1, t.top, t.path || ' > ' || c.name FROM categories c JOIN t ON c.parent_id = t.category_id
  WHERE t.level < 1000)
SELECT c.category_id, c.parent_id, CAST(t.level AS INT) AS level, t.top AS top_category_id, t.path, t.level IS NULL AS is_orphan
FROM categories c LEFT JOIN t USING (category_id)"""

INVENTORY_COVER_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, _REPORTED_STOCK) + """,
l AS (SELECT product_id, stock FROM e WHERE stock IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, payload_id DESC, idx DESC) = 1),
d AS (SELECT order_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS day, max(CAST(order_ts AT TIME ZONE 'UTC' AS DATE)) OVER () AS as_of FROM cur),
u AS (SELECT product_id, sum(quantity) AS units FROM ln JOIN d USING (order_id) WHERE quantity > 0 AND day > as_of - 28 GROUP BY 1)
SELECT product_id, CAST(coalesce(stock, stock_quantity) AS INT) AS stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       coalesce(units, 0) / 28 AS daily_units,
       CASE WHEN units > 0 THEN greatest(coalesce(stock, stock_quantity), 0) / (units / 28) END AS days_of_cover
FROM products LEFT JOIN l USING (product_id) LEFT JOIN u USING (product_id)"""
