"""Data-quality reports: column profiles, missing values, duplicates, constraint and integrity audits.

Each report is one pass of aggregates per table; constraint checks are joins
against distinct parent keys (never keys collected to Spark's driver), so they
scale with the tables they audit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, Tables


def table_profile(spark: SparkSession, data_dir: str, table: str = "shoppers") -> DataFrame:
    """Per column of ``table``: position, type, row count, non-NULL count and distinct values."""
    df = getattr(Tables(spark, data_dir), table)
    # one narrow scan per column: counting all distinct values in one pass would copy each row for every column
    profiles = [df.select(F.col(f.name).alias("v")).agg(
        F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("non_null"), F.countDistinct("v").alias("distinct_values"))
        for i, f in enumerate(df.schema.fields, 1)]
    return reduce(DataFrame.unionAll, profiles)


def null_profile(spark: SparkSession, data_dir: str, table: str = "shoppers") -> DataFrame:
    """Missing values per column of ``table``: count, percentage and completeness."""
    df = getattr(Tables(spark, data_dir), table)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"m_{i}")
                                                for i, c in enumerate(df.columns)]
    spec = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
                     for i, c in enumerate(df.columns)])
    out = df.agg(*aggs).select("_rows", F.inline(spec))
    pct = 100.0 * F.col("missing") / F.col("_rows")
    return out.select("column_name", "missing", pct.alias("missing_pct"), (100.0 - pct).alias("completeness_pct"))


def null_profile_by_group(spark: SparkSession, data_dir: str, table: str = "shoppers",
                          group: str = "region") -> DataFrame:
    """NULL counts per column within each non-NULL value of ``group``."""
    df = getattr(Tables(spark, data_dir), table).filter(F.col(group).isNotNull())
    cols = [c for c in df.columns if c != group]
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                *[F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)])
    spec = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
                     for i, c in enumerate(cols)])
    return agg.select(F.col(group).cast("string").alias("group_value"), "rows", F.inline(spec)).select(
        "group_value", "column_name", "rows", "missing")


SHOP_TABLES = ["shop_orders", "order_lines", "shoppers", "products", "categories", "sales_targets", "user_events",
               "stock_payloads", "plans", "subscriptions", "playback_events", "titles"]


def duplicate_report(spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SHOP_TABLES)) -> DataFrame:
    """Per table: rows, copies of whole rows after the first, copies of first-column keys after the first."""
    t = Tables(spark, data_dir)
    rows = []
    for name in tables:
        df = getattr(t, name)
        key = df.columns[0]
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        (F.countDistinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("keys")).first()
        distinct_rows = df.distinct().count()
        keys = counts["keys"] or 0
        rows.append((name, counts["rows"], counts["rows"] - distinct_rows, counts["rows"] - keys))
    return spark.createDataFrame(rows, "table_name string, rows bigint, duplicate_rows bigint, duplicate_keys bigint")


@dataclass(frozen=True)
class Constraint:
    name: str
    kind: str  # primary_key, unique, not_null, foreign_key, check
    table: str
    columns: tuple[str, ...]
    parent_table: str | None = None
    parent_column: str | None = None
    predicate: str | None = None


DEFAULT_CONSTRAINTS = [
    Constraint("pk_products", "primary_key", "products", ("product_id",)),
    Constraint("pk_categories", "primary_key", "categories", ("category_id",)),
    Constraint("pk_plans", "primary_key", "plans", ("plan_id",)),
    Constraint("pk_titles", "primary_key", "titles", ("content_id",)),
    Constraint("pk_order_lines", "primary_key", "order_lines", ("line_id",)),
    Constraint("fk_order_lines_order", "foreign_key", "order_lines", ("order_id",), "shop_orders", "order_id"),
    Constraint("fk_order_lines_product", "foreign_key", "order_lines", ("product_id",), "products", "product_id"),
    Constraint("fk_shop_orders_customer", "foreign_key", "shop_orders", ("customer_id",), "shoppers", "customer_id"),
    Constraint("fk_products_category", "foreign_key", "products", ("category_id",), "categories", "category_id"),
    Constraint("fk_categories_parent", "foreign_key", "categories", ("parent_id",), "categories", "category_id"),
    Constraint("fk_subscriptions_user", "foreign_key", "subscriptions", ("user_id",), "shoppers", "customer_id"),
    Constraint("fk_subscriptions_plan", "foreign_key", "subscriptions", ("plan_id",), "plans", "plan_id"),
    Constraint("fk_playback_content", "foreign_key", "playback_events", ("content_id",), "titles", "content_id"),
    Constraint("chk_order_lines_quantity", "check", "order_lines", ("quantity",), predicate="quantity > 0"),
    Constraint("chk_order_lines_unit_price", "check", "order_lines", ("unit_price",), predicate="unit_price > 0"),
    Constraint("chk_subscriptions_dates", "check", "subscriptions", ("start_date", "end_date"),
               predicate="end_date >= start_date"),
]


def constraint_violations(t: Tables, c: Constraint) -> DataFrame:
    df = getattr(t, c.table)
    cols = list(c.columns)
    if c.kind in ("primary_key", "unique"):
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        has_null = None
        for col in cols:
            cond = F.col(col).isNull()
            has_null = cond if has_null is None else has_null | cond
        bad = F.col("n") > 1
        if c.kind == "primary_key":
            bad = bad | has_null
        v = counted.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("violations"))
    elif c.kind == "not_null":
        cond = None
        for col in cols:
            x = F.col(col).isNull()
            cond = x if cond is None else cond | x
        v = df.agg(F.count_if(cond).alias("violations"))
    elif c.kind == "foreign_key":
        parent = getattr(t, c.parent_table).select(F.col(c.parent_column).alias(cols[0])).distinct()
        v = (df.filter(F.col(cols[0]).isNotNull()).join(parent, cols[0], "left_anti")
             .agg(F.count(F.lit(1)).alias("violations")))
    elif c.kind == "check":
        v = df.agg(F.count_if(~F.coalesce(F.expr(c.predicate), F.lit(True))).alias("violations"))
    else:
        raise ValueError(f"unknown constraint kind {c.kind!r}")
    return v.select(F.lit(c.name).alias("constraint_name"), F.lit(c.kind).alias("kind"),
                    F.lit(c.table).alias("table_name"), F.col("violations").cast("bigint"))


def constraint_audit(spark: SparkSession, data_dir: str,
                     constraints: Sequence[Constraint] = tuple(DEFAULT_CONSTRAINTS)) -> DataFrame:
    """Violations of declared primary-key, unique, not-null, foreign-key and check constraints."""
    t = Tables(spark, data_dir)
    parts = [constraint_violations(t, c) for c in constraints]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSTRAINT_AUDIT_SQL = """
SELECT 'pk_products' AS constraint_name, 'primary_key' AS kind, 'products' AS table_name,
  (SELECT coalesce(sum(n), 0) FROM (SELECT product_id, count(*) n FROM products GROUP BY 1) WHERE n > 1 OR product_id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'pk_categories', 'primary_key', 'categories',
  (SELECT coalesce(sum(n), 0) FROM (SELECT category_id, count(*) n FROM categories GROUP BY 1) WHERE n > 1 OR category_id IS NULL)::BIGINT
UNION ALL SELECT 'pk_plans', 'primary_key', 'plans',
  (SELECT coalesce(sum(n), 0) FROM (SELECT plan_id, count(*) n FROM plans GROUP BY 1) WHERE n > 1 OR plan_id IS NULL)::BIGINT
UNION ALL SELECT 'pk_titles', 'primary_key', 'titles',
  (SELECT coalesce(sum(n), 0) FROM (SELECT content_id, count(*) n FROM titles GROUP BY 1) WHERE n > 1 OR content_id IS NULL)::BIGINT
UNION ALL SELECT 'pk_order_lines', 'primary_key', 'order_lines',
  (SELECT coalesce(sum(n), 0) FROM (SELECT line_id, count(*) n FROM order_lines GROUP BY 1) WHERE n > 1 OR line_id IS NULL)::BIGINT
UNION ALL SELECT 'fk_order_lines_order', 'foreign_key', 'order_lines',
  (SELECT count(*) FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
UNION ALL SELECT 'fk_order_lines_product', 'foreign_key', 'order_lines',
  (SELECT count(*) FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'fk_shop_orders_customer', 'foreign_key', 'shop_orders',
  (SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'fk_products_category', 'foreign_key', 'products',
  (SELECT count(*) FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
UNION ALL SELECT 'fk_categories_parent', 'foreign_key', 'categories',
  (SELECT count(*) FROM categories WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
UNION ALL SELECT 'fk_subscriptions_user', 'foreign_key', 'subscriptions',
  (SELECT count(*) FROM subscriptions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'fk_subscriptions_plan', 'foreign_key', 'subscriptions',
  (SELECT count(*) FROM subscriptions WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL))
UNION ALL SELECT 'fk_playback_content', 'foreign_key', 'playback_events',
  (SELECT count(*) FROM playback_events WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT content_id FROM titles WHERE content_id IS NOT NULL))
UNION ALL SELECT 'chk_order_lines_quantity', 'check', 'order_lines', (SELECT count(*) FROM order_lines WHERE NOT coalesce(quantity > 0, true))
UNION ALL SELECT 'chk_order_lines_unit_price', 'check', 'order_lines', (SELECT count(*) FROM order_lines WHERE NOT coalesce(unit_price > 0, true))
UNION ALL SELECT 'chk_subscriptions_dates', 'check', 'subscriptions', (SELECT count(*) FROM subscriptions WHERE NOT coalesce(end_date >= start_date, true))"""


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan lines, orders of unknown customers and non-positive quantities, each with a pass flag."""
    t = Tables(spark, data_dir)
    order_ids = t.shop_orders.select("order_id").distinct()
    customers = t.shoppers.select("customer_id").distinct()
    orphan = t.order_lines.join(order_ids, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    unknown = (t.shop_orders.filter(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("v")))
    nonpos = t.order_lines.agg(F.count_if(F.col("quantity") <= 0).alias("v"))
    out = (orphan.select(F.lit("orphan_lines").alias("check_name"), "v")
           .unionByName(unknown.select(F.lit("unknown_customers").alias("check_name"), "v"))
           .unionByName(nonpos.select(F.lit("non_positive_quantity").alias("check_name"), "v")))
    return out.select("check_name", F.col("v").cast("bigint").alias("violations"), (F.col("v") == 0).alias("passed"))


INTEGRITY_REPORT_SQL = """
SELECT 'orphan_lines' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM order_lines l
  WHERE l.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'unknown_customers', count(*), count(*) = 0 FROM shop_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
UNION ALL
SELECT 'non_positive_quantity', count(*), count(*) = 0 FROM order_lines WHERE quantity <= 0"""

NULL_PROFILE_SQL = """
SELECT column_name, missing, 100.0 * missing / total AS missing_pct, 100.0 - 100.0 * missing / total AS completeness_pct
FROM (SELECT count(*) AS total,
             count(*) - count(customer_id) AS customer_id, count(*) - count(full_name) AS full_name,
             count(*) - count(email) AS email, count(*) - count(phone) AS phone, count(*) - count(age) AS age,
             count(*) - count(city) AS city, count(*) - count(region) AS region, count(*) - count(postal_code) AS postal_code,
             count(*) - count(segment) AS segment, count(*) - count(monthly_income) AS monthly_income,
             count(*) - count(monthly_spend) AS monthly_spend, count(*) - count(registered_at) AS registered_at,
             count(*) - count(updated_at) AS updated_at FROM shoppers)
UNPIVOT (missing FOR column_name IN (customer_id, full_name, email, phone, age, city, region, postal_code, segment,
                                      monthly_income, monthly_spend, registered_at, updated_at))"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"count(*) - count(DISTINCT {SCHEMAS[t].fieldNames()[0]}) - max(CASE WHEN {SCHEMAS[t].fieldNames()[0]} IS NULL THEN 1 ELSE 0 END) "
    f"AS duplicate_keys FROM {t}"
    for t in SHOP_TABLES)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS rows, "
    f"count({f.name}) AS non_null, count(DISTINCT {f.name}) AS distinct_values FROM shoppers"
    for i, f in enumerate(SCHEMAS["shoppers"].fields))

NULL_PROFILE_BY_GROUP_SQL = "\nUNION ALL\n".join(
    f"SELECT region AS group_value, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing "
    f"FROM shoppers WHERE region IS NOT NULL GROUP BY region"
    for c in SCHEMAS["shoppers"].fieldNames() if c != "region")
