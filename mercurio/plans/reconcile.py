"""Load several tables in turn and account for every source row: kept, repeated or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast, looked_up
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .storage import write_table


def counted_write(rows: DataFrame, path: str, **seen: Observation) -> dict[str, int]:
    """Write ``rows`` and return what the observations counted on the way, by name, with the rows found in the table as ``target``."""
    write_table(rows, path)
    return {name: o.get["rows"] for name, o in seen.items()} | {"target": rows.sparkSession.read.parquet(path).count()}


def observed(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, counted while they pass."""
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def load_reconciliation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load customers, products and sales, then tell for each how many source rows were loaded, repeated and rejected.

    Rows are counted while they are written, not by another scan of the source.  ``rejected_sales`` holds the number
    of rejected lines by what was wrong with them.
    """
    t, target = Tables(spark, data_dir), target or fresh_location(spark, "load_reconciliation")
    shoppers, source = observed(t.shoppers)
    customers = counted_write(facts.current_shoppers(shoppers), f"{target}/customers", source=source)
    customers |= {"rejected": 0}
    listed, source = observed(t.products)
    products = counted_write(listed.filter(F.col("current_price").isNotNull()), f"{target}/products", source=source)
    products |= {"rejected": products["source"] - products["target"]}

    known_products = bounded_broadcast(spark.read.parquet(f"{target}/products").select("product_id", F.lit(True).alias("has_product")).distinct(),
                                       REFERENCE_ROW_BOUNDS["products"])
    known_customers = spark.read.parquet(f"{target}/customers").select("customer_id", F.lit(True).alias("has_customer"))
    buyers = looked_up(facts.current_orders(t.shop_orders, "customer_id").select("order_id", "customer_id"), known_customers, ["customer_id"])
    lines, source = observed(t.order_lines)
    failed = (F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "quantity or unit_price")
              .when(F.col("has_product").isNull(), "product_id").when(F.col("has_customer").isNull(), "customer_id"))
    ensure_checkpoint_dir(spark)
    judged = (facts.unique_lines(lines).join(known_products, "product_id", "left").join(buyers.select("order_id", "has_customer"), "order_id", "left")
              .select(*t.order_lines.columns, failed.alias("failed")).checkpoint())
    accepted = judged.filter("failed is null").drop("failed")
    sales = {"source": source.get["rows"]} | counted_write(accepted, f"{target}/sales")
    reasons = judged.filter("failed is not null").groupBy("failed").agg(F.count(F.lit(1)).alias("rows"))
    write_table(reasons, f"{target}/rejected_sales")
    sales |= {"rejected": spark.read.parquet(f"{target}/rejected_sales").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]}
    rows = [(name, c["source"], c["source"] - c["rejected"] - c["target"], c["rejected"], c["target"])
            for name, c in (("customers", customers), ("products", products), ("sales", sales))]
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, repeated_rows bigint, rejected_rows bigint, target_rows bigint")


LOAD_RECONCILIATION_SQL = """
WITH o AS (SELECT order_id, customer_id FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT count(*) AS n, count(*) FILTER (quantity IS NOT NULL AND unit_price IS NOT NULL
             AND product_id IN (SELECT product_id FROM products WHERE current_price IS NOT NULL)
             AND order_id IN (SELECT order_id FROM o WHERE customer_id IN (SELECT customer_id FROM shoppers))) AS kept FROM l)
SELECT 'customers' AS table_name, count(*) AS source_rows, count(*) - count(DISTINCT customer_id) AS repeated_rows, 0 AS rejected_rows,
       count(DISTINCT customer_id) AS target_rows FROM shoppers
UNION ALL SELECT 'products', count(*), 0, count(*) - count(current_price), count(current_price) FROM products
UNION ALL SELECT 'sales', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines) - n, n - kept, kept FROM s"""
