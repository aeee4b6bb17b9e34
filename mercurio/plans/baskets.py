"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables


def associations(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """item, with_item, baskets, support, confidence, lift for every two items that share a basket, in both directions.

    ``baskets`` has one row for each basket and item in it.  Each pair is counted once, in one direction.
    """
    orders = baskets.select(basket).distinct().count()
    sizes = bounded_broadcast(baskets.groupBy(item).agg(F.count(F.lit(1)).alias("size")).checkpoint())
    pairs = (baskets.join(baskets.select(basket, F.col(item).alias("other")), basket).filter(F.col(item) < F.col("other"))
             .groupBy(item, "other").agg(F.count(F.lit(1)).alias("baskets")))
    pairs = pairs.join(sizes, item).join(sizes.select(F.col(item).alias("other"), F.col("size").alias("other_size")), "other")
    ways = [F.struct(F.col(a).alias(item), F.col(b).alias(f"with_{item}"), F.col(x).alias("size"), F.col(y).alias("with_size"))
            for a, b, x, y in ((item, "other", "size", "other_size"), ("other", item, "other_size", "size"))]
    confidence = F.col("baskets") / F.col("size")
    return (pairs.select("baskets", F.explode(F.array(*ways)).alias("w")).select("w.*", "baskets")
            .select(item, f"with_{item}", "baskets", (F.col("baskets") / F.lit(orders)).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("with_size") / F.lit(orders))).alias("lift")))


def basket_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of every two products that were ever ordered together."""
    ensure_checkpoint_dir(spark)
    lines = Tables(spark, data_dir).order_lines.select("order_id", "product_id").dropna()
    return associations(lines.distinct().checkpoint(), "order_id", "product_id")


BASKET_ASSOCIATIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS size FROM b GROUP BY 1), n AS (SELECT count(DISTINCT order_id) AS n FROM b),
j AS (SELECT x.product_id, y.product_id AS with_product_id, count(*) AS baskets
      FROM b x JOIN b y USING (order_id) WHERE x.product_id <> y.product_id GROUP BY 1, 2)
SELECT j.product_id, with_product_id, baskets, baskets / n AS support, baskets / p.size AS confidence, (baskets / p.size) / (q.size / n) AS lift
FROM j JOIN p USING (product_id) JOIN p q ON q.product_id = with_product_id, n"""
