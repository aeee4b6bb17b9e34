"""Shared derived datasets of the shop: current orders, unique lines, order values.

The extracts are change logs.  Every report starts from the same cleaned views:

* current orders -- per ``order_id`` the version with the greatest ``updated_at``;
* unique lines   -- ``order_lines`` with repeated rows removed (rows that share a
  ``line_id`` are identical copies);
* current shoppers -- per ``customer_id`` the version with the greatest ``updated_at``;
* order values   -- per order, the sum of its line nets (NULL lines skipped).

Order values are computed by aggregating lines per ``order_id`` before the join
to the orders, so the large line table is reduced map-side and the join is
one-to-one on a key both sides are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_net
from ..operators.hierarchy import resolve_tree
from ..operators.joins import bounded_broadcast
from ..operators.versions import latest_by
from ..sources.tables import REFERENCE_ROW_BOUNDS


def _pruned(df: DataFrame, key: str, columns) -> DataFrame:
    """Keep only the key, the version column and ``columns`` before picking versions.

    The version pick packs the kept columns into one struct, which hides them
    from column pruning; selecting first keeps the scan narrow.
    """
    if not columns:
        return df
    keep = [key, "updated_at", *[c for c in columns if c not in (key, "updated_at")]]
    return df.select(*keep)


def current_orders(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """Per order_id the version with the greatest updated_at (optionally only some columns)."""
    return latest_by(_pruned(shop_orders, "order_id", columns), "order_id", "updated_at")


def current_shoppers(shoppers: DataFrame, *columns: str) -> DataFrame:
    """Per customer_id the version with the greatest updated_at (optionally only some columns)."""
    return latest_by(_pruned(shoppers, "customer_id", columns), "customer_id", "updated_at")


def unique_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.dropDuplicates(["line_id"])


def order_totals(lines: DataFrame) -> DataFrame:
    """order_id, order_value (sum of line net, NULL when no line has one), line_count."""
    return lines.groupBy("order_id").agg(
        F.sum(line_net()).cast(MONEY_SUM).alias("order_value"),
        F.count(F.lit(1)).alias("line_count"),
    )


def orders_with_value(shop_orders: DataFrame, order_lines: DataFrame, *, how: str = "left",
                      columns: tuple[str, ...] = ()) -> DataFrame:
    """Current orders with their order value (``how='inner'`` keeps only orders that have lines)."""
    totals = order_totals(unique_lines(order_lines))
    return current_orders(shop_orders, *columns).join(totals, "order_id", how)


def valued_orders(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current orders that have a non-NULL value, with ``value`` as a double for statistics."""
    return (orders_with_value(shop_orders, order_lines, how="inner", columns=("channel", "customer_id", "order_ts",
                                                                         "shipping_region"))
            .filter(F.col("order_value").isNotNull())
            .withColumn("value", F.col("order_value").cast("double")))


def category_tree(categories: DataFrame) -> DataFrame:
    return resolve_tree(categories, "category_id", "parent_id", "name")


def product_top_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> top_category_id for products whose category chain ends at a root."""
    tree = category_tree(categories).filter(~F.col("is_orphan")).select("category_id", "top_category_id")
    prods = products.select("product_id", "category_id")
    return bounded_broadcast(prods.join(tree, "category_id").select("product_id", "top_category_id"),
                             REFERENCE_ROW_BOUNDS["products"])


def segment_label(col: str = "segment"):
    """Canonical segment name: trimmed, case ignored, reported as VIP/Premium/Regular/Nuevo."""
    s = F.lower(F.trim(F.col(col)))
    return (F.when(s == "vip", "VIP").when(s == "premium", "Premium")
            .when(s == "regular", "Regular").when(s == "nuevo", "Nuevo"))
