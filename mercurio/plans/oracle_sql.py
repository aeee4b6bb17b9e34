"""Shared pieces of the reference SQL that states what the shop reports return.

The SQL runs on DuckDB with every extract registered as a view under its own
name; tests compare each Spark job with its statement.  These fragments define
the same cleaned views the jobs start from.
"""

CURRENT_ORDERS = """cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""

CURRENT_SHOPPERS = """shp AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)"""

UNIQUE_LINES = """ln AS (SELECT DISTINCT * FROM order_lines)"""

LINE_NET = "(quantity * unit_price - discount_amount + tax_amount + shipping_cost)"

ORDER_VALUES = """ov AS (
  SELECT order_id, CAST(sum(quantity * unit_price - discount_amount + tax_amount + shipping_cost) AS DECIMAL(38,2)) AS order_value
  FROM ln GROUP BY order_id)"""

VALUED = """vo AS (
  SELECT cur.*, ov.order_value, CAST(ov.order_value AS DOUBLE) AS value
  FROM cur JOIN ov USING (order_id) WHERE ov.order_value IS NOT NULL)"""

CATEGORY_TREE = """RECURSIVE tree AS (
  SELECT category_id, category_id AS top_category_id, 1 AS level FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, t.top_category_id, t.level + 1 FROM categories c JOIN tree t ON c.parent_id = t.category_id
  WHERE t.level < 1000)"""


def with_(*ctes: str) -> str:
    """A WITH clause over the given fragments (a RECURSIVE fragment must come first)."""
    body = ",\n".join(ctes)
    return "WITH " + body
