"""Tables whose columns have defaults: declared when the table is made, or brought by a later batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import fresh_location
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables


def append_with_new_column(spark: SparkSession, path: str, batch: DataFrame, column: str, dtype: str,
                           default) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, adding ``column``; older rows read NULL.

    NULLs of the new column in the batch take ``default``.  Reading merges the
    file schemas, so no existing file is rewritten.
    """
    filled = batch.withColumn(column, F.coalesce(F.col(column).cast(dtype), F.lit(default).cast(dtype)))
    filled.write.mode("append").parquet(path)
    table = spark.read.option("mergeSchema", True).parquet(path)
    return table.select(*batch.columns)


def create_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Make the catalog table ``name`` anew with ``columns`` (SQL, defaults allowed), its rows in ``location``.

    An earlier table of that name is replaced in the catalog; its files stay.  Only tables with a location of their own are.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} keeps its rows in the warehouse; dropping it would delete them")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def insert_columns(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to ``table`` by naming their columns; the table supplies its defaults for the others."""
    rows.sparkSession.sql(f"INSERT INTO {table} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}", rows=rows)


def create_table_defaults(spark: SparkSession, data_dir: str, table: str = "product_listing") -> DataFrame:
    """A product table with a default stock of 0, filled by one insert with the stock and one without."""
    t = Tables(spark, data_dir)
    create_table(spark, table, "product_id BIGINT, name STRING, price DECIMAL(10,2), category STRING, stock INT DEFAULT 0",
                 fresh_location(spark, "create_table_defaults"))
    names = bounded_broadcast(t.categories.select("category_id", F.col("name").alias("category")), REFERENCE_ROW_BOUNDS["categories"])
    products = t.products.filter(F.col("current_price").isNotNull()).join(names, "category_id", "left").select(
        "product_id", "name", F.col("current_price").alias("price"), "category", F.col("stock_quantity").alias("stock"))
    insert_columns(products.filter("product_id % 2 = 0"), table)
    insert_columns(products.filter("product_id % 2 <> 0").drop("stock"), table)
    return spark.table(table)


CREATE_TABLE_DEFAULTS_SQL = """
SELECT product_id, p.name, current_price AS price, c.name AS category, CASE WHEN product_id % 2 = 0 THEN stock_quantity ELSE 0 END AS stock
FROM products p LEFT JOIN categories c USING (category_id) WHERE current_price IS NOT NULL"""
