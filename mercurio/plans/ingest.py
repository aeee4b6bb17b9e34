"""Load delimited sales files in which some fields hold unreadable text.

A bad field never fails the load and never costs the row: the field becomes NULL, and the row is also put into
quarantine with the text of all its fields as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import typed_value
from ..session import fresh_location
from .storage import write_table

SALES_FILE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)), T.StructField("sale_date", T.DateType())])


def read_tolerant(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """The columns of ``schema``, bad_field and original: one row for each data line of delimited files with a header.

    ``bad_field`` names the first field that holds no value of its type, ``original`` the texts of all fields.  Fields
    hold no line breaks, so that large files can be split between tasks.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(texts).option("header", True).option("sep", sep).option("escape", '"').csv(path)
    original = rows.select(F.struct(*texts.names).alias("original"))
    typed = original.select(*[typed_value(F.col(f"original.{f.name}"), f.dataType).alias(f.name) for f in schema.fields], "original")
    bad = [F.when((F.col(f"original.{c}") != "") & F.col(c).isNull(), F.lit(c)) for c in schema.names]
    return typed.withColumn("bad_field", F.coalesce(*bad)).select(*schema.names, "bad_field", "original")


def load_sales_files(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the typed rows of the sales files at ``path``, and those with an unreadable field to quarantine too."""
    target = target or fresh_location(spark, "sales_files")
    write_table(read_tolerant(spark, path, SALES_FILE), f"{target}/read")
    rows = spark.read.parquet(f"{target}/read")
    write_table(rows.filter("bad_field is not null").select("bad_field", "original.*"), f"{target}/quarantine")
    write_table(rows.drop("original"), f"{target}/sales")
    return spark.read.parquet(f"{target}/sales")
