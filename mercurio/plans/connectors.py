"""Jobs that move the shopper extract to and from an external relational database.

They need a database server reachable over JDBC; ``url`` and ``properties``
(driver class, user, password) come from the caller's configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import jdbc
from ..sources.tables import SCHEMAS, Tables


def jdbc_append(spark: SparkSession, data_dir: str, url: str, table: str = "shoppers",
                properties: dict | None = None) -> DataFrame:
    """Append every shopper row to ``table`` in batches of 1,000; returns the rows sent."""
    rows = Tables(spark, data_dir).shoppers
    jdbc.append(rows, url, table, 1000, properties)
    return rows


def jdbc_extract(spark: SparkSession, url: str, table: str = "shoppers", partitions: int = 16,
                 properties: dict | None = None) -> DataFrame:
    """Read the shopper table in parallel ranges of customer_id under its declared schema."""
    return jdbc.read_parallel(spark, url, table, "customer_id", SCHEMAS["shoppers"], partitions, properties)
