"""Exploratory summaries: spread of order value, correlations with a target, strongest pairs,
and a parameterised text filter.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import line_gross
from ..operators.groups import apply_to_groups, excess_kurtosis
from ..operators.joins import bounded_broadcast
from ..session import use_utc
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from . import facts
from .describe import order_values
from .oracle_sql import CURRENT_ORDERS, ORDER_VALUES, UNIQUE_LINES, VALUED, with_
from .regression import PREDICTORS, model_rows


def order_value_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: range, sample variance, standard deviation and coefficient of variation of order value."""
    v = order_values(spark, data_dir)
    out = v.groupBy("channel").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), (F.max("value") - F.min("value")).alias("range"),
        F.var_samp("value").alias("variance"), F.stddev_samp("value").alias("sd"))
    return out.withColumn("cv", F.when(F.col("mean") != 0, F.col("sd") / F.col("mean")))


ORDER_VALUE_DISPERSION_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """
SELECT channel, count(*) AS n, avg(value) AS mean, max(value) - min(value) AS range, var_samp(value) AS variance,
       stddev_samp(value) AS sd, CASE WHEN avg(value) <> 0 THEN stddev_samp(value) / avg(value) END AS cv
FROM vo GROUP BY 1"""


def _pearson(x: str, y: str):
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _strength(r):
    return F.when(F.abs(r) > 0.6, "fuerte").when(F.abs(r) > 0.3, "moderada").otherwise("débil")


def spend_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each spend-model predictor with customer spend, strongest first."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir))
    wide = rows.agg(*[_pearson(x, "y").alias(x) for x in PREDICTORS])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(x).alias("variable"), F.col(x).alias("r")) for x in PREDICTORS])))
    # four predictors: ranking them needs no partitioning
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), "variable"))
    return long.select("variable", "r", _strength(F.col("r")).alias("strength"), rank.alias("rank"))




def strongest_correlations(spark: SparkSession, data_dir: str, threshold: float = 0.3, k: int = 10) -> DataFrame:
    """Distinct pairs of spend-model variables with |r| above ``threshold``, strongest first, at most ``k``."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir))
    names = ["y", *PREDICTORS]
    pairs = list(combinations(names, 2))
    wide = rows.agg(*[_pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"{a}__{b}").alias("r"))
                                          for a, b in pairs])))
    kept = long.filter(F.abs("r") > threshold).orderBy(F.abs("r").desc(), "x", "y").limit(k)
    return kept.select("x", "y", "r", _strength(F.col("r")).alias("strength"))


def products_priced_from(spark: SparkSession, data_dir: str, min_price: float = 100.0) -> DataFrame:
    """Products at or above a price, filtered by a SQL predicate with a bound parameter."""
    Tables(spark, data_dir).products.createOrReplaceTempView("catalogue_products")
    return spark.sql("SELECT product_id, name, current_price FROM catalogue_products WHERE current_price >= :min_price",
                     args={"min_price": min_price})


PRODUCTS_PRICED_FROM_SQL = "SELECT product_id, name, current_price FROM products WHERE current_price >= 100.0"


def group_apply(spark: SparkSession, data_dir: str, function: Callable[[np.ndarray], float | None] = excess_kurtosis,
                max_rows: int = 10_000_000) -> DataFrame:
    """A caller's ``function`` of all line amounts of each product category; a category above ``max_rows`` ends the job."""
    t = Tables(spark, data_dir)
    products = bounded_broadcast(t.products.select("product_id", "category_id"), REFERENCE_ROW_BOUNDS["products"])
    lines = facts.unique_lines(t.order_lines).select("product_id", line_gross().alias("amount")).filter("amount is not null")
    return apply_to_groups(lines.join(products, "product_id", "left"), "category_id", "amount", function, max_rows)


GROUP_APPLY_SQL = """
WITH a AS (SELECT category_id, CAST(quantity * unit_price AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM order_lines) LEFT JOIN products USING (product_id)
           WHERE quantity * unit_price IS NOT NULL),
m AS (SELECT category_id, count(*) AS n, avg(x) AS mean, min(x) AS low, max(x) AS high FROM a GROUP BY 1),
k AS (SELECT m.category_id, any_value(n) AS n, any_value(low) AS low, any_value(high) AS high, avg((x - mean) ** 2) AS m2, avg((x - mean) ** 4) AS m4
      FROM a JOIN m ON a.category_id IS NOT DISTINCT FROM m.category_id GROUP BY 1)
SELECT category_id, n, CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0
       ELSE (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / m2 ** 2 - 3) + 6) END AS result FROM k"""
