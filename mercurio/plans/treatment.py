"""Treat missing and extreme values of shoppers, and report what each treatment changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whole_number
from ..operators.ranks import exact_quantiles
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.tables import Tables
from . import facts
from .storage import store_and_read, write_table

MEASURES = ("age", "age_capped", "income", "income_log")


def _missing(rows: DataFrame, *by: str) -> DataFrame:
    """by..., column, missing, percent for the measures as they came."""
    shares = [F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("missing"),
                       (100 * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias("percent")) for c in ("age", "income")]
    return rows.groupBy(*by).agg(F.array(*shares).alias("columns")).select(*by, F.explode("columns").alias("c")).select(*by, "c.*")


def fences(rows: DataFrame, columns: tuple[str, ...], reach: float = 1.5) -> dict[str, tuple[float, float]]:
    """For each column, its quartiles moved outwards by ``reach`` times their distance.  All columns are ranked in one pass."""
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in columns])).alias("m")).select("m.*")
    quartiles = exact_quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, by=["measure"]).collect()  # one row for each column
    return {r.measure: (r.q1 - reach * (r.q3 - r.q1), r.q3 + reach * (r.q3 - r.q1)) for r in quartiles}


def shopper_outlier_treatment(spark: SparkSession, data_dir: str, oldest: int = 80, target: str | None = None) -> DataFrame:
    """Fill missing ages (mean) and incomes (median), cap ages, take logarithms of incomes, and flag each one's outliers.

    Next to the treated table, ``missing``, ``missing_by_segment`` and ``outliers`` report on the treatment.
    """
    target = target or fresh_location(spark, "shopper_outlier_treatment")
    ensure_checkpoint_dir(spark)
    shoppers = facts.current_shoppers(Tables(spark, data_dir).shoppers, "age", "monthly_income", "segment").select(
        "customer_id", facts.segment_label().alias("segment"), whole_number("age").cast("double").alias("age"),
        F.col("monthly_income").alias("income")).checkpoint()
    write_table(_missing(shoppers), f"{target}/missing")
    write_table(_missing(shoppers, "segment"), f"{target}/missing_by_segment")
    mean_age = shoppers.agg(F.avg("age")).first()[0]
    middle = exact_quantiles(shoppers, "income", {"m": 0.5}).first()
    age = F.coalesce("age", F.lit(mean_age).cast("double"))
    income = F.coalesce("income", F.lit(middle.m if middle else None).cast("double"))
    treated = shoppers.select("customer_id", age.alias("age"), F.least(age, F.lit(float(oldest))).alias("age_capped"), income.alias("income"),
                              F.when(income > -1, F.log1p(income)).alias("income_log")).checkpoint()
    bounds = fences(treated, MEASURES)
    flags = []
    for c in MEASURES:
        low, high = bounds.get(c, (None, None))
        outside = (F.col(c) < F.lit(low).cast("double")) | (F.col(c) > F.lit(high).cast("double"))
        flags.append(F.coalesce(outside, F.lit(False)).alias(f"{c}_outlier"))
    result = store_and_read(treated.select("*", *flags), f"{target}/treated")
    counts = [F.struct(F.lit(before).alias("column"), F.count_if(F.col(f"{before}_outlier")).alias("before"), F.count_if(F.col(f"{after}_outlier")).alias("after"))
              for before, after in (("age", "age_capped"), ("income", "income_log"))]
    write_table(result.agg(F.array(*counts).alias("c")).select(F.explode("c").alias("c")).select("c.*"), f"{target}/outliers")
    return result


SHOPPER_OUTLIER_TREATMENT_SQL = """
WITH c AS (SELECT customer_id, monthly_income AS income,
                  CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INT) END AS age
           FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
t AS (SELECT customer_id, coalesce(age, avg(age) OVER ()) AS age, coalesce(income, (SELECT quantile_cont(income, 0.5) FROM c)) AS income FROM c),
v AS (SELECT customer_id, age, least(age, 80) AS age_capped, income, CASE WHEN income > -1 THEN ln(1 + income) END AS income_log FROM t),
q AS (SELECT quantile_cont(age, [0.25, 0.75]) AS a, quantile_cont(age_capped, [0.25, 0.75]) AS b, quantile_cont(income, [0.25, 0.75]) AS i,
             quantile_cont(income_log, [0.25, 0.75]) AS l FROM v)
SELECT customer_id, age, age_capped, income, income_log,
       age < a[1] - 1.5 * (a[2] - a[1]) OR age > a[2] + 1.5 * (a[2] - a[1]) AS age_outlier,
       age_capped < b[1] - 1.5 * (b[2] - b[1]) OR age_capped > b[2] + 1.5 * (b[2] - b[1]) AS age_capped_outlier,
       income < i[1] - 1.5 * (i[2] - i[1]) OR income > i[2] + 1.5 * (i[2] - i[1]) AS income_outlier,
       coalesce(income_log < l[1] - 1.5 * (l[2] - l[1]) OR income_log > l[2] + 1.5 * (l[2] - l[1]), false) AS income_log_outlier
FROM v, q"""
