"""Cleaning and repair jobs: order lines, shopper records and shopper finances.

Each job states its steps in order and reports what it changed; reports are
logged and written next to the cleaned output so a run can be audited later.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import area_code, decimal_number, title_case, whole_number
from ..operators.ranks import exact_quantiles
from ..operators.versions import latest_by
from ..session import fresh_location, use_utc
from ..sources.tables import Tables
from . import facts
from .oracle_sql import CURRENT_SHOPPERS, with_
from .storage import store_and_read

log = logging.getLogger(__name__)


def _null_counts(df: DataFrame) -> dict:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row.asDict()


def clean_order_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Drop repeats, impute price and quantity, drop lines without product or header, add totals, validate."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    base = target or fresh_location(spark, "clean_order_lines")
    raw = t.order_lines
    before = _null_counts(raw)
    log.info("NULL counts before cleaning: %s", before)
    lines = raw.distinct()
    median = exact_quantiles(lines.filter(F.col("unit_price").isNotNull()), "unit_price", {"m": 0.5}).first()
    median_price = median["m"] if median else None
    dates = facts.current_orders(t.shop_orders, "order_ts").select("order_id", F.to_date("order_ts").alias("sale_date"))
    cleaned = (lines.withColumn("unit_price", F.coalesce(F.col("unit_price").cast("double"), F.lit(median_price)))
               .withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(1)))
               .filter(F.col("product_id").isNotNull())
               .join(dates, "order_id")
               .select("line_id", "order_id", "product_id", "unit_price", "quantity", "sale_date",
                       (F.col("unit_price") * F.col("quantity")).alias("total")))
    stored = store_and_read(cleaned, f"{base}/lines")
    checks = stored.agg(
        (F.count_if(F.col("line_id").isNull() | F.col("order_id").isNull() | F.col("product_id").isNull() |
                    F.col("unit_price").isNull() | F.col("quantity").isNull() | F.col("sale_date").isNull() |
                    F.col("total").isNull()) == 0).alias("no_nulls"),
        F.coalesce(F.bool_and(F.col("unit_price") > 0), F.lit(True)).alias("positive_prices"),
        F.coalesce(F.bool_and(F.col("quantity") > 0), F.lit(True)).alias("positive_quantities"),
        F.coalesce(F.bool_and(F.abs(F.col("total") - F.col("unit_price") * F.col("quantity")) < 1e-9),
                   F.lit(True)).alias("totals_match")).first().asDict()
    checks["valid"] = all(checks.values())
    log.info("validation of cleaned lines: %s", checks)
    report = spark.createDataFrame(
        [("null_before:" + k, str(v)) for k, v in before.items()] + [(k, str(v)) for k, v in checks.items()],
        "item string, value string")
    report.coalesce(1).write.mode("overwrite").parquet(f"{base}/report")
    return stored


AGE_BANDS_SHORT = [(0, 25, "Joven"), (25, 35, "Adulto"), (35, 100, "Senior")]  # right-closed (lo, hi]
AGE_BANDS_FINANCE = [(18, 25, "Joven"), (25, 35, "Adulto_Joven"), (35, 50, "Adulto"), (50, 80, "Senior")]


def band(col: F.Column, bands) -> F.Column:
    """Right-closed bins (lo, hi] with labels; values outside every bin get NULL."""
    out = None
    for lo, hi, label in bands:
        cond = (col > lo) & (col <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def normalize_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeats by id and email, coerce age, title-case names and segments, add an age band."""
    shoppers = Tables(spark, data_dir).shoppers
    kept = latest_by(shoppers, ["customer_id", "email"], "updated_at", earliest=True)
    age = decimal_number("age")
    return kept.select("customer_id", "email", title_case("full_name").alias("full_name"),
                       title_case("segment").alias("segment"), age.alias("age_num"),
                       band(age, AGE_BANDS_SHORT).alias("age_band"), "updated_at")


AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def repaired_finances(shoppers: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    s = facts.current_shoppers(shoppers)
    age = whole_number("age")
    valid = F.coalesce(age.between(18, 80), F.lit(False))
    income = F.when(F.col("monthly_income") >= 0, F.col("monthly_income"))
    ratio = F.try_divide(F.col("monthly_spend"), F.col("monthly_income"))
    ratio = F.when(F.col("monthly_income") != 0, ratio)
    spend = F.when(ratio > 1, 0.8 * F.col("monthly_income")).otherwise(F.col("monthly_spend"))
    out = s.select("customer_id", "phone", "registered_at", F.when(valid, age).alias("age"), valid.alias("age_valid"),
                   (F.col("monthly_income") < 0).alias("_income_fixed"), income.alias("monthly_income"),
                   spend.alias("_spend_raw"), ratio.alias("spend_ratio"))
    # a negative income is dropped, so a spend derived from it is dropped too
    out = out.withColumn("monthly_spend", F.when(F.col("_income_fixed") & (F.col("spend_ratio") > 1), F.lit(None))
                         .otherwise(F.col("_spend_raw")).cast("double"))
    savings = F.col("monthly_income") - F.col("monthly_spend")
    sratio = F.when(F.col("monthly_income") != 0, savings / F.col("monthly_income"))
    days = F.floor((F.lit(as_of).cast("timestamp").cast("double") - F.col("registered_at").cast("double")) / 86400)
    return out.select(
        "customer_id", "age", "age_valid", "monthly_income", "monthly_spend", "spend_ratio",
        band(F.col("age"), AGE_BANDS_FINANCE).alias("age_band"), savings.alias("savings"), sratio.alias("savings_ratio"),
        (F.when(F.col("savings_ratio") > 0.3, "Ahorra_Mucho").when(F.col("savings_ratio") > 0.1, "Ahorra_Poco")
         .when(F.col("savings_ratio") > 0, "Equilibra").otherwise("Deficit")).alias("financial_class"),
        area_code("phone").alias("area_code"), days.cast("int").alias("tenure_days"),
        F.floor(days / 30).cast("int").alias("tenure_months"), "_income_fixed")


def etl_customer_finance(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                         target: str | None = None) -> DataFrame:
    """Repair shopper finance fields and derive age band, savings, class, area code and tenure."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    rows = repaired_finances(t.shoppers, as_of)
    base = target or fresh_location(spark, "etl_customer_finance")
    stored = store_and_read(rows, f"{base}/customers")
    stats = stored.agg(F.count(F.lit(1)).alias("processed"), F.count_if(~F.col("age_valid")).alias("invalid_ages"),
                       F.count_if(F.col("_income_fixed")).alias("corrected_incomes")).first()
    log.info("total rows %s, invalid ages %s, corrected incomes %s, processed %s", t.shoppers.count(),
             stats["invalid_ages"], stats["corrected_incomes"], stats["processed"])
    return stored.drop("_income_fixed")


def customer_finance_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income mean, median and spread, mean savings and savings ratio per age band of repaired finances."""
    use_utc(spark)
    rows = repaired_finances(Tables(spark, data_dir).shoppers).filter(F.col("age_band").isNotNull())
    agg = rows.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monthly_income").alias("income_mean"),
        F.stddev_samp("monthly_income").alias("income_sd"), F.avg("savings").alias("savings_mean"),
        F.avg("savings_ratio").alias("savings_ratio_mean"))
    med = exact_quantiles(rows.filter(F.col("monthly_income").isNotNull()), "monthly_income",
                          {"income_median": 0.5}, ["age_band"]).drop("n")
    out = agg.join(med, "age_band", "left")
    return out.select("age_band", "customers", *[F.round(c, 2).alias(c) for c in
                                                 ["income_mean", "income_median", "income_sd", "savings_mean",
                                                  "savings_ratio_mean"]])


CLEAN_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS med FROM d WHERE unit_price IS NOT NULL),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
c AS (SELECT d.line_id, d.order_id, d.product_id, coalesce(CAST(d.unit_price AS DOUBLE), m.med) AS unit_price,
             coalesce(d.quantity, 1) AS quantity, CAST(cur.order_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date
      FROM d CROSS JOIN m JOIN cur ON cur.order_id = d.order_id WHERE d.product_id IS NOT NULL)
SELECT line_id, order_id, product_id, unit_price, CAST(quantity AS INT) AS quantity, sale_date, unit_price * quantity AS total FROM c"""

_REPAIRED_SQL = """r AS (
  SELECT customer_id, phone, registered_at,
         CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') AND TRY_CAST(trim(age) AS INT) BETWEEN 18 AND 80 THEN TRY_CAST(trim(age) AS INT) END AS age,
         coalesce(regexp_full_match(trim(age), '[+-]?[0-9]+') AND TRY_CAST(trim(age) AS INT) BETWEEN 18 AND 80, false) AS age_valid,
         CASE WHEN monthly_income >= 0 THEN monthly_income END AS monthly_income,
         CASE WHEN monthly_income <> 0 THEN monthly_spend / monthly_income END AS spend_ratio,
         CASE WHEN monthly_income <> 0 AND monthly_spend / monthly_income > 1 THEN 0.8 * monthly_income ELSE monthly_spend END AS monthly_spend
  FROM shp),
f AS (SELECT *, monthly_income - monthly_spend AS savings,
             CASE WHEN monthly_income <> 0 THEN (monthly_income - monthly_spend) / monthly_income END AS savings_ratio,
             CASE WHEN age > 18 AND age <= 25 THEN 'Joven' WHEN age > 25 AND age <= 35 THEN 'Adulto_Joven'
                  WHEN age > 35 AND age <= 50 THEN 'Adulto' WHEN age > 50 AND age <= 80 THEN 'Senior' END AS age_band
      FROM r)"""

CUSTOMER_FINANCE_BY_AGE_BAND_SQL = with_(CURRENT_SHOPPERS, _REPAIRED_SQL) + """
SELECT age_band, count(*) AS customers, round(avg(monthly_income), 2) AS income_mean,
       round(quantile_cont(monthly_income, 0.5), 2) AS income_median, round(stddev_samp(monthly_income), 2) AS income_sd,
       round(avg(savings), 2) AS savings_mean, round(avg(savings_ratio), 2) AS savings_ratio_mean
FROM f WHERE age_band IS NOT NULL GROUP BY 1"""

ETL_CUSTOMER_FINANCE_SQL = with_(CURRENT_SHOPPERS, _REPAIRED_SQL) + """
SELECT customer_id, age, age_valid, monthly_income, monthly_spend, spend_ratio, age_band, savings, savings_ratio,
       CASE WHEN savings_ratio > 0.3 THEN 'Ahorra_Mucho' WHEN savings_ratio > 0.1 THEN 'Ahorra_Poco'
            WHEN savings_ratio > 0 THEN 'Equilibra' ELSE 'Deficit' END AS financial_class,
       nullif(regexp_extract(phone, '\\((\\d{3})\\)', 1), '') AS area_code,
       CAST(floor((epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(registered_at)) / 86400) AS INT) AS tenure_days,
       CAST(floor(floor((epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(registered_at)) / 86400) / 30) AS INT) AS tenure_months
FROM f"""
