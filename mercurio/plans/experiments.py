"""A/B experiment analysis from the event log: conversion and spend tests, effect sizes, power.

Users are assigned to the arm of their exposure events per experiment (users
seen in both arms, and anonymous events, are left out).  A user's spend is the
revenue of its purchases at or after its first exposure.  Everything up to the
per-arm summary (n, conversions, mean and variance of spend) runs as grouped
aggregates over the events; the test formulas then read one row per
experiment.  Power and sample sizes use the noncentral t law in a pandas UDF
over those summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import json_field, json_number
from ..functions.distributions import normal_sf, t_power, t_ppf, t_sample_size, t_sf
from ..operators.versions import latest_by
from ..sources.tables import Tables

EXPERIMENTS = ("checkout_v2", "free_shipping_banner")  # experiments the report covers


def clean_events(user_events: DataFrame) -> DataFrame:
    """Each event_id once (its earliest delivery), event_type trimmed and lower-cased."""
    once = latest_by(user_events, "event_id", "received_at", earliest=True)
    return once.withColumn("event_type", F.lower(F.trim("event_type")))


def user_outcomes(user_events: DataFrame, experiments: Sequence[str] = EXPERIMENTS) -> DataFrame:
    """experiment, user_id, variant, spend (0 when none), converted."""
    ev = clean_events(user_events).filter(F.col("user_id").isNotNull())
    exposures = ev.filter(F.col("event_type") == "exposure").select(
        "user_id", "event_time",
        json_field("experiment").alias("experiment"), json_field("variant").alias("variant")).filter(
        F.col("experiment").isin(list(experiments)) & F.col("variant").isin("A", "B"))
    arms = (exposures.groupBy("experiment", "user_id").agg(
        F.countDistinct("variant").alias("_arms"), F.min("variant").alias("variant"),
        F.min("event_time").alias("first_exposure")).filter(F.col("_arms") == 1).drop("_arms"))
    purchases = ev.filter(F.col("event_type") == "purchase").select(
        "user_id", F.col("event_time").alias("purchase_time"), json_number("revenue").alias("revenue"))
    # Inner join with the purchases on the streamed side, so adaptive execution can split a user
    # with a huge share of the events; the per-user result then fills in users without purchases.
    bought = (purchases.join(arms.select("experiment", "user_id", "first_exposure"), "user_id")
              .filter(F.col("purchase_time") >= F.col("first_exposure"))
              .groupBy("experiment", "user_id").agg(F.sum("revenue").alias("spend"),
                                                    F.count(F.lit(1)).alias("purchases")))
    joined = arms.join(bought, ["experiment", "user_id"], "left")
    return joined.select("experiment", "user_id", "variant",
                         F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
                         F.coalesce(F.col("purchases") > 0, F.lit(False)).alias("converted"))


def arm_summary(user_events: DataFrame, experiments: Sequence[str] = EXPERIMENTS) -> DataFrame:
    """One row per experiment with n, conversions, spend mean and variance of arms A and B."""
    u = user_outcomes(user_events, experiments)
    aggs = []
    for arm in ("a", "b"):
        inside = F.col("variant") == arm.upper()
        aggs += [
            F.count_if(inside).alias(f"n_{arm}"),
            F.count_if(inside & F.col("converted")).alias(f"conv_{arm}"),
            F.avg(F.when(inside, F.col("spend"))).alias(f"mean_{arm}"),
            F.var_samp(F.when(inside, F.col("spend"))).alias(f"var_{arm}"),
        ]
    return u.groupBy("experiment").agg(*aggs)


def _conversion_columns(s: DataFrame) -> DataFrame:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    rate_a, rate_b = F.col("conv_a") / na, F.col("conv_b") / nb
    pool = (F.col("conv_a") + F.col("conv_b")) / (na + nb)
    den = F.sqrt(pool * (1 - pool) * (1 / na + 1 / nb))
    z = F.when(den > 0, (rate_b - rate_a) / den)
    return (s.withColumn("rate_a", rate_a).withColumn("rate_b", rate_b).withColumn("z", z)
            .withColumn("p_z", normal_sf(F.col("z")))
            .withColumn("h", 2 * F.asin(F.sqrt(F.col("rate_b"))) - 2 * F.asin(F.sqrt(F.col("rate_a")))))


def _spend_columns(s: DataFrame) -> DataFrame:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    se2 = vb / nb + va / na
    t = F.when(se2 > 0, (F.col("mean_b") - F.col("mean_a")) / F.sqrt(se2))
    df = F.pow(se2, 2) / (F.pow(vb / nb, 2) / (nb - 1) + F.pow(va / na, 2) / (na - 1))
    pooled = F.sqrt(((nb - 1) * vb + (na - 1) * va) / (na + nb - 2))
    out = (s.withColumn("t", t).withColumn("df", df).withColumn("p_t", t_sf(F.col("t"), F.col("df")))
           .withColumn("s_pooled", pooled)
           .withColumn("d", F.when(F.col("s_pooled") > 0, (F.col("mean_b") - F.col("mean_a")) / F.col("s_pooled"))))
    crit = t_ppf(F.lit(0.95), (na + nb - 2))
    return out.withColumn("ci_lower", (F.col("mean_b") - F.col("mean_a")) - crit * F.col("s_pooled") *
                          F.sqrt(1 / na + 1 / nb))


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided pooled two-proportion z test of conversion, B over A, with Cohen's h."""
    s = _conversion_columns(arm_summary(Tables(spark, data_dir).user_events))
    return s.select("experiment", "n_a", "n_b", "conv_a", "conv_b", "rate_a", "rate_b", "z",
                    F.col("p_z").alias("p"), "h")


def ab_spend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided Welch t test of spend per user, B over A, with a pooled interval and Cohen's d."""
    s = _spend_columns(arm_summary(Tables(spark, data_dir).user_events))
    return s.select("experiment", "n_a", "n_b", "mean_a", "mean_b", "t", "df", F.col("p_t").alias("p"),
                    "ci_lower", "d")


def experiment_power(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Power of each experiment's one-sided spend test at its observed effect, n_b users per arm."""
    s = _spend_columns(arm_summary(Tables(spark, data_dir).user_events))
    return s.select("experiment", "d", "n_b",
                    t_power(F.col("d"), F.col("n_b").cast("double"), F.lit(alpha)).alias("power"))


def experiment_sample_size(spark: SparkSession, data_dir: str, effect: float = 0.2, power: float = 0.8,
                           alpha: float = 0.05) -> DataFrame:
    """Users per arm needed for ``power`` at ``effect``, and how many more each experiment needs."""
    s = arm_summary(Tables(spark, data_dir).user_events)
    need = t_sample_size(F.lit(effect), F.lit(power), F.lit(alpha))
    out = s.select("experiment", "n_a", "n_b", need.alias("needed_per_arm"))
    return out.withColumn("more_needed", F.greatest(
        F.lit(0), F.ceil("needed_per_arm") - F.least("n_a", "n_b")).cast("bigint"))


def ab_test_report(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """One row per experiment: conversion test, spend test, effect sizes and power together."""
    s = _spend_columns(_conversion_columns(arm_summary(Tables(spark, data_dir).user_events)))
    return s.select(
        "experiment", "n_a", "n_b", "rate_a", "rate_b", F.col("z").alias("z_conv"), F.col("p_z").alias("p_conv"),
        "h", "mean_a", "mean_b", F.col("t").alias("t_spend"), F.col("p_t").alias("p_spend"), "d",
        t_power(F.col("d"), F.col("n_b").cast("double"), F.lit(alpha)).alias("power"),
        (F.col("p_z") < alpha).alias("significant_conv"), (F.col("p_t") < alpha).alias("significant_spend"))


ARM_SUMMARY_SQL = """
WITH e AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
x AS (SELECT user_id, event_time,
             CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.experiment') END AS experiment,
             CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.variant') END AS variant
      FROM e WHERE lower(trim(event_type)) = 'exposure' AND user_id IS NOT NULL),
arms AS (SELECT experiment, user_id, min(variant) AS variant, min(event_time) AS fe FROM x
         WHERE experiment IN ('checkout_v2', 'free_shipping_banner') AND variant IN ('A', 'B')
         GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1),
p AS (SELECT user_id, event_time, TRY_CAST(CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.revenue') END AS DOUBLE) AS revenue
      FROM e WHERE lower(trim(event_type)) = 'purchase' AND user_id IS NOT NULL),
u AS (SELECT a.experiment, a.user_id, a.variant, coalesce(sum(p.revenue), 0) AS spend, count(p.event_time) > 0 AS conv
      FROM arms a LEFT JOIN p ON p.user_id = a.user_id AND p.event_time >= a.fe GROUP BY 1, 2, 3)
SELECT experiment, count(*) FILTER (WHERE variant = 'A') AS n_a, count(*) FILTER (WHERE variant = 'B') AS n_b,
       count(*) FILTER (WHERE variant = 'A' AND conv) AS conv_a, count(*) FILTER (WHERE variant = 'B' AND conv) AS conv_b,
       avg(spend) FILTER (WHERE variant = 'A') AS mean_a, avg(spend) FILTER (WHERE variant = 'B') AS mean_b
FROM u GROUP BY 1 ORDER BY 1
"""
