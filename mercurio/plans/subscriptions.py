"""Recurring revenue of the streaming service, from the days on which subscriptions begin and end.

A subscription is not expanded into the months that it lasts.  It adds one change to the month in which it
is won and one to the month in which it is lost; running sums over these changes give every month's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM
from ..operators.joins import bounded_broadcast
from ..operators.spines import calendar_spine
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables


def subscription_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and plan: active subscriptions and their revenue at month end, those won and lost, and the churn rate."""
    t = Tables(spark, data_dir)
    subs = (t.subscriptions.select("subscription_id", "plan_id", "start_date", "end_date", "monthly_price")
            .dropDuplicates(["subscription_id"]).filter(F.col("start_date").isNotNull()))
    won, lost = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    # It counts at the end of a month from the month of its start up to the one before that of its end.
    lasting = subs.filter(F.col("end_date").isNull() | (lost > won))
    change = F.array(F.struct(won.alias("month"), F.lit(1).alias("won"), F.lit(0).alias("lost"), F.col("monthly_price").alias("amount")),
                     F.struct(lost.alias("month"), F.lit(0).alias("won"), F.lit(1).alias("lost"), (-F.col("monthly_price")).alias("amount")))
    changes = (lasting.select("plan_id", F.explode(change).alias("c")).select("plan_id", "c.*").filter(F.col("month").isNotNull())
               .groupBy("plan_id", "month").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"), F.sum("amount").alias("amount")))
    span = subs.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last"))
    # A row for each plan and month, at most.
    grid = changes.select("plan_id").distinct().join(F.broadcast(calendar_spine(span, "month")))
    same = (F.col("g.month") == F.col("c.month")) & F.col("g.plan_id").eqNullSafe(F.col("c.plan_id"))
    monthly = grid.alias("g").join(changes.alias("c"), same, "left").select(
        "g.plan_id", "g.month", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("won", "lost")], F.coalesce("amount", F.lit(0).cast(MONEY_SUM)).alias("amount"))
    so_far = Window.partitionBy("plan_id").orderBy("month")
    totals = (monthly.withColumn("active", F.sum(F.col("won") - F.col("lost")).over(so_far))
              .withColumn("recurring_revenue", F.sum("amount").over(so_far).cast(MONEY_SUM))
              .withColumn("before", F.col("active") - F.col("won") + F.col("lost")).filter("active > 0 or lost > 0"))
    plans = bounded_broadcast(t.plans.select("plan_id", "plan_name").dropDuplicates(["plan_id"]), REFERENCE_ROW_BOUNDS["plans"])
    return totals.join(plans, "plan_id", "left").select(
        "month", "plan_id", "plan_name", "active", "recurring_revenue", "won", "lost", F.try_divide("lost", "before").alias("churn_rate"))


SUBSCRIPTION_MONTHLY_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date))::TIMESTAMP, date_trunc('month', max(start_date))::TIMESTAMP,
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
a AS (SELECT month, plan_id, monthly_price,
             start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month)) AS now,
             start_date < month AND (end_date IS NULL OR end_date > month - 1) AS before FROM m, s)
SELECT month, a.plan_id, any_value(plan_name) AS plan_name, count(*) FILTER (now) AS active,
       CAST(coalesce(sum(a.monthly_price) FILTER (now), 0) AS DECIMAL(38,2)) AS recurring_revenue,
       count(*) FILTER (now AND NOT before) AS won, count(*) FILTER (before AND NOT now) AS lost,
       CASE WHEN count(*) FILTER (before) > 0 THEN count(*) FILTER (before AND NOT now) / count(*) FILTER (before) END AS churn_rate
FROM a LEFT JOIN plans USING (plan_id) GROUP BY 1, 2
HAVING count(*) FILTER (now) > 0 OR count(*) FILTER (before AND NOT now) > 0"""
