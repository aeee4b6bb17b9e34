"""How far visitors get, from a first page view to a purchase, and which traffic source brought the buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import json_field, json_number
from ..operators.asof import with_latest
from ..operators.joins import looked_up
from ..operators.versions import first_delivered
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables

#: What each later step is called in the report, and the event that reaches it.
FUNNEL_STEPS = {"viewed": "product_view", "carted": "add_to_cart", "bought": "purchase"}


def funnel(events: DataFrame, entry: str, steps: dict[str, str]) -> DataFrame:
    """user_id, source and, for each of ``steps``, the time at which the user reached it, else NULL.

    ``events`` hold user_id, event_id, event_time, event_type and source.  Each step is the earliest event of its type
    at or after the step before.  Times are reduced map-side, so one very active user costs one row per task.
    """
    first = F.min(F.struct(F.col("event_time").isNull().alias("untimed"), "event_time", "event_id", "source")).alias("first")
    users = events.filter(F.col("event_type") == entry).groupBy("user_id").agg(first).select("user_id", "first.source", F.col("first.event_time").alias("since"))
    ensure_checkpoint_dir(events.sparkSession)
    users = users.checkpoint()
    reached = users.select("user_id", "since")
    for name, kind in steps.items():
        later = looked_up(events.filter(F.col("event_type") == kind).select("user_id", "event_time"), reached, ["user_id"])
        reached = later.filter(F.col("event_time") >= F.col("since")).groupBy("user_id").agg(F.min("event_time").alias("since")).checkpoint()
        users = users.join(reached.withColumnRenamed("since", name), "user_id", "left")
    return users.select("user_id", "source", *steps)


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic source, how many users go on from their first page view to a product, the cart and a purchase."""
    events = first_delivered(Tables(spark, data_dir).user_events.drop("session_id")).filter(F.col("user_id").isNotNull())
    events = events.withColumn("event_type", F.lower(F.trim("event_type"))).filter(F.col("event_type").isin("page_view", *FUNNEL_STEPS.values()))
    ensure_checkpoint_dir(spark)
    steps = events.select("user_id", "event_id", "event_time", "event_type",
                          F.when(F.col("event_type") == "page_view", json_field("ref")).alias("source")).checkpoint()
    counts = funnel(steps, "page_view", FUNNEL_STEPS).groupBy("source").agg(
        F.count(F.lit(1)).alias("users"), *[F.count(c).alias(c) for c in FUNNEL_STEPS])
    return counts.withColumn("conversion", F.col("bought") / F.col("users"))


ACQUISITION_FUNNEL_SQL = """
WITH e AS (SELECT * FROM user_events QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY received_at, event_time, user_id NULLS LAST, event_type, properties NULLS LAST) = 1),
s AS (SELECT user_id, event_id, event_time, lower(trim(event_type)) AS kind,
             CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.ref') END AS source
      FROM e WHERE user_id IS NOT NULL),
u AS (SELECT user_id, source, event_time AS since FROM s WHERE kind = 'page_view'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) = 1),
v AS (SELECT user_id, min(event_time) AS since FROM s JOIN u USING (user_id) WHERE kind = 'product_view' AND event_time >= u.since GROUP BY 1),
c AS (SELECT user_id, min(event_time) AS since FROM s JOIN v USING (user_id) WHERE kind = 'add_to_cart' AND event_time >= v.since GROUP BY 1),
b AS (SELECT user_id, min(event_time) AS since FROM s JOIN c USING (user_id) WHERE kind = 'purchase' AND event_time >= c.since GROUP BY 1)
SELECT u.source, count(*) AS users, count(v.since) AS viewed, count(c.since) AS carted, count(b.since) AS bought,
       count(b.since) / count(*) AS conversion
FROM u LEFT JOIN v USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN b USING (user_id) GROUP BY 1"""


def purchase_attribution(spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Purchases, buyers and revenue per traffic source that last brought the buyer to the shop, at most ``within`` before."""
    ensure_checkpoint_dir(spark)
    events = first_delivered(Tables(spark, data_dir).user_events.drop("session_id")).filter(F.col("user_id").isNotNull())
    events = events.withColumn("event_type", F.lower(F.trim("event_type"))).filter(F.col("event_type").isin("page_view", "purchase"))
    bought = F.col("event_type") == "purchase"
    visit = F.struct("event_time", "event_id", json_field("ref").alias("source"))
    steps = events.select("user_id", "event_time", bought.alias("bought"), F.when(bought, json_number("revenue")).alias("revenue"),
                          F.when(~bought & F.col("event_time").isNotNull(), visit).alias("visit")).checkpoint()
    purchases = with_latest(steps, "user_id", "event_time", "visit", "touch").filter("bought")
    source = F.when(F.col("touch.event_time") >= F.col("event_time") - F.lit(within), F.col("touch.source"))
    return (purchases.groupBy(source.alias("source"), "user_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
            .groupBy("source").agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue")))


PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT * FROM user_events QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY received_at, event_time, user_id NULLS LAST, event_type, properties NULLS LAST) = 1),
s AS (SELECT user_id, event_id, event_time, lower(trim(event_type)) AS kind, CASE WHEN json_valid(properties) THEN properties END AS fields
      FROM e WHERE user_id IS NOT NULL),
t AS (SELECT p.user_id, TRY_CAST(json_extract_string(p.fields, '$.revenue') AS DOUBLE) AS revenue, json_extract_string(v.fields, '$.ref') AS source
      FROM s p LEFT JOIN s v ON v.user_id = p.user_id AND v.kind = 'page_view' AND v.event_time BETWEEN p.event_time - INTERVAL 30 DAY AND p.event_time
      WHERE p.kind = 'purchase'
      QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time DESC NULLS LAST, v.event_id DESC) = 1)
SELECT source, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue FROM t GROUP BY 1"""
