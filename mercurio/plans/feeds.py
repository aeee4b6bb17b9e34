"""Watch the event feed: hours in which nothing arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.spines import calendar_spine
from ..session import ensure_checkpoint_dir, use_utc
from ..sources.tables import Tables


def event_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours without any arrival, and how many events such hours of the week usually bring.

    Events are reduced to one count for each hour; all later steps work on hours, of which a year has 8,760.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    events = Tables(spark, data_dir).user_events.select(F.date_trunc("hour", "received_at").alias("hour"), "event_id").distinct()
    arrived = events.filter("hour is not null").groupBy("hour").agg(F.count("event_id").alias("events")).checkpoint()
    span = arrived.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    same_hour = Window.partitionBy(F.dayofweek("hour"), F.hour("hour"))
    hours = (calendar_spine(span, "hour").join(arrived, "hour", "left").withColumn("events", F.coalesce("events", F.lit(0)))
             .withColumn("usual", F.avg("events").over(same_hour)))
    # Within a run, hours and their row numbers rise together.
    run = F.unix_seconds("hour") / 3600 - F.row_number().over(Window.orderBy("hour"))
    return (hours.filter("events = 0").withColumn("run", run).groupBy("run")
            .agg(F.min("hour").alias("outage_start"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("outage_end"),
                 F.count(F.lit(1)).alias("hours"), F.sum("usual").alias("expected_events")).drop("run"))


EVENT_FEED_OUTAGES_SQL = """
WITH c AS (SELECT date_trunc('hour', received_at) AS hour, count(DISTINCT event_id) AS events FROM user_events GROUP BY 1),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
u AS (SELECT hour, coalesce(events, 0) AS events, avg(coalesce(events, 0)) OVER (PARTITION BY dayofweek(hour), hour(hour)) AS usual
      FROM h LEFT JOIN c USING (hour)),
r AS (SELECT *, count(*) FILTER (events > 0) OVER (ORDER BY hour) AS run FROM u)
SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS hours, sum(usual) AS expected_events
FROM r WHERE events = 0 GROUP BY run"""
