"""Sales forecasts from each category's monthly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import t_ppf
from ..functions.money import line_net
from ..operators.spines import calendar_spine
from ..session import use_utc
from ..sources.tables import Tables
from . import facts


def trend_forecast(series: DataFrame, key: str, ahead: int, confidence: float = 0.95) -> DataFrame:
    """``key``, step, forecast, low, high: each key's least-squares line over (t, y), ``ahead`` steps past the last t.

    ``low`` and ``high`` bound a single new value; they are NULL below three points.  One point gives a level line.
    """
    fits = series.groupBy(key).agg(
        F.count("t").alias("n"), F.max("t").alias("last"), F.avg("t").alias("mid"), F.avg("y").alias("level"),
        F.regr_slope("y", "t").alias("slope"), F.regr_sxx("y", "t").alias("sxx"), F.regr_syy("y", "t").alias("syy"), F.regr_sxy("y", "t").alias("sxy"))
    apart = F.col("last") + F.col("step") - F.col("mid")
    left = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    spread = F.sqrt(F.try_divide(left, F.col("n") - 2) * (1 + 1 / F.col("n") + F.try_divide(apart * apart, F.col("sxx"))))
    steps = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    line = F.col("level") + F.coalesce("slope", F.lit(0.0)) * apart
    return (steps.withColumn("forecast", line)
            .withColumn("reach", F.when(F.col("n") > 2, spread * t_ppf(F.lit((1 + confidence) / 2), (F.col("n") - 2).cast("double"))))
            .select(key, "step", "forecast", (F.col("forecast") - F.col("reach")).alias("low"), (F.col("forecast") + F.col("reach")).alias("high")))


def quarterly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per top-level category for the three months after the last one, from their monthly trend."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    orders = facts.current_orders(t.shop_orders, "order_ts").select("order_id", F.to_date(F.date_trunc("month", "order_ts")).alias("month"))
    tops = facts.product_top_category(t.products, t.categories)
    per_order = facts.unique_lines(t.order_lines).join(tops, "product_id").groupBy("order_id", "top_category_id").agg(F.sum(line_net()).alias("net"))
    monthly = (per_order.join(orders, "order_id").groupBy(F.col("top_category_id").alias("category_id"), "month")
               .agg(F.coalesce(F.sum("net").cast("double"), F.lit(0.0)).alias("net"))).persist()
    span = orders.agg(F.min("month").alias("first"), F.max("month").alias("last")).persist()
    passed = F.months_between("month", "first").cast("int") + 1
    months = calendar_spine(span, "month").join(F.broadcast(span)).select("month", passed.alias("t"))
    # A row for each top-level category and month, at most.
    grid = monthly.select("category_id").distinct().join(F.broadcast(months))
    series = grid.join(monthly, ["category_id", "month"], "left").select("category_id", F.col("t").cast("double").alias("t"), F.coalesce("net", F.lit(0.0)).alias("y"))
    found = trend_forecast(series, "category_id", 3).join(F.broadcast(span))
    return found.select("category_id", F.add_months("last", F.col("step")).alias("month"), "forecast", "low", "high")
