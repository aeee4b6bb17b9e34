"""How the customer base moves from month to month, and who is likely to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.spines import calendar_spine
from ..session import ensure_checkpoint_dir, use_utc
from ..sources.tables import Tables
from . import facts

_DAY = 86_400_000_000


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and order_ts of all current orders with a customer."""
    orders = facts.current_orders(Tables(spark, data_dir).shop_orders, "customer_id", "order_ts")
    return orders.select("customer_id", "order_ts").dropna()


def customer_base_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: customers who ordered, split into new, retained and reactivated ones, and those who lapsed."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    active = _orders(spark, data_dir).select("customer_id", F.trunc("order_ts", "month").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    counts = (active.withColumn("before", before).groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("before").isNull()).alias("new_customers"),
        F.count_if(F.col("before") == F.add_months("month", -1)).alias("retained"))).checkpoint()
    months = calendar_spine(counts.agg(F.min("month").alias("first"), F.max("month").alias("last")), "month")
    filled = months.join(counts, "month", "left").fillna(0)
    last_active = F.lag("active", 1, 0).over(Window.orderBy("month"))  # one row for each month
    return filled.select(F.last_day("month").alias("month_end"), F.date_format("month", "MMM yyyy").alias("label"), "active", "new_customers", "retained",
                         (F.col("active") - F.col("new_customers") - F.col("retained")).alias("reactivated"), (last_active - F.col("retained")).alias("lapsed"))


CUSTOMER_BASE_MOVEMENT_SQL = """
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_ts)::DATE AS month FROM o WHERE customer_id IS NOT NULL),
m AS (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM a),
f AS (SELECT customer_id, min(month) AS first FROM a GROUP BY 1)
SELECT last_day(month) AS month_end, strftime(month, '%b %Y') AS label,
       (SELECT count(*) FROM a WHERE a.month = m.month) AS active,
       (SELECT count(*) FROM f WHERE f.first = m.month) AS new_customers,
       (SELECT count(*) FROM a JOIN a b USING (customer_id) WHERE a.month = m.month AND b.month = m.month - INTERVAL 1 MONTH) AS retained,
       (SELECT count(*) FROM a JOIN f USING (customer_id) WHERE a.month = m.month AND f.first < m.month AND NOT EXISTS (
            FROM a b WHERE b.customer_id = a.customer_id AND b.month = m.month - INTERVAL 1 MONTH)) AS reactivated,
       (SELECT count(*) FROM a WHERE a.month = m.month - INTERVAL 1 MONTH AND NOT EXISTS (
            FROM a b WHERE b.customer_id = a.customer_id AND b.month = m.month)) AS lapsed
FROM m"""


def _habits(last: Column, orders: Column, first: Column, at: Column) -> list[Column]:
    days = lambda t: (F.unix_micros(at) - F.unix_micros(t)) / _DAY
    return [days(last).alias("recency_days"), orders.alias("orders"), days(first).alias("tenure_days")]


def repurchase_prediction(spark: SparkSession, data_dir: str, horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Per customer, recency, number and span of the orders so far, and the chance of another one within ``horizon``.

    The chance comes from a logistic regression on how the customers stood one ``horizon`` before the latest order.
    It is the common label if all of them then acted alike, and NULL if there were no customers yet.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    orders = _orders(spark, data_dir).checkpoint()
    now = F.lit(orders.agg(F.max("order_ts")).first()[0]).cast("timestamp")
    then = now - F.lit(horizon)
    past = F.when(F.col("order_ts") <= then, F.col("order_ts"))
    customers = orders.groupBy("customer_id").agg(
        F.min("order_ts").alias("first"), F.max("order_ts").alias("last"), F.count(F.lit(1)).alias("orders"),
        F.max(past).alias("last_then"), F.count(past).alias("orders_then")).checkpoint()
    today = customers.select("customer_id", *_habits(F.col("last"), F.col("orders"), F.col("first"), now))
    taught = customers.filter("orders_then > 0").select(
        *_habits(F.col("last_then"), F.col("orders_then"), F.col("first"), then), (F.col("last") > then).cast("double").alias("label"))
    return today.withColumn("probability", _chance(taught, ["recency_days", "orders", "tenure_days"]))


def _chance(taught: DataFrame, features: list[str]) -> Column:
    """A logistic regression of ``label`` on the logarithms of ``features``, as an expression over columns of these names."""
    logs = {c: F.log1p(F.col(c)) for c in features}
    known = taught.agg(F.avg("label").alias("label"), *[F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("deviation")).alias(c) for c, x in logs.items()]).first()
    if known.label in (None, 0.0, 1.0):
        return F.lit(known.label).cast("double")
    scaled = [(x - known[c].mean) / known[c].deviation if known[c].deviation else F.lit(0.0) for c, x in logs.items()]
    # The penalty is half of regParam times the squared coefficients.
    learner = LogisticRegression(regParam=0.01, standardization=False, maxIter=200, tol=1e-12)
    model = learner.fit(taught.select("label", array_to_vector(F.array(*scaled)).alias("features")))
    margin = sum((float(w) * x for w, x in zip(model.coefficients, scaled)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-margin))
