"""Descriptive statistics of order value and unit price: summaries, shape, outliers, plots' numbers.

Quantiles come from ``exact_quantiles`` (distributed ranks, linear
interpolation), moments from Spark's streaming central-moment aggregates,
which combine partial results map-side.  Global thresholds are a handful of
scalars, read once and applied as literals so the filters stay in generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import normal_ppf
from ..functions.money import MONEY_SUM, line_gross
from ..functions.text import decimal_number
from ..operators.joins import broadcast_summary
from ..operators.ranks import attach_ranks, exact_quantiles, row_positions
from ..session import ensure_checkpoint_dir, use_utc
from ..sources.tables import Tables
from . import facts
from .oracle_sql import CURRENT_ORDERS, CURRENT_SHOPPERS, ORDER_VALUES, UNIQUE_LINES, VALUED, with_

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that have a value, with ``value`` (double) and their channel; computed once, as most statistics read them often."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    return facts.valued_orders(t.shop_orders, t.order_lines).checkpoint()


def bias_corrected_skewness(g1: F.Column, n: F.Column) -> F.Column:
    """G1 = g1 sqrt(n(n-1)) / (n-2) from the population skewness g1."""
    return g1 * F.sqrt(n * (n - 1)) / (n - 2)


def bias_corrected_kurtosis(g2: F.Column, n: F.Column) -> F.Column:
    """G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)) from the population excess kurtosis g2."""
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


# ---------------------------------------------------------------- summaries

def describe_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sd, standard error, min, quartiles and max of order value per channel."""
    v = order_values(spark, data_dir)
    moments = v.groupBy("channel").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(v, "value", {"q25": 0.25, "median": 0.5, "q75": 0.75}, ["channel"])
    return moments.join(q.drop("n"), "channel").select(
        "channel", "n", "mean", "sd", (F.col("sd") / F.sqrt("n")).alias("sem"), "min", "q25", "median", "q75", "max")


DESCRIBE_BY_CHANNEL_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """
SELECT channel, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, stddev_samp(value) / sqrt(count(*)) AS sem,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM vo GROUP BY 1"""


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode (smallest of the most frequent) of unit price over unique lines."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines).filter(F.col("unit_price").isNotNull())
    mean = lines.agg(F.avg(F.col("unit_price").cast("double")).alias("mean")).first()["mean"]
    median = exact_quantiles(lines, "unit_price", {"median": 0.5}).first()["median"]
    counts = lines.groupBy("unit_price").agg(F.count(F.lit(1)).alias("c"))
    mode = counts.agg(F.min_by(F.struct("unit_price", "c"), F.struct(-F.col("c"), F.col("unit_price"))).alias("m")).first()["m"]
    return spark.createDataFrame(
        [(mean, median, mode["unit_price"] if mode else None, mode["c"] if mode else None)],
        "mean double, median double, mode decimal(10,2), mode_count bigint")


CENTRAL_TENDENCY_SQL = with_(UNIQUE_LINES) + """,
c AS (SELECT unit_price, count(*) AS c FROM ln WHERE unit_price IS NOT NULL GROUP BY 1)
SELECT (SELECT avg(CAST(unit_price AS DOUBLE)) FROM ln) AS mean,
       (SELECT quantile_cont(CAST(unit_price AS DOUBLE), 0.5) FROM ln) AS median,
       (SELECT unit_price FROM c ORDER BY c DESC, unit_price LIMIT 1) AS mode,
       (SELECT c FROM c ORDER BY c DESC, unit_price LIMIT 1) AS mode_count"""


def _shape(v: DataFrame, by: list[str]) -> DataFrame:
    g = v.groupBy(*by) if by else v.groupBy()
    m = g.agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
              F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"),
              F.variance("value").alias("_var"))
    if by:
        m = m.join(exact_quantiles(v, "value", {"median": 0.5}, by).drop("n"), by)
    else:
        median = exact_quantiles(v, "value", {"median": 0.5}).first()
        m = m.withColumn("median", F.lit(median["median"] if median else None).cast("double"))
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 4) & (F.col("_var") > 0)
    skew = F.when(ok, bias_corrected_skewness(F.col("_g1"), n))
    kurt = F.when(ok, bias_corrected_kurtosis(F.col("_g2"), n))
    return m.withColumn("skewness", skew).withColumn("kurtosis", kurt)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of order value per channel and overall, with labels."""
    v = order_values(spark, data_dir)
    per = _shape(v, ["channel"])
    overall = _shape(v, []).withColumn("channel", F.lit(None).cast("string"))
    cols = ["channel", "n", "mean", "median", "skewness", "kurtosis"]
    both = per.select(*cols).unionByName(overall.select(*cols))
    skew_label = (F.when(F.col("skewness") > 0, "positiva").when(F.col("skewness") < 0, "negativa")
                  .otherwise("simétrica"))
    kurt_label = (F.when(F.col("kurtosis") > 0, "leptocúrtica").when(F.col("kurtosis") < 0, "platicúrtica")
                  .otherwise("mesocúrtica"))
    return both.select(*cols, skew_label.alias("skew_label"), kurt_label.alias("kurtosis_label"),
                       (F.col("mean") - F.col("median")).alias("mean_minus_median"),
                       (100 * (F.col("mean") - F.col("median")) / F.col("median")).alias("gap_pct"))


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value at the 10th, 25th, 50th, 75th and 90th percentiles, and the IQR."""
    v = order_values(spark, data_dir)
    q = exact_quantiles(v, "value", {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    return q.withColumn("iqr", F.col("p75") - F.col("p25"))


PERCENTILES_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """
SELECT quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM vo"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of order value per channel: quartiles, whiskers and outlier count."""
    v = order_values(spark, data_dir)
    q = broadcast_summary(exact_quantiles(v, "value", QUARTILES, ["channel"]).withColumn("iqr", F.col("q3") - F.col("q1")))
    fenced = v.join(q.select("channel", "q1", "q3", "iqr"), "channel")
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = fenced.groupBy("channel").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))
    return q.join(w, "channel").select("channel", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                                       "outliers")


BOX_SUMMARY_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
q AS (SELECT channel, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM vo GROUP BY 1)
SELECT q.channel, n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM vo JOIN q USING (channel) GROUP BY q.channel, n, q1, median, q3"""


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of order value with counts and densities; empty bins included."""
    v = order_values(spark, data_dir)
    s = v.agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").alias("n")).first()
    if s["n"] == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint, density double")
    lo, hi = float(s["lo"]), float(s["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .withColumn("density", F.col("count") / F.lit(s["n"] * width)))


# ---------------------------------------------------------------- outliers

def _quartile_fences(v: DataFrame, col: str = "value"):
    q = exact_quantiles(v, col, {"q1": 0.25, "q3": 0.75}).first()
    iqr = q["q3"] - q["q1"]
    return q["q1"] - 1.5 * iqr, q["q3"] + 1.5 * iqr


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose value lies strictly outside the interquartile fences."""
    v = order_values(spark, data_dir)
    if v.isEmpty():
        return spark.createDataFrame([], "order_id bigint, order_value double, lower_fence double, upper_fence double, side string")
    lo, hi = _quartile_fences(v)
    out = v.filter((F.col("value") < lo) | (F.col("value") > hi))
    return out.select("order_id", F.col("value").alias("order_value"), F.lit(lo).alias("lower_fence"),
                      F.lit(hi).alias("upper_fence"), F.when(F.col("value") < lo, "low").otherwise("high").alias("side"))


OUTLIERS_IQR_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
f AS (SELECT quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
             quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi FROM vo)
SELECT order_id, value AS order_value, lo AS lower_fence, hi AS upper_fence, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
FROM vo, f WHERE value < lo OR value > hi"""


def outliers_zscore(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Orders more than ``threshold`` population standard deviations from the mean."""
    v = order_values(spark, data_dir)
    s = v.agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("sd")).first()
    if s["sd"] is None or s["sd"] == 0:
        return spark.createDataFrame([], "order_id bigint, order_value double, z double")
    z = (F.col("value") - F.lit(s["m"])) / F.lit(s["sd"])
    return v.select("order_id", F.col("value").alias("order_value"), z.alias("z")).filter(F.abs("z") > threshold)


OUTLIERS_ZSCORE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
s AS (SELECT avg(value) AS m, stddev_pop(value) AS sd FROM vo)
SELECT order_id, value AS order_value, (value - m) / sd AS z FROM vo, s WHERE sd > 0 AND abs((value - m) / sd) > 3"""


def outliers_percentile(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Orders above the ``q``-th percentile of value within their sales channel."""
    v = order_values(spark, data_dir)
    thr = exact_quantiles(v, "value", {"threshold": q}, ["channel"]).select("channel", "threshold")
    return (v.join(broadcast_summary(thr), "channel").filter(F.col("value") > F.col("threshold"))
            .select("order_id", "channel", F.col("value").alias("order_value"), "threshold"))


OUTLIERS_PERCENTILE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
t AS (SELECT channel, quantile_cont(value, 0.95) AS threshold FROM vo GROUP BY 1)
SELECT order_id, channel, value AS order_value, threshold FROM vo JOIN t USING (channel) WHERE value > threshold"""


def outlier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders the IQR rule and the 3-sigma rule flag, and how many both flag."""
    v = order_values(spark, data_dir)
    if v.isEmpty():
        return spark.createDataFrame([(0, 0, 0, 0)], "orders bigint, iqr bigint, zscore bigint, both bigint")
    lo, hi = _quartile_fences(v)
    s = v.agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("sd")).first()
    iqr = (F.col("value") < lo) | (F.col("value") > hi)
    z = (F.abs(F.col("value") - F.lit(s["m"])) / F.lit(s["sd"]) > 3) if s["sd"] else F.lit(False)
    return v.agg(F.count(F.lit(1)).alias("orders"), F.count_if(iqr).alias("iqr"), F.count_if(z).alias("zscore"),
                 F.count_if(iqr & z).alias("both"))


OUTLIER_AGREEMENT_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
f AS (SELECT quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
             quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi,
             avg(value) AS m, stddev_pop(value) AS sd FROM vo),
x AS (SELECT value < lo OR value > hi AS i, coalesce(abs(value - m) / nullif(sd, 0) > 3, false) AS z FROM vo, f)
SELECT count(*) AS orders, count(*) FILTER (WHERE i) AS iqr, count(*) FILTER (WHERE z) AS zscore,
       count(*) FILTER (WHERE i AND z) AS both FROM x"""


def high_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced above the upper interquartile fence of unit price, with their count and revenue."""
    lines = facts.unique_lines(Tables(spark, data_dir).order_lines)
    priced = lines.filter(F.col("unit_price").isNotNull())
    q = exact_quantiles(priced, "unit_price", {"q1": 0.25, "q3": 0.75}).first()
    if q is None or q["q1"] is None:
        return spark.createDataFrame([(None, 0, None)], "upper_fence double, lines bigint, revenue decimal(38,2)")
    fence = q["q3"] + 1.5 * (q["q3"] - q["q1"])
    above = priced.filter(F.col("unit_price").cast("double") > F.lit(fence))
    return above.agg(F.lit(fence).alias("upper_fence"), F.count(F.lit(1)).alias("lines"),
                     F.sum(line_gross()).cast(MONEY_SUM).alias("revenue"))


HIGH_VALUE_LINES_SQL = with_(UNIQUE_LINES) + """,
f AS (SELECT quantile_cont(CAST(unit_price AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(unit_price AS DOUBLE), 0.75)
             - quantile_cont(CAST(unit_price AS DOUBLE), 0.25)) AS fence FROM ln WHERE unit_price IS NOT NULL)
SELECT fence AS upper_fence, count(*) FILTER (WHERE CAST(unit_price AS DOUBLE) > fence) AS lines,
       CAST(sum(quantity * unit_price) FILTER (WHERE CAST(unit_price AS DOUBLE) > fence) AS DECIMAL(38,2)) AS revenue
FROM ln, f GROUP BY fence"""


def log_transform_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, skewness and IQR outliers of order value before and after log(1 + x)."""
    v = order_values(spark, data_dir).filter(F.col("value") > -1)
    both = (v.select(F.lit("raw").alias("scale"), F.col("value").alias("x"))
            .unionByName(v.select(F.lit("log1p").alias("scale"), F.log1p("value").alias("x"))))
    q = broadcast_summary(exact_quantiles(both, "x", QUARTILES, ["scale"]))
    m = both.groupBy("scale").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
                                  F.skewness("x").alias("_g1"), F.variance("x").alias("_var"))
    j = both.join(q.select("scale", "q1", "q3"), "scale")
    iqr = F.col("q3") - F.col("q1")
    o = j.groupBy("scale").agg(F.count_if((F.col("x") < F.col("q1") - 1.5 * iqr) |
                                          (F.col("x") > F.col("q3") + 1.5 * iqr)).alias("outliers"))
    n = F.col("n").cast("double")
    return (q.join(m, "scale").join(o, "scale").select(
        "scale", "n", "mean", "median", "sd",
        F.when((F.col("n") >= 3) & (F.col("_var") > 0), bias_corrected_skewness(F.col("_g1"), n)).alias("skewness"),
        "outliers"))


# ---------------------------------------------------------------- correlation

def _shopper_numbers(t: Tables) -> DataFrame:
    s = facts.current_shoppers(t.shoppers)
    return s.select("customer_id", decimal_number("age").alias("age"), "monthly_income",
                    "monthly_spend")


def _pearson(x: str, y: str):
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(ok, F.col(x)), F.when(ok, F.col(y))
    return (F.count(F.when(ok, F.lit(1))).alias("n"),
            F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))).alias("r"))


CORRELATION_VARIABLES = ["age", "monthly_income", "monthly_spend"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of shopper attributes, on each pair's complete rows."""
    d = _shopper_numbers(Tables(spark, data_dir))
    aggs = []
    for x in CORRELATION_VARIABLES:
        for y in CORRELATION_VARIABLES:
            n, r = _pearson(x, y)
            aggs += [n.alias(f"n__{x}__{y}"), r.alias(f"r__{x}__{y}")]
    wide = d.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n__{x}__{y}").alias("n"),
                               F.col(f"r__{x}__{y}").alias("r"))
                      for x in CORRELATION_VARIABLES for y in CORRELATION_VARIABLES])
    long = wide.select(F.inline(pairs))
    strength = (F.when(F.abs("r") > 0.6, "fuerte").when(F.abs("r") > 0.3, "moderada").otherwise("débil"))
    direction = F.when(F.col("r") > 0, "positiva").otherwise("negativa")
    return long.select("x", "y", "n", "r", strength.alias("strength"), direction.alias("direction"))


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation between shopper monthly income and monthly spend."""
    d = _shopper_numbers(Tables(spark, data_dir)).filter(
        F.col("monthly_income").isNotNull() & F.col("monthly_spend").isNotNull())
    ranked = attach_ranks(attach_ranks(d, "monthly_income", rank_col="ri"), "monthly_spend", rank_col="rs")
    return ranked.agg(F.count(F.lit(1)).alias("n"),
                      F.try_divide(F.regr_sxy("rs", "ri"), F.sqrt(F.regr_sxx("rs", "ri") * F.regr_syy("rs", "ri"))).alias("rho"))


SPEARMAN_CORRELATION_SQL = with_(CURRENT_SHOPPERS) + """,
d AS (SELECT monthly_income, monthly_spend FROM shp WHERE monthly_income IS NOT NULL AND monthly_spend IS NOT NULL),
r AS (SELECT (rank() OVER (ORDER BY monthly_income) + count(*) OVER (PARTITION BY monthly_income) - 1 + rank() OVER (ORDER BY monthly_income)) / 2.0 AS ri,
             (rank() OVER (ORDER BY monthly_spend) + count(*) OVER (PARTITION BY monthly_spend) - 1 + rank() OVER (ORDER BY monthly_spend)) / 2.0 AS rs FROM d)
SELECT count(*) AS n, CASE WHEN var_pop(ri) > 0 AND var_pop(rs) > 0 THEN corr(ri, rs) END AS rho FROM r"""


# ---------------------------------------------------------------- plot numbers

def value_counts(v: DataFrame) -> DataFrame:
    """channel, value, times: sums over all values need each distinct one only once, with its weight."""
    return v.groupBy("channel", "value").agg(F.count(F.lit(1)).alias("times"))


def density_curve(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of order value per channel on an evenly spaced grid (Scott bandwidth)."""
    v = order_values(spark, data_dir)
    s = (v.groupBy("channel").agg(F.count("value").alias("n"), F.stddev_samp("value").alias("sd"),
                                  F.min("value").alias("lo"), F.max("value").alias("hi"))
         .filter((F.col("n") >= 2) & (F.col("sd") > 0))
         .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)))
    grid = s.select("channel", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    start = F.col("lo") - 2 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 4 * F.col("h")) / (points - 1)
    grid = grid.select("channel", "n", "h", "point", (start + (F.col("point") - 1) * step).alias("x"))
    kernel = value_counts(v).join(broadcast_summary(grid), "channel")
    contrib = F.exp(-F.pow((F.col("x") - F.col("value")) / F.col("h"), 2) / 2)
    dens = kernel.groupBy("channel", "point", "x", "n", "h").agg(F.sum(F.col("times") * contrib).alias("_s"))
    return dens.select("channel", F.col("point").cast("int"), "x",
                       (F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered order values against normal quantiles, with the least-squares line and r."""
    v = order_values(spark, data_dir)
    n = v.count()
    if n == 0:
        return spark.createDataFrame([], "i bigint, value double, theoretical double, slope double, intercept double, r double")
    pos = row_positions(v, "value")
    mn = 0.5 ** (1.0 / n)
    m = (F.when(F.col("i") == n, F.lit(mn)).when(F.col("i") == 1, F.lit(1 - mn))
         .otherwise((F.col("i") - 0.3175) / (n + 0.365)))
    pts = pos.select("i", F.col("value").cast("double").alias("value"), normal_ppf(m).alias("theoretical"))
    fit = pts.agg(F.regr_slope("value", "theoretical").alias("slope"),
                  F.regr_intercept("value", "theoretical").alias("intercept"),
                  F.corr("value", "theoretical").alias("r")).first()
    return pts.select("i", "value", "theoretical", F.lit(fit["slope"]).alias("slope"),
                      F.lit(fit["intercept"]).alias("intercept"), F.lit(fit["r"]).alias("r"))


HISTOGRAM_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
s AS (SELECT CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi, count(*) AS n FROM vo),
b AS (SELECT least(floor((value - lo) / ((hi - lo) / 50)) + 1, 50) AS bin FROM vo, s),
bins AS (SELECT range + 1 AS bin FROM range(50))
SELECT CAST(bins.bin AS INT) AS bin, lo + (bins.bin - 1) * (hi - lo) / 50 AS lower, lo + bins.bin * (hi - lo) / 50 AS upper,
       count(b.bin) AS count, count(b.bin) / (n * (hi - lo) / 50) AS density
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lo, hi, n"""

DISTRIBUTION_SHAPE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
g AS (SELECT channel, value FROM vo UNION ALL SELECT NULL, value FROM vo),
m AS (SELECT channel, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             CASE WHEN count(*) >= 4 AND var_pop(value) > 0 THEN skewness(value) END AS skewness,
             CASE WHEN count(*) >= 4 AND var_pop(value) > 0 THEN kurtosis(value) END AS kurtosis FROM g GROUP BY channel)
SELECT channel, n, mean, median, skewness, kurtosis,
       CASE WHEN skewness > 0 THEN 'positiva' WHEN skewness < 0 THEN 'negativa' ELSE 'simétrica' END AS skew_label,
       CASE WHEN kurtosis > 0 THEN 'leptocúrtica' WHEN kurtosis < 0 THEN 'platicúrtica' ELSE 'mesocúrtica' END AS kurtosis_label,
       mean - median AS mean_minus_median, 100 * (mean - median) / median AS gap_pct FROM m"""

CORRELATION_MATRIX_SQL = with_(CURRENT_SHOPPERS) + """,
d AS (SELECT CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(age) AS DOUBLE) END AS age, monthly_income, monthly_spend FROM shp),
l AS (SELECT 'age' AS x, 'age' AS y, age AS a, age AS b FROM d
      UNION ALL SELECT 'age', 'monthly_income', age, monthly_income FROM d
      UNION ALL SELECT 'age', 'monthly_spend', age, monthly_spend FROM d
      UNION ALL SELECT 'monthly_income', 'age', monthly_income, age FROM d
      UNION ALL SELECT 'monthly_income', 'monthly_income', monthly_income, monthly_income FROM d
      UNION ALL SELECT 'monthly_income', 'monthly_spend', monthly_income, monthly_spend FROM d
      UNION ALL SELECT 'monthly_spend', 'age', monthly_spend, age FROM d
      UNION ALL SELECT 'monthly_spend', 'monthly_income', monthly_spend, monthly_income FROM d
      UNION ALL SELECT 'monthly_spend', 'monthly_spend', monthly_spend, monthly_spend FROM d),
r AS (SELECT x, y, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
             CASE WHEN var_pop(a) FILTER (WHERE b IS NOT NULL) > 0 AND var_pop(b) FILTER (WHERE a IS NOT NULL) > 0
                  THEN corr(a, b) END AS r FROM l GROUP BY 1, 2)
SELECT x, y, n, r, CASE WHEN abs(r) > 0.6 THEN 'fuerte' WHEN abs(r) > 0.3 THEN 'moderada' ELSE 'débil' END AS strength,
       CASE WHEN r > 0 THEN 'positiva' ELSE 'negativa' END AS direction FROM r"""

LOG_TRANSFORM_EFFECT_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
b AS (SELECT 'raw' AS scale, value AS x FROM vo WHERE value > -1 UNION ALL SELECT 'log1p', ln(1 + value) FROM vo WHERE value > -1),
q AS (SELECT scale, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM b GROUP BY 1)
SELECT b.scale, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS sd,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skewness,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM b JOIN q USING (scale) GROUP BY b.scale"""


DENSITY_CURVE_SQL = with_(CURRENT_ORDERS, UNIQUE_LINES, ORDER_VALUES, VALUED) + """,
s AS (SELECT channel, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi
      FROM vo GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT channel, n, h, range + 1 AS point, lo - 2 * h + range * (hi - lo + 4 * h) / 99 AS x FROM s, range(100))
SELECT g.channel, CAST(point AS INT) AS point, x, sum(exp(-pow((x - value) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN vo USING (channel) GROUP BY g.channel, point, x, n, h"""
