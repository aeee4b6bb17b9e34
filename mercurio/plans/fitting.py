"""Distribution fitting: three-parameter log-normal maximum likelihood per channel.

For a fixed threshold ``loc`` the maximum-likelihood ``mu`` and ``sigma`` of
``ln(x - loc)`` are its mean and population standard deviation, so the fit
reduces to maximising the profile log-likelihood over ``loc``.  Each
refinement evaluates a grid of thresholds for every channel in one pass over
the values (sums of ``ln(x - loc)`` and its square, combined map-side); two
passes -- a coarse log-spaced grid below the channel minimum, then a fine grid
around the best point -- give the fit.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_summary
from .describe import order_values, value_counts

_LOG_2PI = math.log(2 * math.pi)


def _profile(v: DataFrame, grid: DataFrame) -> DataFrame:
    """channel, j, loc, n, mu, sigma, loglik for every candidate threshold of the grid."""
    x = v.join(broadcast_summary(grid), "channel").withColumn("_l", F.log(F.col("value") - F.col("loc")))
    times = F.col("times")
    s = x.groupBy("channel", "j", "loc").agg(F.sum(F.when(F.col("_l").isNotNull(), times)).alias("n"), F.sum(times * F.col("_l")).alias("s1"),
                                             F.sum(times * F.col("_l") * F.col("_l")).alias("s2"))
    mu = F.col("s1") / F.col("n")
    var = F.greatest(F.col("s2") / F.col("n") - mu * mu, F.lit(1e-300))
    sigma = F.sqrt(var)
    loglik = -F.col("s1") - F.col("n") * F.log(sigma) - F.col("n") * (_LOG_2PI + 1) / 2
    return s.select("channel", "j", "loc", "n", mu.alias("mu"), sigma.alias("sigma"), loglik.alias("loglik"))


def _best(profile: DataFrame) -> DataFrame:
    w = Window.partitionBy("channel").orderBy(F.col("loglik").desc(), "j")
    return profile.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def lognormal_fit(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Threshold, shape and scale of a three-parameter log-normal per channel, with its density curve."""
    v = value_counts(order_values(spark, data_dir)).persist()
    bounds = v.groupBy("channel").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                      F.sum("times").alias("n")).filter(F.col("n") >= 3)
    span = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(F.lit(1.0))
    coarse = np.logspace(-4, 2, 61).tolist()
    grid1 = bounds.select("channel", "lo", span.alias("span"), F.posexplode(F.array(*map(F.lit, coarse))).alias("j", "f"))
    grid1 = grid1.select("channel", "j", (F.col("lo") - F.col("f") * F.col("span")).alias("loc"), "f", "span", "lo")
    best1 = _best(_profile(v, grid1.select("channel", "j", "loc"))).join(
        grid1.select("channel", "j", "f", "span", "lo"), ["channel", "j"])
    ratio = coarse[1] / coarse[0]
    fine = np.linspace(-1.0, 1.0, 41).tolist()
    grid2 = best1.select("channel", "f", "span", "lo", F.posexplode(F.array(*map(F.lit, fine))).alias("j", "e"))
    grid2 = grid2.select("channel", "j", (F.col("lo") - F.col("f") * F.pow(F.lit(ratio), F.col("e")) * F.col("span"))
                         .alias("loc"))
    fit = _best(_profile(v, grid2)).join(bounds, ["channel", "n"])
    curve = fit.select("channel", "loc", "mu", "sigma", "loglik", "n", "lo", "hi",
                       F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    xs = F.col("lo") + (F.col("point") - 1) * step
    z = (F.log(xs - F.col("loc")) - F.col("mu")) / F.col("sigma")
    dens = F.exp(-z * z / 2) / ((xs - F.col("loc")) * F.col("sigma") * math.sqrt(2 * math.pi))
    return curve.select("channel", "n", F.col("loc"), F.col("sigma").alias("shape"), F.exp("mu").alias("scale"),
                        "loglik", F.col("point").cast("int"), xs.alias("x"), dens.alias("density"))
