"""Column functions and numerical helpers against closed forms and known values."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from mercurio.functions.distributions import (chi2_sf, f_sf, normal_cdf, per_arm_for_power, t_ppf_scalar, t_sf,
                                              t_two_sided)
from mercurio.functions.normality import shapiro_wilk
from mercurio.functions.text import area_code, title_case


def test_tails_match_closed_forms(spark):
    df = spark.createDataFrame([(1.5, 2.0, 3.0)], "x double, k double, d double")
    r = df.select(normal_cdf(F.col("x")).alias("phi"), chi2_sf(F.col("x"), F.col("k")).alias("chi"),
                  t_sf(F.col("x"), F.lit(1.0)).alias("t1"), t_two_sided(F.col("x"), F.lit(2.0)).alias("t2"),
                  f_sf(F.col("x"), F.lit(2.0), F.lit(2.0)).alias("f")).first()
    assert math.isclose(r["phi"], NormalDist().cdf(1.5), rel_tol=1e-12)
    assert math.isclose(r["chi"], math.exp(-1.5 / 2), rel_tol=1e-12)          # chi-square, 2 df
    assert math.isclose(r["t1"], 0.5 - math.atan(1.5) / math.pi, rel_tol=1e-12)  # Cauchy
    assert math.isclose(r["t2"], 1 - 1.5 / math.sqrt(2 + 1.5 ** 2), rel_tol=1e-12)
    assert math.isclose(r["f"], 1 / (1 + 1.5), rel_tol=1e-12)                  # F(2, 2)


def test_t_quantile_and_sample_size():
    assert math.isclose(t_ppf_scalar(0.975, 1), math.tan(math.pi * 0.475), rel_tol=1e-9)
    assert abs(per_arm_for_power(0.2, 0.8, 0.05) - 309.8) < 0.1


def test_shapiro_wilk_known_small_sample():
    w, p = shapiro_wilk([1, 2, 4])
    assert math.isclose(w, 27 / 28, rel_tol=1e-9)
    assert 0.6 < p < 0.65
    w, p = shapiro_wilk(np.random.default_rng(0).exponential(size=200))
    assert p < 1e-6


def test_title_case_and_area_code(spark):
    # made-up names and phone numbers for the test
    df = spark.createDataFrame([("ana-maría  DE lA o'neil", "(612) 555-0101"), (None, "+34 600"),
                                ("élodie", None)], "n string, p string")
    got = df.select(title_case("n").alias("t"), area_code("p").alias("a")).collect()
    assert [r["t"] for r in got] == ["Ana-María  De La O'Neil", None, "Élodie"]
    assert [r["a"] for r in got] == ["612", None, None]


def test_t_quantiles_and_power_match_tables():
    from mercurio.functions.distributions import nct_sf_scalar, one_sided_t_power, t_cdf_scalar
    assert abs(t_ppf_scalar(0.95, 10) - 1.812461) < 1e-5      # Student t table
    assert abs(t_ppf_scalar(0.975, 30) - 2.042272) < 1e-5
    assert abs(t_cdf_scalar(2.0, 5) - 0.9490303) < 1e-6
    # a zero noncentrality reduces to the central law
    assert abs(nct_sf_scalar(1.5, 12, 0.0) - (1 - t_cdf_scalar(1.5, 12))) < 1e-6
    # one-sided two-sample test, d = 0.5, 51 per arm: the usual 80% design
    assert abs(one_sided_t_power(0.5, 51) - 0.80) < 0.01
