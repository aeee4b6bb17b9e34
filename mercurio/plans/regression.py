"""Least-squares regression of customer spend, with inference, fit metrics and diagnostics.

The design matrix never leaves the executors.  One pass computes the means,
a second the centred cross-product sums of every pair of variables; the
resulting (p+1) x (p+1) matrix -- a fixed-size summary -- is solved on the
driver.  Centring keeps the solve well conditioned although the predictors
differ by orders of magnitude.  Residuals, scores and diagnostics are column
expressions over the rows, with the coefficients as literals.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import betainc, chi2_sf, t_ppf_scalar
from ..functions.normality import shapiro_wilk
from ..functions.text import decimal_number
from ..operators.ranks import value_ranks
from ..session import fresh_location, use_utc
from ..sources.tables import Tables
from . import facts
from .storage import store_and_read

PREDICTORS = ["order_count", "monthly_income", "tenure_days", "age"]
SIMPLE = ["order_count"]
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def model_rows(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """customer_id, y (spend), predictors, registered_at; rows with a NULL left out."""
    orders = facts.orders_with_value(t.shop_orders, t.order_lines, columns=("customer_id",)).filter(
        F.col("customer_id").isNotNull())
    per = orders.groupBy("customer_id").agg(F.sum("order_value").cast("double").alias("y"),
                                            F.count(F.lit(1)).cast("double").alias("order_count"))
    shoppers = facts.current_shoppers(t.shoppers, "monthly_income", "registered_at", "age").select(
        "customer_id", "monthly_income", "registered_at",
        F.floor((F.lit(as_of).cast("timestamp").cast("double") - F.col("registered_at").cast("double")) / 86400.0)
        .cast("double").alias("tenure_days"),
        decimal_number("age").alias("age"))
    rows = per.join(shoppers, "customer_id")
    return rows.dropna(subset=["y", *PREDICTORS])


class Fit:
    """Coefficients and summary numbers of one least-squares fit."""

    def __init__(self, terms, coef, cov, n, ssr, sst, singular):
        self.terms, self.coef, self.cov, self.n = terms, coef, cov, n
        self.ssr, self.sst, self.singular = ssr, sst, singular

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def r2(self) -> float | None:
        return None if self.singular or not self.sst else 1 - self.ssr / self.sst


def cross_products(rows: DataFrame, cols: list[str]) -> tuple[int, dict, dict]:
    """n, means and centred cross-product sums of ``cols`` (two passes over the rows)."""
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = first["n"]
    means = {c: (first[c] or 0.0) for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    pairs = list(combinations_with_replacement(cols, 2))
    second = rows.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}__{b}") for a, b in pairs]).first()
    s = {}
    for a, b in pairs:
        s[(a, b)] = s[(b, a)] = float(second[f"{a}__{b}"] or 0.0)
    return n, means, s


def fit_ols(rows: DataFrame, y: str, xs: list[str], stats=None) -> Fit:
    n, means, s = stats or cross_products(rows, [y, *xs])
    k = len(xs)
    terms = ["intercept", *xs]
    sxx = np.array([[s[(a, b)] for b in xs] for a in xs]) if k else np.zeros((0, 0))
    sxy = np.array([s[(a, y)] for a in xs])
    syy = s[(y, y)]
    scale = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0)) if k else np.zeros(0)
    singular = n <= k + 1 or (k and (np.any(np.diag(sxx) <= 0) or
                                     np.linalg.matrix_rank(sxx / np.outer(scale, scale), tol=1e-10) < k))
    if singular:
        return Fit(terms, [None] * (k + 1), None, n, None, syy, True)
    inv = np.linalg.inv(sxx) if k else np.zeros((0, 0))
    b = inv @ sxy if k else np.zeros(0)
    xbar = np.array([means[x] for x in xs])
    b0 = means[y] - float(xbar @ b)
    ssr = max(syy - float(b @ sxy), 0.0)
    sigma2 = ssr / (n - k - 1)
    cov = np.zeros((k + 1, k + 1))
    cov[1:, 1:] = sigma2 * inv
    cov[0, 0] = sigma2 * (1.0 / n + float(xbar @ inv @ xbar))
    cov[0, 1:] = cov[1:, 0] = -sigma2 * (inv @ xbar)
    return Fit(terms, [b0, *b.tolist()], cov, n, ssr, syy, False)


def _t_two_sided_scalar(t: float, df: float) -> float:
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def coefficient_table(fit: Fit, model: str) -> list[tuple]:
    rows = []
    df = fit.n - fit.p
    crit = t_ppf_scalar(0.975, df) if not fit.singular and df > 0 else None
    for i, term in enumerate(fit.terms):
        if fit.singular:
            rows.append((model, term, None, None, None, None, None, None))
            continue
        coef = fit.coef[i]
        se = math.sqrt(max(fit.cov[i, i], 0.0))
        t = coef / se if se > 0 else None
        p = _t_two_sided_scalar(t, df) if t is not None else None
        rows.append((model, term, coef, se, t, p, coef - crit * se, coef + crit * se))
    return rows


def ols_spend_regression(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Coefficients, standard errors, t, p and 95% intervals of the simple and multiple spend models."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    stats = cross_products(rows, ["y", *PREDICTORS])
    out = coefficient_table(fit_ols(rows, "y", PREDICTORS, stats), "multiple") + \
        coefficient_table(fit_ols(rows, "y", SIMPLE, stats), "simple")
    return spark.createDataFrame(out, "model string, term string, coef double, se double, t double, p double, "
                                      "ci_low double, ci_high double")


def ols_fit_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """R^2, adjusted R^2, RMSE and AIC of the simple and multiple models, and the multiple model's gain."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    stats = cross_products(rows, ["y", *PREDICTORS])
    res = {}
    for name, xs in (("simple", SIMPLE), ("multiple", PREDICTORS)):
        f = fit_ols(rows, "y", xs, stats)
        n, p = f.n, f.p
        if f.singular or not n:
            res[name] = (name, n, None, None, None, None)
            continue
        r2 = f.r2
        adj = 1 - (1 - r2) * (n - 1) / (n - p) if n > p else None
        rmse = math.sqrt(f.ssr / n)
        aic = n * math.log(2 * math.pi) + n * math.log(f.ssr / n) + n + 2 * p if f.ssr > 0 else None
        res[name] = (name, n, r2, adj, rmse, aic)
    s, m = res["simple"], res["multiple"]
    gain = 100 * (m[2] - s[2]) / s[2] if m[2] is not None and s[2] else None
    drop = 100 * (s[4] - m[4]) / s[4] if m[4] is not None and s[4] else None
    data = [(*s, None, None), (*m, gain, drop)]
    return spark.createDataFrame(data, "model string, n bigint, r2 double, adj_r2 double, rmse double, aic double, "
                                       "r2_gain_pct double, rmse_drop_pct double")


def _prediction(fit: Fit, xs: list[str]):
    expr = F.lit(fit.coef[0])
    for c, b in zip(xs, fit.coef[1:]):
        expr = expr + F.lit(b) * F.col(c)
    return expr


def _shapiro_p(frame: pd.DataFrame) -> pd.DataFrame:
    w, p = shapiro_wilk(frame["e"].to_numpy())
    return pd.DataFrame({"shapiro_p": [p]})


def ols_diagnostics(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Residual normality, Breusch-Pagan, Durbin-Watson of the multiple model and how many checks hold."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    fit = fit_ols(rows, "y", PREDICTORS)
    schema = "n bigint, shapiro_p double, bp_lm double, bp_p double, dw double, passed int"
    if fit.singular:
        return spark.createDataFrame([(fit.n, None, None, None, None, 0)], schema)
    resid = rows.select("customer_id", *PREDICTORS, (F.col("y") - _prediction(fit, PREDICTORS)).alias("e")).withColumn(
        "e2", F.col("e") * F.col("e")).cache()
    n = fit.n
    shapiro = None
    if 3 <= n <= 5000:
        shapiro = (resid.select(F.lit(1).alias("g"), "e").groupBy("g")
                   .applyInPandas(_shapiro_p, "shapiro_p double").first()["shapiro_p"])
        shapiro = None if shapiro is None or math.isnan(shapiro) else shapiro
    aux = fit_ols(resid, "e2", PREDICTORS)
    bp_lm = n * aux.r2 if aux.r2 is not None else None
    bp_p = spark.createDataFrame([(bp_lm,)], "x double").select(chi2_sf(F.col("x"), F.lit(4.0)).alias("p")).first()["p"] \
        if bp_lm is not None else None
    pos = value_ranks(resid, "customer_id").select("customer_id", (F.col("before") + 1).alias("pos"))
    ordered = resid.select("customer_id", "e").join(pos, "customer_id")
    prev = ordered.select((F.col("pos") + 1).alias("pos"), F.col("e").alias("e_prev"))
    num = ordered.join(prev, "pos").agg(F.sum(F.pow(F.col("e") - F.col("e_prev"), 2)).alias("s")).first()["s"]
    den = resid.agg(F.sum("e2").alias("s")).first()["s"]
    dw = num / den if den else None
    passed = int(shapiro is not None and shapiro > 0.05) + int(bp_p is not None and bp_p > 0.05) + \
        int(dw is not None and abs(dw - 2) < 0.5)
    return spark.createDataFrame([(n, shapiro, bp_lm, bp_p, dw, passed)], schema)


def variance_inflation(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """VIF of each predictor of the spend model (regressed on the other three), flagged above 5."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    stats = cross_products(rows, PREDICTORS)
    out = []
    for x in PREDICTORS:
        others = [c for c in PREDICTORS if c != x]
        f = fit_ols(rows, x, others, stats)
        r2 = f.r2
        vif = 1.0 / (1.0 - r2) if r2 is not None and r2 < 1.0 - 1e-15 else None
        out.append((x, vif, vif is not None and vif > 5))
    return spark.createDataFrame(out, "predictor string, vif double, flagged boolean")


def feature_importance(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Predictors ranked by |coefficient x standard deviation| in the multiple spend model."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    stats = cross_products(rows, ["y", *PREDICTORS])
    fit = fit_ols(rows, "y", PREDICTORS, stats)
    n, _, s = stats
    items = []
    for i, x in enumerate(PREDICTORS):
        sd = math.sqrt(s[(x, x)] / (n - 1)) if n > 1 else None
        coef = fit.coef[i + 1]
        imp = abs(coef * sd) if coef is not None and sd is not None else None
        items.append((x, coef, sd, imp))
    order = sorted(items, key=lambda r: (-(r[3] if r[3] is not None else -1), r[0]))
    ranked = [(r[0], r[1], r[2], r[3], i + 1) for i, r in enumerate(order)]
    return spark.createDataFrame(ranked, "predictor string, coef double, sd double, importance double, rank int")


def ols_predict(spark: SparkSession, data_dir: str, split: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                as_of: dt.datetime = AS_OF, target: str | None = None) -> DataFrame:
    """Fit on customers registered before ``split`` and score the later ones; coefficients and scores stored."""
    use_utc(spark)
    rows = model_rows(Tables(spark, data_dir), as_of).cache()
    cut = F.lit(split).cast("timestamp")
    train = rows.filter(F.col("registered_at") < cut)
    fit = fit_ols(train, "y", PREDICTORS)
    base = target or fresh_location(spark, "ols_predict")
    coef = spark.createDataFrame(list(zip(fit.terms, fit.coef)), "term string, coef double")
    store_and_read(coef, f"{base}/coefficients")
    scored = rows.filter(~(F.col("registered_at") < cut))
    if fit.singular:
        pred = F.lit(None).cast("double")
    else:
        pred = _prediction(fit, PREDICTORS)
    out = scored.select("customer_id", "y", pred.alias("prediction")).withColumn(
        "residual", F.col("y") - F.col("prediction"))
    return store_and_read(out, f"{base}/scores")
