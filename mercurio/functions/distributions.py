"""Tail probabilities and quantiles of the normal, Student t, F and chi-square laws.

Column functions call the special functions bundled with Spark
(``org.apache.commons.math3.special``) through ``try_reflect``, so p-values are
computed next to the data inside the JVM.  Quantiles and the noncentral t law
(needed only for a handful of summary rows: power, sample sizes, intervals)
are evaluated in vectorised pandas UDFs from the regularised incomplete beta
function.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_SQRT2 = math.sqrt(2.0)


def _reflect(cls: str, method: str, *args: Column) -> Column:
    call = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    ok = None
    for a in args:
        cond = a.isNotNull() & ~F.isnan(a.cast("double"))
        ok = cond if ok is None else ok & cond
    return F.when(ok, call)


def normal_cdf(z: Column) -> Column:
    return 0.5 * _reflect(_ERF, "erfc", -z / _SQRT2)


def normal_sf(z: Column) -> Column:
    """P(Z >= z)."""
    return 0.5 * _reflect(_ERF, "erfc", z / _SQRT2)


def normal_ppf(p: Column) -> Column:
    """Inverse standard normal distribution function."""
    return _SQRT2 * _reflect(_ERF, "erfInv", 2 * p - 1)


def t_sf(t: Column, df: Column) -> Column:
    """Upper tail P(T_df >= t) of Student's t."""
    half = 0.5 * _reflect(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(t >= 0, half).otherwise(1 - half)


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T_df| >= |t|)."""
    return _reflect(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F(d1, d2) law."""
    return F.when(f <= 0, F.lit(1.0)).otherwise(
        _reflect(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def chi2_sf(x: Column, k: Column) -> Column:
    """Upper tail of the chi-square law with k degrees of freedom."""
    return F.when(x <= 0, F.lit(1.0)).otherwise(_reflect(_GAMMA, "regularizedGammaQ", k / 2.0, x / 2.0))


# ---------------------------------------------------------------- scalar numerics for summary rows

def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in count(1):  # about as many steps as the square root of the larger parameter
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h


def _log_beta(a: float, b: float) -> float:
    """ln B(a, b), also where the gamma function's logarithms are too large to subtract."""
    small, large = min(a, b), max(a, b)
    if large < 1e5:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Stirling's formula for both large terms, with their difference taken before rounding
    ratio = (large - 0.5) * math.log1p(small / large) + small * math.log(large + small) - small
    return math.lgamma(small) - ratio + small / (12 * large * (large + small))


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(a * math.log(x) + b * math.log1p(-x) - _log_beta(a, b))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf_scalar(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_ppf_scalar(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function."""
    if not (0.0 < p < 1.0) or not df > 0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf_scalar(lo, df) > p:
        lo *= 2.0
    while t_cdf_scalar(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf_scalar(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def nct_sf_scalar(t: float, df: float, nc: float, points: int = 4001) -> float:
    """P(T' > t) for the noncentral t law, by integrating the normal tail over the chi law."""
    if not df > 0:
        return float("nan")
    spread = 14.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - spread)
    hi = 1.0 + spread + (10.0 / df if df < 30 else 0.0)
    s = np.linspace(lo, hi, points)
    k = df
    # density of S = sqrt(V / df) with V ~ chi-square(df)
    logf = (math.log(2.0 * k) + np.log(s) + (k / 2.0 - 1.0) * np.log(k * s * s) - (k * s * s) / 2.0
            - (k / 2.0) * math.log(2.0) - math.lgamma(k / 2.0))
    dens = np.exp(logf)
    tail = 0.5 * np.vectorize(math.erfc)((t * s - nc) / math.sqrt(2.0))
    w = np.ones(points)
    w[1:-1:2] = 4.0
    w[2:-1:2] = 2.0
    h = (hi - lo) / (points - 1)
    return float(np.sum(w * dens * tail) * h / 3.0)


def one_sided_t_power(d: float, n_per_arm: float, alpha: float = 0.05) -> float:
    """Power of a one-sided two-sample t test with equal arms of ``n_per_arm`` at effect ``d``."""
    df = 2.0 * n_per_arm - 2.0
    if not df > 0 or d is None or math.isnan(d):
        return float("nan")
    crit = t_ppf_scalar(1.0 - alpha, df)
    return nct_sf_scalar(crit, df, d * math.sqrt(n_per_arm / 2.0))


def per_arm_for_power(effect: float, power: float = 0.8, alpha: float = 0.05) -> float:
    """The real n per arm at which ``one_sided_t_power`` reaches ``power``."""
    lo, hi = 2.0, 4.0
    while one_sided_t_power(effect, hi, alpha) < power:
        hi *= 2.0
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if one_sided_t_power(effect, mid, alpha) < power:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-7:
            break
    return 0.5 * (lo + hi)


@F.pandas_udf(T.DoubleType())
def t_ppf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_ppf_scalar(float(a), float(b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(p, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_power(d: pd.Series, n: pd.Series, alpha: pd.Series) -> pd.Series:
    return pd.Series([one_sided_t_power(float(a), float(b), float(c)) if pd.notna(a) and pd.notna(b) else None
                      for a, b, c in zip(d, n, alpha)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_sample_size(effect: pd.Series, power: pd.Series, alpha: pd.Series) -> pd.Series:
    return pd.Series([per_arm_for_power(float(e), float(p), float(a)) for e, p, a in zip(effect, power, alpha)],
                     dtype="float64")
