"""Shapiro-Wilk W and its p-value by Royston's algorithm AS R94 (1995).

Used inside grouped pandas UDFs on groups whose size is bounded by the test
itself (3 to 5000 values), so a group never outgrows a task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

# Polynomial coefficients of AS R94 (Royston 1995), constant term first.
_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]
_G = [-2.273, 0.459]

_STD = NormalDist()


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values) -> tuple[float, float]:
    """(W, p) for a sample of 3 to 5000 values; (nan, nan) outside that range or for a constant sample."""
    x = np.sort(np.asarray(values, dtype="float64"))
    n = len(x)
    if n < 3 or n > 5000 or x[-1] - x[0] <= 0:
        return float("nan"), float("nan")
    nn2 = n // 2
    if n == 3:
        half = np.array([math.sqrt(0.5)])
    else:
        m = np.array([_STD.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, nn2 + 1)])
        summ2 = 2.0 * float(np.sum(m * m))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(_C1, rsn) - m[0] / ssumm2
        half = -m / 1.0
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(_C2, rsn)
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2 - 2.0 * m[1] ** 2) / (1.0 - 2.0 * a1 ** 2 - 2.0 * a2 ** 2))
            half = -m / fac
            half[0], half[1] = a1, a2
        else:
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2) / (1.0 - 2.0 * a1 ** 2))
            half = -m / fac
            half[0] = a1
    a = np.zeros(n)
    a[:nn2] = -half
    a[n - nn2:] = half[::-1]
    xc = x - x.mean()
    ac = a - a.mean()
    w = float(np.dot(ac, xc) ** 2 / (np.dot(ac, ac) * np.dot(xc, xc)))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.pi / 3.0))
        return w, min(p, 1.0)
    y = math.log(1.0 - w) if w < 1.0 else float("-inf")
    if n <= 11:
        gamma = _poly(_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu = _poly(_C3, n)
        sigma = math.exp(_poly(_C4, n))
    else:
        lx = math.log(n)
        mu = _poly(_C5, lx)
        sigma = math.exp(_poly(_C6, lx))
    p = 0.5 * math.erfc((y - mu) / (sigma * math.sqrt(2.0)))
    return w, p
