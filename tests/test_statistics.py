"""Statistics jobs against direct numpy computations on small groups built here, ties included."""

import math

import numpy as np
import pytest
from mercurio.plans import regression


def _frame(spark, groups):
    rows = [(i, name, float(x)) for name, g in groups.items() for i, x in enumerate(g)]
    return spark.createDataFrame(rows, "order_id long, channel string, value double")


def _midranks(x):
    order = np.argsort(x, kind="stable")
    r = np.empty(len(x))
    sx = x[order]
    i = 0
    while i < len(x):
        j = i
        while j + 1 < len(x) and sx[j + 1] == sx[i]:
            j += 1
        r[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return r


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(21)
    return {"a": rng.integers(0, 25, 70).astype(float), "b": rng.integers(3, 30, 55).astype(float),
            "c": np.round(rng.exponential(12, 40), 1)}


def test_ols_matches_numpy(spark, data_dir):
    from mercurio.sources.tables import Tables
    rows = regression.model_rows(Tables(spark, f"{data_dir}/sf0.01")).toPandas()
    table = {(r["model"], r["term"]): r for r in regression.ols_spend_regression(spark, f"{data_dir}/sf0.01").collect()}
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy(float) for c in regression.PREDICTORS])
    y = rows["y"].to_numpy(float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    sigma2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    for i, term in enumerate(["intercept", *regression.PREDICTORS]):
        assert math.isclose(table[("multiple", term)]["coef"], coef[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(table[("multiple", term)]["se"], se[i], rel_tol=1e-6)
