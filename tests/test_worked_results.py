"""Results of jobs on a few rows, against answers worked out by hand or with numpy."""

import datetime as dt
import math
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest

from mercurio.functions.distributions import betainc
from mercurio.plans import experiments, regression, sales, warehouse


def test_history_closes_a_version_when_an_attribute_changes(spark):
    day = [dt.datetime(2024, month, 1) for month in (1, 2, 3)]
    rows = [(1, "Ana", None, "Lima", "Costa", "VIP", day[0]), (1, "Ana", None, "Lima", "Costa", "VIP", day[1]),
            (1, "Ana", None, "Quito", "Sierra", "VIP", day[2]), (2, "Eva", "e@x.org", "Loja", None, "Nuevo", day[1])]
    columns = "customer_id long, full_name string, email string, city string, region string, segment string, updated_at timestamp"
    found = warehouse.shopper_versions(spark.createDataFrame(rows, columns)).collect()
    assert {(r.customer_id, r.city, r.valid_from, r.valid_to, r.is_current) for r in found} == {
        (1, "Lima", day[0], day[2], False), (1, "Quito", day[2], None, True), (2, "Loja", day[1], None, True)}


def test_experiment_formulas(spark):
    arms = spark.createDataFrame(
        [("x", 100, 10, 5.0, 4.0, 200, 40, 6.0, 9.0)],
        "experiment string, n_a long, conv_a long, mean_a double, var_a double, n_b long, conv_b long, mean_b double, var_b double")
    row = experiments._spend_columns(experiments._conversion_columns(arms)).first()
    pool = 50 / 300
    z = 0.1 / math.sqrt(pool * (1 - pool) * (1 / 100 + 1 / 200))
    assert math.isclose(row.z, z) and math.isclose(row.p_z, 1 - NormalDist().cdf(z), rel_tol=1e-6)
    assert math.isclose(row.h, 2 * math.asin(math.sqrt(0.2)) - 2 * math.asin(math.sqrt(0.1)))
    t, df = 1 / math.sqrt(0.085), 0.085 ** 2 / (0.045 ** 2 / 199 + 0.04 ** 2 / 99)
    assert math.isclose(row.t, t) and math.isclose(row.df, df)
    assert math.isclose(row.p_t, betainc(df / 2, 0.5, df / (df + t * t)) / 2, rel_tol=1e-6)
    pooled = math.sqrt((199 * 9 + 99 * 4) / 298)
    assert math.isclose(row.d, 1 / pooled)
    # The 95% point of t with 298 degrees of freedom is 1.64998.
    assert math.isclose(row.ci_lower, 1 - 1.64998 * pooled * math.sqrt(0.015), rel_tol=1e-4)


def test_a_month_with_other_channels_only_stays_in_the_pivot(spark, monkeypatch):
    rows = [(dt.datetime(2024, 1, 5), "web", Decimal("10.00")), (dt.datetime(2024, 1, 9), "web", Decimal("2.50")),
            (dt.datetime(2024, 2, 1), "phone", Decimal("7.00"))]
    orders = spark.createDataFrame(rows, "order_ts timestamp, channel string, net decimal(20,2)")
    monkeypatch.setattr(sales, "_orders_with_net", lambda _: orders)
    assert {tuple(r) for r in sales.monthly_channel_pivot(spark, "").collect()} == {
        (dt.date(2024, 1, 1), Decimal("12.50"), None, None, None), (dt.date(2024, 2, 1), None, None, None, None)}


@pytest.fixture
def spend_model(spark, monkeypatch):
    """(predictors, spend) of forty customers, which the regression jobs read instead of the stored tables."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(1, 9, 40), rng.normal(3000, 500, 40), rng.integers(10, 700, 40), rng.integers(18, 80, 40)])
    y = 20 * x[:, 0] + 0.01 * x[:, 1] + rng.normal(0, 15, 40)
    rows = [(i, float(y[i]), *map(float, x[i]), dt.datetime(2024, 1 if i < 25 else 9, 1)) for i in range(40)]
    frame = spark.createDataFrame(rows, "customer_id long, y double, order_count double, monthly_income double, "
                                        "tenure_days double, age double, registered_at timestamp")
    monkeypatch.setattr(regression, "model_rows", lambda *_: frame)
    return x, y


def _fitted(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    return coef, y - design @ coef


def _r2(x, y):
    return 1 - (_fitted(x, y)[1] ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_fit_metrics(spark, spend_model):
    x, y = spend_model
    found = {r.model: r for r in regression.ols_fit_metrics(spark, "").collect()}
    for model, columns in (("simple", x[:, :1]), ("multiple", x)):
        mse, p = (_fitted(columns, y)[1] ** 2).mean(), columns.shape[1] + 1
        assert math.isclose(found[model].r2, _r2(columns, y), rel_tol=1e-8)
        assert math.isclose(found[model].adj_r2, 1 - (1 - _r2(columns, y)) * 39 / (40 - p), rel_tol=1e-8)
        assert math.isclose(found[model].rmse, math.sqrt(mse), rel_tol=1e-8)
        assert math.isclose(found[model].aic, 40 * (math.log(2 * math.pi * mse) + 1) + 2 * p, rel_tol=1e-8)


def test_residual_diagnostics(spark, spend_model):
    x, y = spend_model
    row, residual = regression.ols_diagnostics(spark, "").first(), _fitted(x, y)[1]
    assert math.isclose(row.dw, (np.diff(residual) ** 2).sum() / (residual ** 2).sum(), rel_tol=1e-7)
    assert math.isclose(row.bp_lm, 40 * _r2(x, residual ** 2), rel_tol=1e-6)


def test_inflation_and_importance(spark, spend_model):
    x, y = spend_model
    inflation = {r.predictor: r.vif for r in regression.variance_inflation(spark, "").collect()}
    importance = regression.feature_importance(spark, "").orderBy("rank").collect()
    weights = dict(zip(regression.PREDICTORS, np.abs(_fitted(x, y)[0][1:] * x.std(axis=0, ddof=1))))
    for i, name in enumerate(regression.PREDICTORS):
        assert math.isclose(inflation[name], 1 / (1 - _r2(np.delete(x, i, axis=1), x[:, i])), rel_tol=1e-7)
    assert [r.predictor for r in importance] == sorted(weights, key=weights.get, reverse=True)
    assert all(math.isclose(r.importance, weights[r.predictor], rel_tol=1e-6) for r in importance)


def test_later_customers_are_scored_by_the_earlier_ones(spark, spend_model, tmp_path):
    x, y = spend_model
    coef = _fitted(x[:25], y[:25])[0]
    scores = {r.customer_id: r for r in regression.ols_predict(spark, "", target=str(tmp_path)).collect()}
    assert set(scores) == set(range(25, 40))
    for i, row in scores.items():
        assert math.isclose(row.prediction, coef[0] + x[i] @ coef[1:], rel_tol=1e-6)
        assert math.isclose(row.residual, y[i] - row.prediction, rel_tol=1e-6, abs_tol=1e-6)
