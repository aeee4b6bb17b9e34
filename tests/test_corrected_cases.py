"""Cases worked out by hand: rounding, single-value groups, symmetric samples, and reruns over changed rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from mercurio.plans import describe, resampling, sales
from mercurio.plans.warehouse import keyed_dimension


def test_attainment_is_rounded_once(spark):
    row = spark.range(1).select(sales._percent_of(F.lit("122500.04").cast("decimal(38,2)"), F.lit(1000000).cast("decimal(12,2)")).alias("p"))
    assert float(row.first().p) == 12.3


def test_known_members_keep_keys_and_take_new_attributes(spark, tmp_path):
    path = str(tmp_path / "customers")
    first = keyed_dimension(spark, spark.createDataFrame([(1, "Lima"), (2, "Cusco")], "id long, city string"), "id", "key", path)
    keys = {r.id: r.key for r in first.collect()}
    again = keyed_dimension(spark, spark.createDataFrame([(1, "Quito"), (3, "Loja")], "id long, city string"), "id", "key", path)
    rows = {r.id: (r.key, r.city) for r in again.collect()}
    assert rows[1] == (keys[1], "Quito") and rows[2] == (keys[2], "Cusco") and rows[3][0] not in keys.values()


def test_t_tail_at_huge_degrees_of_freedom_is_the_normal_one():
    from mercurio.functions.distributions import betainc
    for t in (0.5, 1.96, 4.0):
        assert math.isclose(betainc(5e8, 0.5, 1e9 / (1e9 + t * t)), math.erfc(t / math.sqrt(2)), rel_tol=1e-6)


def test_weights_of_a_repeated_value_are_poisson():
    draw = resampling.resampled(4000, 7)
    found = next(draw(iter([pd.DataFrame({"channel": ["web"], "value": [2.0], "times": [900], "key": [5]})])))
    assert math.isclose(found.n_w.mean(), 900, rel_tol=0.01) and math.isclose(found.n_w.var(), 900, rel_tol=0.1)
    assert found.n_w.max() > 950 and (found.sw == 2 * found.n_w).all()


def test_raw_values_are_not_shuffled_by_channel(spark, monkeypatch):
    values = spark.range(1000).selectExpr("id as order_id", "if(id % 3 = 0, 'web', 'app') as channel", "cast(id as double) as value")
    monkeypatch.setattr(describe, "order_values", lambda *_: values)
    found = describe.outliers_percentile(spark, "")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    assert {r.order_id for r in found.collect()} == {
        i for part in ([i for i in range(1000) if i % 3 == 0], [i for i in range(1000) if i % 3])
        for i in part if i > np.quantile(part, 0.95)}
