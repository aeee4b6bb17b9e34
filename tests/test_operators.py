"""Distributed ranks, quantiles and positions against numpy and pandas, odd rows included."""

import numpy as np
import pandas as pd

from mercurio.operators.ranks import exact_quantiles, row_positions, value_ranks
from mercurio.operators.versions import latest_by


def _frame(spark):
    rng = np.random.default_rng(3)
    # a heavy tie (one value on a third of the rows), a single-row group and NULLs
    v = np.concatenate([rng.integers(0, 40, 600), np.full(400, 5), rng.normal(50, 9, 200).round(2)])
    g = rng.choice(["a", "b"], len(v))
    pdf = pd.DataFrame({"g": g, "v": v.astype(float)})
    pdf = pd.concat([pdf, pd.DataFrame({"g": ["solo", "a"], "v": [7.5, np.nan]})], ignore_index=True)
    return pdf, spark.createDataFrame(pdf.astype({"v": "float64"})).replace(float("nan"), None)


def test_mid_ranks_match_pandas(spark):
    pdf, df = _frame(spark)
    got = value_ranks(df, "v", ["g"]).toPandas()
    clean = pdf.dropna()
    clean = clean.assign(expected=clean.groupby("g")["v"].rank())
    merged = clean.merge(got, on=["g", "v"])
    assert len(merged) == len(clean)
    assert np.allclose(merged["expected"], merged["rank"])


def test_quantiles_match_numpy(spark):
    pdf, df = _frame(spark)
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "p100": 1.0}
    got = exact_quantiles(df, "v", probs, ["g"]).toPandas().set_index("g")
    for g, sub in pdf.dropna().groupby("g"):
        expected = np.quantile(sub["v"], list(probs.values()))
        assert np.allclose(got.loc[g, list(probs)].astype(float).values, expected)
        assert got.loc[g, "n"] == len(sub)


def test_positions_cover_every_row(spark):
    _, df = _frame(spark)
    pos = row_positions(df.filter("v IS NOT NULL"), "v", chunk=50).toPandas()
    n = df.filter("v IS NOT NULL").count()
    assert sorted(pos["i"]) == list(range(1, n + 1))


def test_latest_by_keeps_greatest_version(spark):
    rows = [(1, "old", 1), (1, "new", 2), (2, "only", 5), (2, "only", 5), (None, "nullkey", 1)]
    df = spark.createDataFrame(rows, "k long, s string, ts long")
    got = {r["k"]: r["s"] for r in latest_by(df, "k", "ts").collect()}
    assert got == {1: "new", 2: "only", None: "nullkey"}


def test_ranks_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=6, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-5, 5)), min_size=1, max_size=60),
           st.integers(2, 9))
    def check(rows, buckets):
        pdf = pd.DataFrame(rows, columns=["g", "v"]).astype({"v": "float64"})
        df = spark.createDataFrame(pdf)
        got = value_ranks(df, "v", ["g"], buckets=buckets).toPandas()
        want = pdf.assign(r=pdf.groupby("g")["v"].rank()).drop_duplicates(["g", "v"])
        merged = want.merge(got, on=["g", "v"])
        assert len(merged) == len(want) and np.allclose(merged["r"], merged["rank"])

    check()
