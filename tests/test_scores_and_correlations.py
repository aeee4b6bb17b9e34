"""Customer scores and correlations, against pandas and numpy over the same extracts."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from mercurio.plans import customers, explore
from mercurio.plans.regression import PREDICTORS, model_rows
from mercurio.sources.tables import Tables


def test_customer_scores_follow_the_quintiles(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    orders = pd.read_parquet(f"{folder}/shop_orders.parquet").sort_values("updated_at").drop_duplicates("order_id", keep="last")
    lines = pd.read_parquet(f"{folder}/order_lines.parquet").drop_duplicates()
    money = {c: lines[c].astype(float) for c in ("unit_price", "discount_amount", "tax_amount", "shipping_cost")}
    lines["net"] = lines.quantity * money["unit_price"] - money["discount_amount"] + money["tax_amount"] + money["shipping_cost"]
    orders = orders.merge(lines.groupby("order_id").net.sum().reset_index(), "left", "order_id").dropna(subset=["customer_id"])
    latest = orders.groupby("customer_id").order_ts.max().dt.tz_localize(None).dt.normalize()
    want = pd.DataFrame({
        "recency_days": (pd.Timestamp(2025, 7, 1) - latest).dt.days,
        "frequency": orders.groupby("customer_id").size(), "monetary": orders.groupby("customer_id").net.sum().round(2)})
    above = {c: (want[c].to_numpy()[:, None] > np.percentile(want[c], [20, 40, 60, 80])).sum(axis=1) for c in want}
    want["rfm"] = [f"{5 - r}{1 + f}{1 + m}" for r, f, m in zip(*above.values())]

    found = customers.rfm_segments(spark, folder, dt.date(2025, 7, 1)).toPandas().set_index("customer_id").sort_index()
    assert found.index.tolist() == want.index.tolist()
    for column in ("recency_days", "frequency", "rfm"):
        assert found[column].tolist() == want[column].tolist()
    assert found.monetary.astype(float).tolist() == pytest.approx(want.monetary.tolist())


def test_correlations_match_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["y", *PREDICTORS]
    rows = model_rows(Tables(spark, folder)).select(*names).toPandas().astype(float)
    r = pd.DataFrame(np.corrcoef(rows.to_numpy().T), names, names)

    found = explore.spend_correlations(spark, folder).orderBy("rank").collect()
    assert [x.variable for x in found] == sorted(PREDICTORS, key=lambda name: -abs(r.loc["y", name]))
    assert [x.r for x in found] == pytest.approx([r.loc["y", x.variable] for x in found])

    strong = sorted(((a, b) for a, b in combinations(names, 2) if abs(r.loc[a, b]) > 0.05), key=lambda p: -abs(r.loc[p]))[:3]
    pairs = explore.strongest_correlations(spark, folder, threshold=0.05, k=3).collect()
    assert sorted((x.x, x.y) for x in pairs) == sorted(strong)
    assert [abs(r.loc[x.x, x.y]) for x in pairs] == pytest.approx([abs(x.r) for x in pairs])
