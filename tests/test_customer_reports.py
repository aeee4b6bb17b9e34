"""Shopper features, customer movement, repurchase, attribution, baskets and feed outages against results worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercurio.operators.asof import with_latest
from mercurio.plans import baskets, customer_base, features, feeds, journeys
from mercurio.sources.tables import SCHEMAS

UTC = dt.timezone.utc
NOON = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)


def stored(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_numeric_columns_join_the_features_by_type(spark, tmp_path):
    rows = [(1, " vip", "30", 10.0, 5, NOON), (2, "NUEVO\t", "x", None, 5, NOON), (3, None, "9", 30.0, 5, NOON), (4, "other", "9", float("nan"), 5, NOON)]
    table = spark.createDataFrame(rows, "customer_id long, segment string, age string, monthly_income double, visits int, updated_at timestamp")
    got = {(r.customer_id, r.feature): (r.value, r.filled) for r in
           features.shopper_model_features(spark, stored(table.withColumn("empty", F.lit(None).cast("double")), tmp_path, "shoppers")).collect()}
    assert {f for _, f in got} == {"segment_level", "monthly_income", "visits"}
    assert [got[i, "monthly_income"] for i in (1, 2, 3, 4)] == [(pytest.approx(-2 ** 0.5), False), (0.0, True), (pytest.approx(2 ** 0.5), False), (0.0, True)]
    assert [got[i, "segment_level"] for i in (1, 2, 3, 4)] == [(pytest.approx(2 ** 0.5), False), (pytest.approx(-2 ** 0.5), False), (0.0, True), (0.0, True)]
    assert got[1, "visits"] == (0.0, False)


def orders(spark, folder, placed):
    """One order for each (customer, time)."""
    rows = [(i, customer, when, "paid", "web", None, None, when) for i, (customer, when) in enumerate(placed)]
    return stored(spark.createDataFrame(rows, SCHEMAS["shop_orders"]), folder, "shop_orders")


def test_customers_come_back_after_a_month_without_orders(spark, tmp_path):
    month = lambda m: dt.datetime(2024, m, 28, tzinfo=UTC)
    folder = orders(spark, tmp_path, [(1, month(1)), (1, month(1)), (2, month(1)), (1, month(2)), (2, month(4)), (3, month(4)), (None, month(6))])
    rows = customer_base.customer_base_movement(spark, folder).orderBy("month_end").collect()
    assert [(r.label, *r[2:]) for r in rows] == [
        ("Jan 2024", 2, 2, 0, 0, 0), ("Feb 2024", 1, 0, 1, 0, 1), ("Mar 2024", 0, 0, 0, 0, 1), ("Apr 2024", 2, 1, 0, 1, 0)]
    assert rows[1].month_end == dt.date(2024, 2, 29)


def test_repurchase_chances_minimise_the_penalised_loss(spark, tmp_path):
    draw = np.random.default_rng(5)
    placed = [(int(c), NOON + dt.timedelta(days=float(d))) for c in range(120) for d in draw.uniform(0, 300, 1 + c % 7)]
    got = customer_base.repurchase_prediction(spark, orders(spark, tmp_path, placed)).toPandas().set_index("customer_id")
    days = {}
    for customer, when in placed:
        days.setdefault(customer, []).append((when - NOON) / dt.timedelta(days=1))
    end = max(map(max, days.values()))

    def logs(at):
        past = {c: [d for d in ds if d <= at] for c, ds in days.items()}
        return {c: np.log1p([at - max(ds), len(ds), at - min(ds)]) for c, ds in past.items() if ds}

    known = logs(end - 90)
    x, y = np.array(list(known.values())), np.array([max(days[c]) > end - 90 for c in known], float)
    mean, deviation = x.mean(0), x.std(0)
    x = np.c_[(x - mean) / deviation, np.ones(len(x))]
    penalty, w = np.diag([0.01, 0.01, 0.01, 0]), np.zeros(4)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    for customer, values in logs(end).items():
        want = 1 / (1 + np.exp(-np.r_[(values - mean) / deviation, 1] @ w))
        assert got.probability[customer] == pytest.approx(want, abs=1e-5)


@pytest.mark.parametrize("placed,chances", [([], set()), ([(1, NOON)], {None}), ([(1, NOON), (2, NOON + dt.timedelta(days=200))], {0.0})])
def test_repurchase_without_two_kinds_of_customers(spark, tmp_path, placed, chances):
    assert {r.probability for r in customer_base.repurchase_prediction(spark, orders(spark, tmp_path, placed)).collect()} == chances


def events(spark, folder, rows):
    """Events of (id, user, type, minutes after noon, properties), delivered at once."""
    made = [(i, NOON + dt.timedelta(minutes=m), user, "s", kind, fields, NOON + dt.timedelta(minutes=m)) for i, user, kind, m, fields in rows]
    return stored(spark.createDataFrame(made, SCHEMAS["user_events"]), folder, "user_events")


def test_purchases_belong_to_the_last_visit(spark, tmp_path):
    day = 24 * 60
    folder = events(spark, tmp_path, [
        ("a", 1, "page_view", 0, '{"ref": "mail"}'), ("b", 1, "page_view", 5, '{"ref": "ads"}'), ("c", 1, " Purchase", 5, '{"revenue": "4"}'),
        ("d", 1, "purchase", 3 * day, '{"revenue": 6}'), ("e", 1, "purchase", 30 * day + 5, "{}"), ("f", 1, "purchase", 30 * day + 6, '{"revenue": 1}'),
        ("g", 2, "page_view", 9, '{"ref": "mail"}'), ("h", 2, "page_view", 9, '{"ref": "news"}'), ("i", 2, "purchase", 8, None), ("j", 2, "purchase", 70, None),
        ("k", None, "purchase", 70, None)])
    rows = journeys.purchase_attribution(spark, folder).collect()
    assert {r.source: tuple(r)[1:] for r in rows} == {"ads": (3, 1, 10.0), None: (2, 2, 1.0), "news": (1, 1, None)}


def test_latest_mark_equals_a_plain_search(spark):
    draw = np.random.default_rng(2)
    made = [(i, int(k), NOON + dt.timedelta(minutes=int(m)), bool(s)) for i, (k, m, s) in
            enumerate(zip(draw.integers(0, 3, 300), draw.integers(0, 900, 300), draw.random(300) < 0.3))]
    rows = spark.createDataFrame(made, "id int, key int, at timestamp, sets boolean").withColumn("mark", F.when(F.col("sets"), F.struct("at", "id")))
    got = {r.id: r.last for r in with_latest(rows, "key", "at", "mark", "found").select("id", F.col("found.id").alias("last")).collect()}
    for i, key, at, _ in made:
        assert got[i] == max(((t, j) for j, k, t, s in made if s and k == key and t <= at), default=(None, None))[1]


def test_pairs_of_products_in_both_directions(spark, tmp_path):
    lines = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (2, None), (3, 30), (4, None)], "order_id long, product_id long")
    rows = baskets.basket_associations(spark, stored(lines, tmp_path, "order_lines")).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [(10, 20, 1, pytest.approx(1 / 3), 0.5, pytest.approx(1.5)), (20, 10, 1, pytest.approx(1 / 3), 1.0, pytest.approx(1.5))]


def test_an_outage_over_midnight_is_one_run(spark, tmp_path):
    folder = events(spark, tmp_path, [("a", 1, "error", 59, None), ("b", 1, "error", 14 * 60, None), ("b", 1, "error", 14 * 60, None), ("c", 1, "error", 16 * 60, None),
                                      *((f"w{h}", 1, "error", (7 * 24 + h) * 60, None) for h in range(-7 * 24 + 17, 16))])
    rows = feeds.event_feed_outages(spark, folder).orderBy("outage_start").collect()
    hour = lambda h: (NOON + dt.timedelta(hours=h)).replace(tzinfo=None)
    assert [tuple(r) for r in rows] == [(hour(1), hour(14), 13, 6.5), (hour(15), hour(16), 1, 0.5)]
