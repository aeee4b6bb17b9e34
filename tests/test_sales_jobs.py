"""Jobs on small rows built here: unreadable files, forecasts, a caller's aggregate, and rules that once failed."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercurio.functions.parsing import parse_timestamp
from mercurio.functions.text import decimal_number, json_number, whole_number
from mercurio.operators.groups import GroupTooLarge, apply_to_groups, excess_kurtosis
from mercurio.operators.joins import looked_up
from mercurio.operators.spines import calendar_spine
from mercurio.plans import catalog, forecast, ingest, sampling


def test_unreadable_fields_are_kept_apart(spark, tmp_path):
    # Made-up lines with fields that no one could read.
    lines = ["line_id,product_id,quantity,unit_price,sale_date", "1,10,2,3.50,2024-02-29", "2,10,dos,3.50,2024-02-30", "3,,,,",
             '4,10,2,"3,5",2024-01-01', "5,99999999999999999999,2,3.555,invalid", "1,10,2,3.50,2024-02-29"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines))
    out = str(tmp_path / "out")
    found = sorted(map(tuple, ingest.load_sales_files(spark, str(tmp_path / "in"), out).collect()), key=str)
    price, day = decimal.Decimal("3.50"), dt.date(2024, 2, 29)
    assert found == [(1, 10, 2, price, day, None), (1, 10, 2, price, day, None), (2, 10, None, price, None, "quantity"), (3, None, None, None, None, None),
                     (4, 10, 2, None, dt.date(2024, 1, 1), "unit_price"), (5, None, 2, None, None, "product_id")]
    kept = spark.read.parquet(f"{out}/quarantine").filter("line_id = 2").first()
    assert (kept.bad_field, kept.quantity, kept.sale_date) == ("quantity", "dos", "2024-02-30")


def test_dates_and_times_are_read_in_turn(spark):
    rows = spark.createDataFrame([("2024-03-01",), (" 2024-03-01T10:20:30Z\t",), ("31/12/2023",), ("30/02/2024",), ("soon",), (None,)], "t string")
    found = [r[0] for r in rows.select(F.date_format(parse_timestamp("t", ["dd/MM/yyyy"]), "yyyy-MM-dd HH:mm")).collect()]
    assert found == ["2024-03-01 00:00", "2024-03-01 10:20", "2023-12-31 00:00", None, None, None]


def test_numbers_in_texts(spark):
    texts = ["\t42 ", "4.5", "12d", "NaN", "Infinity", "1e3", "-.5", "", "1e999"]
    rows = spark.createDataFrame([(t, '{"n": "%s"}' % t.replace("\t", "\\t")) for t in texts], "t string, properties string")
    found = [tuple(r) for r in rows.select(whole_number("t"), decimal_number("t"), json_number("n")).collect()]
    assert found == [(42, 42.0, 42.0), (None, 4.5, 4.5), (None, None, None), (None, None, None), (None, None, None), (None, None, 1000.0),
                     (None, -0.5, -0.5), (None, None, None), (None, None, None)]


def test_forecast_equals_numpy(spark):
    y = [3.0, 4.5, 4.0, 7.0, 6.5]
    rows = [("a", float(t), v) for t, v in enumerate(y, 1)] + [("b", 1.0, 5.0)] + [("c", 1.0, 1.0), ("c", 2.0, 3.0)]
    found = {(r.k, r.step): r for r in forecast.trend_forecast(spark.createDataFrame(rows, "k string, t double, y double"), "k", 3).collect()}
    t = np.arange(1, 6)
    slope, level = np.polyfit(t, y, 1)
    left = np.sqrt(((np.array(y) - slope * t - level) ** 2).sum() / 3)
    for step in (1, 2, 3):
        at = 5 + step
        reach = 3.182446305284263 * left * np.sqrt(1 + 1 / 5 + (at - 3) ** 2 / 10)  # Student's t, 97.5%, 3 degrees of freedom
        assert np.allclose([found["a", step].forecast, found["a", step].low, found["a", step].high],
                           [level + slope * at, level + slope * at - reach, level + slope * at + reach])
    assert (found["b", 1].forecast, found["b", 1].low, found["c", 1].forecast, found["c", 1].low) == (5.0, None, 5.0, None)


def test_a_callers_aggregate_sees_whole_groups_only(spark):
    rows = spark.createDataFrame([(1, v) for v in (1.0, 1.0, 2.0, 9.0, None)] + [(None, 5.0)] * 3, "k int, v double")
    found = {r.k: (r.n, r.result) for r in apply_to_groups(rows, "k", "v", lambda v: float(np.median(v)), 4).collect()}
    assert found == {1: (4, 1.5), None: (3, 5.0)}
    with pytest.raises(GroupTooLarge, match="k = 1 has 4 values"):
        apply_to_groups(rows, "k", "v", excess_kurtosis, 3)
    assert excess_kurtosis(np.array([1.0, 2, 3])) is None and excess_kurtosis(np.full(5, 0.1)) == 0
    assert excess_kurtosis(np.array([1.0, 2, 3, 4, 10])) == pytest.approx(3.152, abs=1e-3)


def test_equal_prices_are_not_above_their_mean(spark, tmp_path):
    price = decimal.Decimal("0.35")
    products = [(i, f"p{i}", 1, price) for i in range(3)] + [(9, "dear", 2, price + 1), (10, "cheap", 2, price), (11, "free", 2, None)]
    spark.createDataFrame(products, "product_id long, name string, category_id int, current_price decimal(10,2)").write.parquet(str(tmp_path / "products.parquet"))
    spark.createDataFrame([(1, "one"), (2, "two")], "category_id int, name string").write.parquet(str(tmp_path / "categories.parquet"))
    assert [r.product_id for r in catalog.above_category_average(spark, str(tmp_path)).collect()] == [9]


def test_days_without_known_users_are_reported(spark, tmp_path):
    rows = [(dt.datetime(2024, 1, 1, 5), 1), (dt.datetime(2024, 1, 2, 5), None)]
    spark.createDataFrame(rows, "event_time timestamp, user_id long").write.parquet(str(tmp_path / "user_events.parquet"))
    assert sorted(r.users for r in sampling.approx_daily_users(spark, str(tmp_path)).collect()) == [0, 1]


def test_spines(spark):
    span = spark.sql("SELECT timestamp '2024-01-31 22:10:00' AS first, timestamp '2024-03-01 00:30:00' AS last")
    months = [str(r[0]) for r in calendar_spine(span, "month_end").collect()]
    assert months == ["2024-01-31", "2024-02-29", "2024-03-31"]
    assert [str(r.month) for r in calendar_spine(span, "month").collect()] == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert (calendar_spine(span, "day").count(), calendar_spine(span, "hour").count()) == (31, 24 * 29 + 3)


def test_frequent_keys_are_looked_up_like_others(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 5000, 1).when(F.col("id") < 8000, 2).otherwise(F.col("id")).alias("k"), "id")
    table = spark.createDataFrame([(1, "one"), (8500, "rare"), (5, "unused")], "k long, name string")
    found = looked_up(rows, table, ["k"])
    assert found.columns == ["k", "id", "name"]
    assert {tuple(r) for r in found.groupBy("name").count().collect()} == {("one", 5000), ("rare", 1), (None, 3999)}
