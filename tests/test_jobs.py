"""Behaviour of load, streaming and statistics jobs on small inputs built here or on the smallest data set."""

import numpy as np
from pyspark.sql import functions as F

from mercurio.plans import  describe, media
from mercurio.plans.catalog import reassign_categories
from mercurio.sources.tables import Tables


def test_last_matching_rule_wins(spark):
    # made-up catalogue names for the test
    df = spark.createDataFrame([(1, "Laptop Monitor", 9), (2, "mouse", 9), (3, "Cable", 9)],
                               "product_id long, name string, category_id int")
    out = reassign_categories(df, [(("laptop", "monitor"), 1), (("Mouse", "monitor"), 2)])
    assert {r["product_id"]: r["category_id"] for r in out.collect()} == {1: 2, 2: 2, 3: 9}


def _brute_kruskal(groups):
    allv = np.concatenate(groups)
    order = allv.argsort(kind="stable")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n = len(allv)
    h, start = 0.0, 0
    for g in groups:
        r = ranks[start:start + len(g)].sum()
        h += r * r / len(g)
        start += len(g)
    h = 12 / (n * (n + 1)) * h - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    return h / (1 - (counts ** 3 - counts).sum() / (n ** 3 - n))


def test_distribution_shape_matches_pandas(spark, data_dir):
    out = {r["channel"]: r for r in describe.distribution_shape(spark, f"{data_dir}/sf0.001").collect()}
    values = describe.order_values(spark, f"{data_dir}/sf0.001").select("channel", "value").toPandas()
    for ch, sub in values.groupby("channel"):
        if len(sub) >= 4:
            assert np.isclose(out[ch]["skewness"], sub["value"].skew())
            assert np.isclose(out[ch]["kurtosis"], sub["value"].kurt())


def test_permutation_cut_matches_full_sort(spark, tmp_path):
    import mercurio.plans.resampling as rs
    rng = np.random.default_rng(9)
    a, b = rng.exponential(100, 300), rng.exponential(110, 200)
    rows = [(i, "a", float(x)) for i, x in enumerate(a)] + [(1000 + i, "b", float(x)) for i, x in enumerate(b)]
    df = spark.createDataFrame(rows, "order_id long, channel string, value double")
    original = rs.order_values
    rs.order_values = lambda spark_, path: df
    try:
        got = rs.permutation_test(spark, "unused", "a", "b", permutations=40, seed=3).first()
    finally:
        rs.order_values = original
    # brute force: the same hashed keys, sorted per permutation
    keys = spark.createDataFrame(rows, "order_id long, channel string, value double").select(
        "order_id", "value", F.explode(F.sequence(F.lit(1), F.lit(40))).alias("r")).withColumn(
        "key", rs.uniform_hash(F.col("order_id"), F.col("r"), F.lit(3))).toPandas()
    obs = a.mean() - b.mean()
    hits = 0
    for _, g in keys.groupby("r"):
        g = g.sort_values("key")
        ga, gb = g["value"].iloc[:300], g["value"].iloc[300:]
        hits += abs(ga.mean() - gb.mean()) >= abs(obs) - 1e-12
    assert np.isclose(got["observed"], obs)
    assert np.isclose(got["p"], hits / 40)


def test_arm_summary_matches_sql(spark, data_dir):
    import duckdb
    from mercurio.plans import experiments
    for folder in ("sf0.001", "odd"):
        path = f"{data_dir}/{folder}"
        got = {r["experiment"]: r for r in experiments.arm_summary(
            spark.read.parquet(f"{path}/user_events.parquet")).collect()}
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        con.execute(f"CREATE VIEW user_events AS SELECT * FROM '{path}/user_events.parquet'")
        for exp, n_a, n_b, conv_a, conv_b, mean_a, mean_b in con.execute(experiments.ARM_SUMMARY_SQL).fetchall():
            g = got[exp]
            assert (g["n_a"], g["n_b"], g["conv_a"], g["conv_b"]) == (n_a, n_b, conv_a, conv_b)
            assert np.isclose(g["mean_a"], mean_a) and np.isclose(g["mean_b"], mean_b)


def test_month_filter_prunes_partitions(spark, data_dir, tmp_path):
    from mercurio.plans import layout
    target = str(tmp_path / "events")
    layout.partitioned_events_write(spark, f"{data_dir}/sf0.001", target=target)
    month = layout.read_month(spark, target, 2024, 3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    scanned = month.select(F.input_file_name().alias("f")).distinct().collect()
    assert all("year=2024/month=3/" in r["f"] for r in scanned)


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    from mercurio.plans.storage import publish_version, read_published
    base = str(tmp_path / "table")
    publish_version(spark.createDataFrame([(1,), (2,)], "x int"), base)

    def reject(df):
        raise RuntimeError("audit failed")

    try:
        publish_version(spark.createDataFrame([(9,)], "x int"), base, audit=reject)
    except RuntimeError:
        pass
    assert sorted(r["x"] for r in read_published(spark, base).collect()) == [1, 2]
    publish_version(spark.createDataFrame([(3,)], "x int"), base)
    assert [r["x"] for r in read_published(spark, base).collect()] == [3]


def test_lognormal_fit_reaches_profile_maximum(spark, data_dir):
    from mercurio.plans import fitting
    fit = {r["channel"]: r for r in fitting.lognormal_fit(spark, f"{data_dir}/sf0.01").filter("point = 1").collect()}
    values = describe.order_values(spark, f"{data_dir}/sf0.01").select("channel", "value").toPandas()
    for ch, sub in values.groupby("channel"):
        x = sub["value"].to_numpy()

        def loglik(g):
            lx = np.log(x - g)
            return -lx.sum() - len(x) * np.log(lx.std()) - len(x) * (np.log(2 * np.pi) + 1) / 2

        grid = x.min() - np.logspace(-4, 2, 4000) * (x.max() - x.min())
        best = max(loglik(g) for g in grid)
        assert fit[ch]["loglik"] >= best - 1e-3 * abs(best)


def test_sample_is_independent_of_partitioning(spark, data_dir):
    from mercurio.plans import sampling
    path = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(r["order_id"] for r in sampling.sample_orders(spark, path, n=25, seed=5).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(r["order_id"] for r in sampling.sample_orders(spark, path, n=25, seed=5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) == len(set(a)) == 25


def test_resampling_within_stated_error(spark, data_dir):
    from mercurio.plans import resampling
    path = f"{data_dir}/sf0.01"
    for r in resampling.bootstrap_interval(spark, path).collect():
        assert abs(r["boot_mean"] - r["sample_mean"]) <= 0.15 * r["se"]
        if r["n"] >= 100:
            assert abs(r["lower"] - (r["sample_mean"] - 1.96 * r["se"])) <= 0.3 * r["se"]
            assert abs(r["upper"] - (r["sample_mean"] + 1.96 * r["se"])) <= 0.3 * r["se"]
    s = resampling.sampling_distribution(spark, path).first()
    assert abs(s["mean_of_means"] - s["population_mean"]) <= 4 * s["expected_se"] / 1000 ** 0.5
    assert abs(s["sd_of_means"] - s["expected_se"]) <= 0.15 * s["expected_se"]


def test_permutation_p_close_to_pooled_t(spark, data_dir):
    from mercurio.functions.distributions import betainc
    from mercurio.plans import resampling
    path = f"{data_dir}/sf0.01"
    got = resampling.permutation_test(spark, path).first()
    v = describe.order_values(spark, path).select("channel", "value").toPandas()
    a, b = v[v.channel == "web"]["value"].to_numpy(), v[v.channel == "app"]["value"].to_numpy()
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    df = len(a) + len(b) - 2
    p_t = betainc(df / 2, 0.5, df / (df + t * t))
    assert np.isclose(got["observed"], a.mean() - b.mean())
    assert abs(got["p"] - p_t) <= 0.05


def test_sketches_within_stated_error(spark, data_dir):
    from mercurio.plans import sampling
    path = f"{data_dir}/sf0.01"
    v = describe.order_values(spark, path).select("channel", "value").toPandas()
    for r in sampling.approx_order_value_quantiles(spark, path).collect():
        x = np.sort(v[v.channel == r["channel"]]["value"].to_numpy())
        assert r["n"] == len(x)
        for name, q in [("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            ranks = np.nonzero(x == r[name])[0] + 1
            assert len(ranks) and min(abs(ranks - q * len(x))) <= 0.01 * len(x) + 1
    ev = spark.read.parquet(f"{path}/user_events.parquet").filter("user_id IS NOT NULL")
    exact = {r["day"]: r["n"] for r in ev.groupBy(F.to_date("event_time").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in sampling.approx_daily_users(spark, path).collect():
        n = exact[r["day"]]
        assert r["users"] == n if n <= 100 else abs(r["users"] - n) <= 0.15 * n


def test_recommendations_shuffle_watched_titles_only(spark, tmp_path):
    titles = [(i, f"t{i}", [g for g, d in (("a", 2), ("b", 3), ("c", 5)) if i % d == 0]) for i in range(90)]
    plays = [(u, (u * 7 + k * k) % 95) for u in range(40) for k in range(u % 9 + 1)] * 2
    spark.createDataFrame(titles, "content_id long, title string, genres array<string>").write.parquet(f"{tmp_path}/titles.parquet")
    spark.createDataFrame(plays, "user_id long, content_id long").write.parquet(f"{tmp_path}/playback_events.parquet")
    genres = {i: set(g) for i, _, g in titles}
    expected = {}
    for user in range(40):
        watched = {c for u, c in plays if u == user and c in genres}
        scores = {c: sum(len(genres[c] & genres[w]) for w in watched) for c in genres if c not in watched}
        best = sorted((-a, c) for c, a in scores.items() if a)[:10]
        if best:
            expected[user] = [(c, f"t{c}", -a) for a, c in best]
    found = media.recommendations(Tables(spark, str(tmp_path)))
    assert {r.user_id: [tuple(b) for b in r.best] for r in found.collect()} == expected
    maps = media.recommendation_map(spark, str(tmp_path), target=str(tmp_path / "maps")).collect()
    assert {r.user_id: r.scores for r in maps} == {u: {c: float(a) for c, _, a in best} for u, best in expected.items()}
