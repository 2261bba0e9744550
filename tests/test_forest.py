import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import forest as fo
from tidewatch.operators.stats import exact_quantile


def _features(spark, values, times=None, partitions=4):
    times = times if times is not None else [1_790_000_000 + 37 * i for i in range(len(values))]
    rows = [(f"e{i:05d}", float(v), int(t)) for i, (v, t) in enumerate(zip(values, times))]
    return spark.createDataFrame(rows, "event_id string, value double, timestamp_unix long").repartition(partitions)


def test_tree_laws_and_flag_share(spark):
    rng = np.random.RandomState(7)
    values = rng.normal(50, 10, 3000).round(6)
    feats = _features(spark, values)
    forest = fo.fit_forest(feats, fo.ForestSettings(trees=50))
    nodes = forest.nodes.toPandas()
    limit = fo.depth_limit(256)
    assert nodes["depth"].max() <= limit
    assert (nodes.groupby("tree_id")["leaf_size"].sum() == 256).all()
    leaves = nodes[nodes["leaf_size"].notna()]
    assert leaves["feature"].isna().all() and leaves["threshold"].isna().all()
    scored = fo.score(feats, forest).toPandas()
    share = (scored["anomaly_flag"] == -1).mean()
    assert 0.09 <= share <= 0.11
    assert ((scored["anomaly_score"] < 0) == (scored["anomaly_flag"] == -1)).all()
    assert (scored["anomaly_score"] >= -1 - forest.offset).all() and (scored["anomaly_score"] < -forest.offset).all()


def test_planted_outliers_rank_first(spark):
    rng = np.random.RandomState(3)
    values = list(rng.normal(20, 2, 2000).round(4)) + [900.0, 1500.0, -700.0]
    feats = _features(spark, values)
    scored = fo.score(feats, fo.fit_forest(feats)).orderBy("anomaly_score").limit(3).toPandas()
    assert set(scored["value"]) == {900.0, 1500.0, -700.0}


def test_scores_do_not_depend_on_partitioning(spark):
    rng = np.random.RandomState(11)
    values = rng.exponential(30, 1500).round(3)
    a = fo.score(_features(spark, values, partitions=1), fo.fit_forest(_features(spark, values, partitions=1)))
    b = fo.score(_features(spark, values, partitions=7), fo.fit_forest(_features(spark, values, partitions=7)))
    pa = a.toPandas().set_index("event_id").sort_index()
    pb = b.toPandas().set_index("event_id").sort_index()
    assert np.allclose(pa["anomaly_score"], pb["anomaly_score"])


def test_equal_features_equal_scores_and_identical_rows(spark):
    feats = _features(spark, [5.0] * 40, times=[1_790_000_000] * 40)
    scored = fo.score(feats, fo.fit_forest(feats)).toPandas()
    assert scored["anomaly_score"].nunique() == 1
    assert (scored["anomaly_flag"] == 1).all()


def test_empty_input_raises(spark):
    with pytest.raises(ValueError):
        fo.fit_forest(_features(spark, []))


def test_small_tables_wrap_samples(spark):
    feats = _features(spark, [1.0, 2.0, 3.0, 50.0, 4.0])
    forest = fo.fit_forest(feats, fo.ForestSettings(trees=10))
    assert forest.sample_size == 5
    nodes = forest.nodes.toPandas()
    assert (nodes.groupby("tree_id")["leaf_size"].sum() == 5).all()


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.RandomState(5)
    xs = rng.normal(size=50_000)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    for q in (0.1, 0.5, 0.97):
        got = exact_quantile(df, "x", q, max_fetch=1000, buckets=64)
        assert math.isclose(got, float(np.quantile(xs, q)), rel_tol=0, abs_tol=1e-12)


def test_average_path_length():
    c = fo.average_path_length(np.array([1, 2, 256]))
    assert c[0] == 0 and c[1] == 1
    assert math.isclose(c[2], 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_trees_do_not_depend_on_their_block():
    import pandas as pd

    rng = np.random.RandomState(9)
    x = np.column_stack([rng.normal(0, 1, 3 * 64), rng.randint(0, 1000, 3 * 64)]).astype(float)
    tree_of_row = np.repeat(np.arange(3), 64)
    together = fo._grow_trees(x, tree_of_row, [np.random.RandomState(s) for s in (1, 2, 3)], 6)
    for t, seed in enumerate((1, 2, 3)):
        alone = fo._grow_trees(x[tree_of_row == t], np.zeros(64, dtype=np.int64), [np.random.RandomState(seed)], 6)
        a = together[together["tree"] == t].drop(columns="tree").sort_values("node").reset_index(drop=True)
        b = alone.drop(columns="tree").sort_values("node").reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b)


def test_grouped_ranks_match_numpy(spark):
    from tidewatch.operators.stats import grouped_values_at_ranks

    rng = np.random.RandomState(4)
    rows, ranks, want = [], [], {}
    for g in range(4):
        xs = np.round(rng.normal(g, 1, 3000 + 500 * g), 3)
        rows += [(g, float(x)) for x in xs]
        srt = np.sort(xs)
        for r in (0, 299, 300, len(xs) - 1):
            ranks.append((g, r))
            want[(g, r)] = float(srt[r])
    values = spark.createDataFrame(rows, "g int, x double")
    got = grouped_values_at_ranks(values, "g", spark.createDataFrame(ranks, "g int, rank long"), buckets=16, max_window=200)
    assert {(r.g, r.rank): r.x for r in got.collect()} == want


def test_day_offsets_agree_between_methods(spark):
    import datetime as dt

    from tidewatch.plans.anomaly import day_quantiles

    rng = np.random.RandomState(8)
    rows = [(dt.date(2026, 11, 1 + g), float(x)) for g in range(3) for x in rng.normal(-0.5, 0.05, 2000 + 300 * g)]
    raw = spark.createDataFrame(rows, "run_date date, raw double")
    sizes = {r.run_date: r.n for r in raw.groupBy("run_date").agg(F.count("*").alias("n")).collect()}
    exact = {r.run_date: r.offset for r in raw.groupBy("run_date").agg(F.percentile("raw", 0.1).alias("offset")).collect()}
    searched = {day: values[0] for day, values in day_quantiles(raw, "raw", sizes, [0.1]).items()}
    for d in sizes:
        assert math.isclose(exact[d], searched[d], rel_tol=0, abs_tol=1e-12)


def test_quantile_edge_cases(spark):
    from tidewatch.operators.stats import exact_quantile, top_rows, values_at_ranks

    const = spark.createDataFrame([(2.5,)] * 500, "x double")
    assert exact_quantile(const, "x", 0.1) == 2.5
    ties = spark.createDataFrame([(float(i % 3),) for i in range(3001)], "x double")
    xs = np.sort(np.array([float(i % 3) for i in range(3001)]))
    assert values_at_ranks(ties, [0, 1000, 1001, 3000], buckets=2, max_fetch=10) == [xs[0], xs[1000], xs[1001], xs[3000]]
    assert exact_quantile(spark.createDataFrame([(None,)], "x double"), "x", 0.5) is None
    one = spark.createDataFrame([(7.0,)], "x double")
    assert exact_quantile(one, "x", 0.1) == 7.0
    small = spark.createDataFrame([("a", 1), ("b", 2)], "id string, k long")
    assert [r.id for r in top_rows(small, 5, "k", [F.col("id")]).collect()] == ["b", "a"]


def test_quantile_between_two_heavily_tied_values(spark):
    half = spark.range(60_000).selectExpr("CAST(id % 2 AS DOUBLE) AS x")
    assert exact_quantile(half, "x", 0.5) == 0.5
    far = spark.range(50_000).selectExpr("CASE WHEN id % 10 = 0 THEN -1e9D ELSE id % 3 END AS x")
    xs = sorted(-1e9 if i % 10 == 0 else float(i % 3) for i in range(50_000))
    assert exact_quantile(far, "x", 0.1) == pytest.approx(np.quantile(xs, 0.1), rel=1e-12)
