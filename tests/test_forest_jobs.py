"""The forest jobs over whole tables: which events get a row, and the share that is flagged."""

import numpy as np
from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.operators import forest as fo
from tidewatch.operators import scoring
from tidewatch.plans import anomaly, ingest
from tidewatch.sources import inputs, registry
from tidewatch.sources.tables import TableStore
from tidewatch.streaming import ingest as st


def test_stream_scores_the_newest_usable_version(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = anomaly.stream_score_events(spark, path, batch_bytes=20_000).select("event_id", "timestamp", "value", "anomaly_score", "anomaly_flag").collect()
    newest = ev.latest_per_event(st.hourly_replay_dedup(ingest.parsed_messages(spark, path)))
    want = newest.where(F.col("value").isNotNull() & ~F.isnan("value")).select("event_id", "timestamp", "value").collect()
    assert sorted((r.event_id, r.timestamp, r.value) for r in got) == sorted(tuple(r) for r in want)
    assert all((r.anomaly_score < 0) == (r.anomaly_flag == -1) for r in got)
    assert 0.05 < sum(r.anomaly_flag == -1 for r in got) / len(got) < 0.15


def test_approximate_offset_flags_a_tenth(spark, data_root):
    path = f"{data_root}/sf0.001"
    (row,) = anomaly.approx_anomaly_offset(spark, path).collect()
    assert row.rows == anomaly.feature_rows(spark, path).count()
    assert 0.08 < row.flagged_share <= 0.1


def test_recent_window_scores_every_event_of_the_slice(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = anomaly.score_recent_window(spark, path).select("event_id", "anomaly_flag").collect()
    want = ev.event_features(ingest.recent_or_fallback_slice(spark, path)).select("event_id").collect()
    assert sorted(r.event_id for r in got) == sorted(r.event_id for r in want)
    assert {r.anomaly_flag for r in got} == {-1, 1}


def test_gold_scores_equal_a_second_pass(spark, data_root, scratch):
    store = TableStore(scratch)
    features = anomaly.feature_rows(spark, f"{data_root}/sf0.001")
    gold = anomaly.train_and_score_to_gold(spark, features, store)
    again = fo.score(features.select(*anomaly.SCORED_COLUMNS[:5]), registry.load_forest(spark, store, anomaly.MODEL_NAME, 1))
    assert sorted(map(str, gold.select(*anomaly.SCORED_COLUMNS).collect())) == sorted(map(str, again.select(*anomaly.SCORED_COLUMNS).collect()))


def test_each_day_meets_its_own_and_the_previous_forest(spark, data_root, monkeypatch):
    """Also across days without events: the made-up gap leaves out every third day."""
    whole = anomaly.feature_rows
    monkeypatch.setattr(anomaly, "feature_rows", lambda *a: whole(*a).where(F.dayofmonth("timestamp") % 3 != 0))
    path = f"{data_root}/sf0.001"
    daily = anomaly.daily_refit_backfill(spark, path, rows_per_group=7).toPandas()
    features = anomaly.feature_rows(spark, path).toPandas()
    assert sorted(daily.event_id) == sorted(features.event_id)
    assert ((daily.anomaly_score < 0) == (daily.anomaly_flag == -1)).all()

    drift = anomaly.forest_score_drift(spark, path).toPandas().sort_values("run_date").reset_index(drop=True)
    days = sorted(set(daily.run_date))
    assert drift.run_date.tolist() == days and drift.previous_date.tolist() == [None, *days[:-1]]
    assert drift.rows.sum() == len(features)
    for r in drift.itertuples():
        own = daily.anomaly_score[daily.run_date == r.run_date]
        assert np.allclose([r.flag_share, r.score_p05, r.score_p50, r.score_p95], [(own < 0).mean(), *np.quantile(own, [0.05, 0.5, 0.95])])

    # The previous forest applied on its own gives the same figures.
    feats = anomaly.daily_features(spark, path)
    forests = anomaly.fit_daily_forests(feats)
    day, before = drift.run_date[5], drift.previous_date[5]
    m = forests.sample_size(before)
    scorer = fo.ForestScorer(spark, forests.nodes.where(F.col("run_date") == F.lit(before)), m, 100)
    raw = {d: scorer.raw(feats.where(F.col("run_date") == F.lit(d))).toPandas().raw_score for d in (day, before)}
    score = raw[day] - np.quantile(raw[before], 0.1)
    assert np.allclose([drift.previous_flag_share[5], drift.previous_score_p05[5], drift.previous_score_p95[5]], [(score < 0).mean(), *np.quantile(score, [0.05, 0.95])])


def test_tuning_counts(spark, data_root, scratch):
    path, store = f"{data_root}/sf0.001", TableStore(scratch)
    rows = anomaly.tune_isolation_forest(spark, path, store=store).toPandas()
    assert len(rows) == 12 and store.read(spark, "run_tracking").count() == 12
    events = anomaly.feature_rows(spark, path)
    truth = events.join(scoring.resolve_labels(inputs.event_labels(spark, path)), "event_id").select("label").toPandas().label.dropna()
    assert set(rows.events) == {events.count()} and set(rows.labeled) == {len(truth)} and set(rows.confirmed) == {int(truth.sum())}
    assert (rows.flagged <= rows.contamination * rows.events + 1).all() and (rows.flagged >= rows.contamination * rows.events * 0.8 - 1).all()
    for _, own in rows.sort_values("contamination").groupby("max_samples"):
        assert own.flagged.is_monotonic_increasing and (own.confirmed_flagged <= own.labeled_flagged).all()

    # The flags of one pair of settings equal those of a forest fitted for it alone.
    alone = fo.fit_forest(events.select("event_id", "value", "timestamp_unix"), fo.ForestSettings(max_samples=256, contamination=0.05))
    assert alone.training_scores.where(F.col("raw_score") < alone.offset).count() == rows.flagged[(rows.max_samples == 256) & (rows.contamination == 0.05)].item()


def test_stream_scoring_decodes_the_topic_once(spark, data_root, monkeypatch):
    passes, decode = [], anomaly.ev.parse_events
    monkeypatch.setattr(anomaly.ev, "parse_events", lambda *a, **k: passes.append(1) or decode(*a, **k))
    assert anomaly.stream_score_events(spark, f"{data_root}/sf0.001").count() > 0
    assert len(passes) == 1
