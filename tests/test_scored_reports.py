"""Selections, labels and reports over scored events, against values worked out by hand."""

import datetime as dt

import pytest

from tidewatch.operators import events as ev
from tidewatch.operators import replies as rp
from tidewatch.operators import reports, review, scoring

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 11, 3, 12, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        ("a", "view", DAY, 70.0, 10, -0.3, -1),
        ("b", "click", DAY + HOUR, 60.0, 20, -0.3, -1),
        ("c", "view", DAY + 13 * HOUR, 59.9, 30, -0.6, -1),
        ("d", "view", DAY + 13 * HOUR, 5.0, 40, 0.1, 1),
        ("e", "click", DAY + 2 * HOUR, 6.0, 50, 0.2, 1),
    ]
    schema = "event_id string, event_type string, timestamp timestamp, value double, timestamp_unix long, anomaly_score double, anomaly_flag int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        ("a", 0, DAY), ("a", 1, DAY + HOUR),  # recorded again later
        ("b", 0, DAY), ("b", 1, DAY),  # two outcomes at one time: 1 wins
        ("d", 1, DAY), ("d", None, DAY + HOUR),  # a later empty outcome changes nothing
        ("zz", 1, DAY),
    ]
    return spark.createDataFrame(rows, "event_id string, label int, labeled_at timestamp")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_selections(scored):
    assert rows_of(scoring.select_anomalies(scored).select("event_id")) == [("a",), ("b",)]
    assert rows_of(scoring.select_anomalies(scored, None).select("event_id")) == [("a",), ("b",), ("c",)]
    assert rows_of(scoring.top_anomalies(scored, 2).select("rank", "event_id")) == [(1, "c"), (2, "a")]
    assert rows_of(scoring.recent_anomalies(scored, 2).select("rank", "event_id")) == [(1, "c"), (2, "b")]


def test_labels_and_stamps(scored, labels):
    assert rows_of(scoring.threshold_label(scored, threshold=-0.3).select("event_id", "predicted_label")) == [("a", 0), ("b", 0), ("c", 1), ("d", 0), ("e", 0)]
    assert rows_of(scoring.with_true_label(scored, labels).select("event_id", "true_label")) == [("a", 1), ("b", 1), ("c", 0), ("d", 1), ("e", 0)]
    stamped = scoring.stamp_inference(scored, "run-7", DAY)
    assert stamped.columns == [*scored.columns, "inference_ts", "run_id"]
    assert {(r.inference_ts.astimezone(UTC), r.run_id) for r in stamped.collect()} == {(DAY, "run-7")}


def test_scores_join_once_per_event(spark, scored):
    scores = spark.createDataFrame([(70.0, 10, -0.5), (70.0, 10, -0.5), (5.0, 40, 0.4), (5.0, 41, 0.9)], "value double, timestamp_unix long, anomaly_score double")
    got = scoring.attach_scores(scored.drop("anomaly_score"), scores).select("event_id", "anomaly_score")
    assert rows_of(got) == [("a", -0.5), ("d", 0.4)]


def test_counts(spark, scored, labels):
    assert rows_of(reports.flag_distribution(scored)) == [(-1, 3), (1, 2)]
    second = dt.date(2026, 11, 4)
    assert [tuple(r) for r in reports.daily_anomaly_trend(scored).collect()] == [(second, 2, 1), (DAY.date(), 3, 2)]
    assert rows_of(reports.anomaly_rate_by_type_day(scored)) == [(DAY.date(), "click", 2, 1, 0.5), (DAY.date(), "view", 1, 1, 1.0), (second, "view", 2, 1, 0.5)]
    assert rows_of(reports.confusion_counts(scored, labels)) == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 2)]
    assert rows_of(reports.inference_summary(scored)) == [(5, 0.6)]
    assert rows_of(reports.inference_summary(scored.limit(0))) == [(0, None)]
    assert rows_of(reports.label_coverage(scored, labels)) == [(-1, 3, 2, 2, 1.0), (1, 2, 1, 1, 1.0)]
    assert rows_of(reports.layer_counts(spark, bronze=spark.range(7), silver=scored)) == [("bronze", 7), ("silver", 5)]


def test_newest_rows_and_nulls(spark):
    rows = [("b", "view", DAY, 1.0), ("a", "view", DAY, None), ("c", "click", DAY + HOUR, float("nan")), ("d", "view", None, 2.0), ("e", "view", DAY - HOUR, 3.0)]
    silver = spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value double")
    assert rows_of(ev.latest_rows(silver, 4).select("rank", "event_id")) == [(1, "c"), (2, "a"), (3, "b"), (4, "e")]
    assert rows_of(ev.events_since(silver, "view", DAY, 5).select("rank", "event_id")) == [(1, "a"), (2, "b")]
    assert rows_of(ev.null_profile(silver)) == [(5, 1, 1)]


def test_reply_reports(spark):
    texts = "event_summary string, user_intent string, risk_explanation string"
    rows = [("s", "i", "r", "low", 0.5, "v1"), ("s", "i", "r", "high", 1.0, "v1"), ("s", "i", "r", "odd", 0.2, "v2"), ("s", None, "r", "low", None, "v2")]
    replies = spark.createDataFrame(rows, f"{texts}, risk_level string, confidence double, version string")
    (whole,) = rp.enrichment_metrics(replies).collect()
    assert tuple(whole) == (4, 2, 2, 50.0, pytest.approx(1.7 / 3), 0.2, 1.0)
    assert rows_of(rp.enrichment_metrics(replies, ["version"]).select("version", "valid_outputs", "invalid_outputs")) == [("v1", 2, 0), ("v2", 0, 2)]
    ratings = "relevance_score int, groundedness_score int, completeness_score int, overall_quality_score double, hallucination_detected boolean"
    judged = spark.createDataFrame([(5, 4, 4, 4.33, False), (2, 1, 1, 1.33, True), (3, 3, 3, 3.0, None)], ratings)
    assert rows_of(rp.judge_summary(judged)) == [(3, 3.33, 2.67, 2.67, 2.89, 1)]
    assert [r[0] for r in judged.select(rp.overall_quality(judged)).collect()] == [4.33, 1.33, 3.0]


def test_pending_reviews(spark):
    queue = spark.createDataFrame([(1, "pending"), (2, "approved"), (3, None)], "id int, review_status string")
    assert rows_of(review.pending_reviews(queue)) == [(1, "pending")]
