import datetime as dt
import math

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.plans import ingest
from tidewatch.schemas import EVENT_MESSAGES

UTC = dt.timezone.utc


def _messages(spark, payloads):
    rows = [("web-events", 0, i, dt.datetime(2026, 11, 3, tzinfo=UTC), None, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, EVENT_MESSAGES)


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_decode_matches_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): (r.event_id, r.event_type, _utc(r.timestamp), r.value)
        for r in ingest.parse_event_messages(spark, path).collect()
    }
    for r in pq.read_table(f"{path}/event_messages.parquet").to_pylist():
        eid, etype, ts, val = brute.decode(r["message_value"])
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        assert got[key] == (eid, etype, ts.astimezone(UTC) if ts else None, val), key


def test_decode_edge_cases(spark):
    # Made-up payloads covering the decoding rules.
    payloads = [
        b'{"event_id": "a", "event_type": "click", "timestamp": "2026-11-03T14:22:05.123Z", "value": 73.10}',
        b'{"event_id": "b", "event_type": " click", "timestamp": "2026-11-03 14:22:05", "value": 1e3}',
        b'{"event_id": "c", "timestamp": "2026-11-03T14:22:05.123456+05:30", "value": true, "props": {"value": 9}}',
        b'{"event_id": "d", "timestamp": 1762179725000, "value": "12,50"}',
        b'{"event_id": "e", "timestamp": "2026-02-30T00:00:00Z"}',
        b'{"event_id": "f"} trailing text',
        b'[{"event_id": "g"}]',
        b'{"event_id": "h"',
        b'\xff\xfe{"event_id": "i"}',
        b"",
        None,
        b"{'event_id': 'j'}",
    ]
    rows = ev.parse_events(_messages(spark, payloads)).orderBy("kafka_offset").collect()
    fields = [(r.event_id, r.event_type, _utc(r.timestamp), r.value) for r in rows]
    assert fields[0] == ("a", "click", dt.datetime(2026, 11, 3, 14, 22, 5, 123000, tzinfo=UTC), "73.10")
    assert fields[1] == ("b", " click", dt.datetime(2026, 11, 3, 14, 22, 5, tzinfo=UTC), "1e3")
    assert fields[2] == ("c", None, dt.datetime(2026, 11, 3, 8, 52, 5, 123456, tzinfo=UTC), "true")
    assert fields[3] == ("d", None, None, "12,50")
    assert fields[4] == ("e", None, None, None)
    for f in fields[5:]:
        assert f == (None, None, None, None)


def test_numeric_text_rules(spark):
    from tidewatch.functions.parsing import parse_numeric_text

    cases = {" 12.50 ": 12.5, "1.250e+01": 12.5, "-3": -3.0, ".5": 0.5, "NaN": "nan", "-infinity": -math.inf,
             "n/a": None, "": None, "12,50": None, "true": None, "1.5d": None, " 12 ": 12.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_numeric_text(F.col("t")).alias("v"))
    for r in df.collect():
        want = cases[r.t]
        if want == "nan":
            assert math.isnan(r.v)
        else:
            assert r.v == want, r.t


def _silver_input(spark, rows):
    return spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value string")


def test_newest_valid_version_wins(spark):
    t10 = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
    t05 = dt.datetime(2026, 11, 3, 10, 5, tzinfo=UTC)
    rows = [
        ("x", "click", t10, "5"),
        ("x", "signup", t05, "7"),  # newer but filtered out first
        ("y", "view", t10, "1"),
        ("y", "view", t10, "2"),  # same time: larger value wins
        ("z", "view", t10, None),
        ("z", "view", t10, "n/a"),  # null raw value is dropped, unreadable text stays as null
    ]
    out = {r.event_id: r for r in ev.silver_from_bronze(_silver_input(spark, rows)).collect()}
    assert out["x"].timestamp.replace(tzinfo=UTC) == t10 and out["x"].value == 5.0
    assert out["y"].value == 2.0
    assert out["z"].value is None


def test_dedup_prefers_nan_then_numbers_then_null(spark):
    t = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
    rows = [("a", "view", t, "3"), ("a", "view", t, "NaN"), ("a", "click", t, "n/a"), ("b", "view", t, "n/a"), ("b", "click", t, "2")]
    out = {r.event_id: r for r in ev.dedup_exact(ev.cleanse_events(_silver_input(spark, rows))).collect()}
    assert math.isnan(out["a"].value)
    assert out["b"].value == 2.0


@pytest.mark.parametrize("sf", ["odd"])
def test_silver_matches_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    decoded = [brute.decode(r["message_value"]) for r in pq.read_table(f"{path}/event_messages.parquet").to_pylist()]
    want = brute.latest(brute.cleanse(decoded))
    got = {r.event_id: r for r in ingest.latest_per_event(spark, path).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.event_type, _utc(g.timestamp)) == (w[1], w[2].astimezone(UTC))
        assert (g.value is None and w[3] is None) or (math.isnan(g.value) and math.isnan(w[3])) or g.value == w[3]


def test_drop_counts_add_up(spark, data_root):
    path = f"{data_root}/odd"
    r = ingest.silver_drop_counts(spark, path).first()
    assert r.total_messages == r.undecodable + r.missing_field + r.other_type + r.older_version + r.silver_rows
    assert r.silver_rows == ingest.latest_per_event(spark, path).count()


def test_stale_count_boundary(spark):
    as_of = dt.datetime(2026, 12, 1, tzinfo=UTC)
    five = dt.timedelta(minutes=5)
    rows = [("a", "view", as_of - five, 1.0), ("b", "view", as_of - five - dt.timedelta(microseconds=1), 1.0)]
    silver = spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value double")
    r = ev.stale_event_count(silver, as_of).first()
    assert r.late_events == 1 and r.healthy is False


def test_recent_or_fallback(spark):
    as_of = dt.datetime(2026, 12, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    rows = [("a", "view", as_of - day, 1.0), ("b", "view", as_of - day - dt.timedelta(seconds=1), 1.0)]
    silver = spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value double")
    assert [r.event_id for r in ev.recent_or_fallback(silver, as_of).collect()] == ["a"]
    later = as_of + dt.timedelta(days=30)
    assert sorted(r.event_id for r in ev.recent_or_fallback(silver, later, limit=1).collect()) == ["a"]


def test_features_floor_seconds_and_drop_nan(spark):
    t = dt.datetime(2026, 11, 3, 10, 0, 0, 999000, tzinfo=UTC)
    rows = [("a", "view", t, 1.5), ("b", "view", t, float("nan")), ("c", "view", t, None), ("d", "view", t, float("inf"))]
    silver = spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp, value double")
    out = {r.event_id: r for r in ev.event_features(silver).collect()}
    assert set(out) == {"a", "d"}
    assert out["a"].timestamp_unix == int(dt.datetime(2026, 11, 3, 10, tzinfo=UTC).timestamp())
    assert out["a"].features == [1.5, float(out["a"].timestamp_unix)]


def test_large_fallback_uses_cutoff(spark):
    from tidewatch.operators.stats import top_rows

    df = spark.range(5000).select(F.col("id").cast("string").alias("event_id"), (F.col("id") % 1700).alias("k"))
    got = [(r.k, r.event_id) for r in top_rows(df, 1200, "k", [F.col("event_id")]).collect()]
    want = sorted(((r.k, r.event_id) for r in df.collect()), key=lambda t: (-t[0], t[1]))[:1200]
    assert sorted(got) == sorted(want)
