import datetime as dt
import math
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq

from tidewatch.plans import ingest

UTC = dt.timezone.utc


def _records(path):
    rows = pq.read_table(f"{path}/event_messages.parquet").to_pylist()
    copies = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows)
    first = {}
    for r in rows:
        first.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return rows, copies, first


def test_duplicate_report_by_hand(spark, data_root):
    path = f"{data_root}/odd"
    rows, copies, first = _records(path)
    want = {}
    for topic in {k[0] for k in first}:
        recs = [r for k, r in first.items() if k[0] == topic]
        payloads = {r["message_value"] for r in recs if r["message_value"] is not None}
        ids = Counter(brute.decode(r["message_value"])[0] for r in recs)
        ids.pop(None, None)
        top = min(ids.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be"))) if ids else (None, None)
        total = sum(c for k, c in copies.items() if k[0] == topic)
        with_value = sum(1 for r in recs if r["message_value"] is not None)
        want[topic] = (total, len(recs), total - len(recs), len(payloads), with_value - len(payloads), len(ids), top[0], top[1])
    got = {r.topic: tuple(r)[1:] for r in ingest.duplicate_message_report(spark, path).collect()}
    assert got == want


def test_late_arrival_by_hand(spark, data_root):
    path = f"{data_root}/odd"
    _, _, first = _records(path)
    acc = defaultdict(lambda: [0, 0, 0, 0, -math.inf])
    for r in first.values():
        ts = brute.decode(r["message_value"])[2]
        if ts is None:
            continue
        kts = r["kafka_ts"].astimezone(UTC)
        lag = (kts - ts.astimezone(UTC)) / dt.timedelta(microseconds=1) / 1e6
        a = acc[kts.date()]
        a[0] += 1
        a[1] += lag > 300
        a[2] += lag > 3600
        a[3] += lag < 0
        a[4] = max(a[4], lag)
    got = {r.broker_date: (r.records, r.late_5m, r.late_1h, r.ahead, r.max_lag_seconds) for r in ingest.late_arrival_profile(spark, path).collect()}
    assert set(got) == set(acc)
    for d, a in acc.items():
        assert got[d][:4] == tuple(a[:4]) and math.isclose(got[d][4], a[4], rel_tol=1e-12)


def test_drop_counts_by_hand(spark, data_root):
    path = f"{data_root}/odd"
    rows, _, _ = _records(path)
    decoded = [brute.decode(r["message_value"]) for r in rows]
    undecodable = sum(1 for d in decoded if d == (None, None, None, None))
    missing = sum(1 for d in decoded if d != (None, None, None, None) and (d[0] is None or d[2] is None or d[3] is None))
    cleansed = brute.cleanse(decoded)
    other = len(rows) - undecodable - missing - len(cleansed)
    silver = brute.latest(cleansed)
    r = ingest.silver_drop_counts(spark, path).first()
    assert (r.total_messages, r.undecodable, r.missing_field, r.other_type) == (len(rows), undecodable, missing, other)
    assert (r.older_version, r.silver_rows) == (len(cleansed) - len(silver), len(silver))
    assert r.null_value_rows == sum(1 for v in silver.values() if v[3] is None)


def test_event_type_variants_by_hand(spark, data_root):
    path = f"{data_root}/odd"
    rows, _, _ = _records(path)
    counts = Counter(brute.decode(r["message_value"])[1] for r in rows)
    got = {r.event_type: r for r in ingest.event_type_variants(spark, path).collect()}
    assert {k: v.messages for k, v in got.items()} == dict(counts)
    for k, v in got.items():
        tracked = k in ("click", "purchase", "view")
        assert v.tracked == tracked
        if k is not None:
            assert v.rescuable == (not tracked and k.strip(brute.WS).lower() in ("click", "purchase", "view"))
