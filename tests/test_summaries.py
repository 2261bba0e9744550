"""Quantiles from stored summaries against exact ranks."""

import datetime as dt
import math

from tidewatch.plans import ingest, summaries
from tidewatch.sources.tables import TableStore


def check(features, got, days=7):
    assert {(r.day, r.event_type) for r in got} == {(f.timestamp.date(), f.event_type) for f in features}
    for r in got:
        values = [f.value for f in features if f.event_type == r.event_type and 0 <= (r.day - f.timestamp.date()).days < days]
        assert r.rows == len(values) and r.p50 <= r.p90 <= r.p99
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(v < p for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= p for v in values) >= (q - 0.01) * len(values)


def test_weekly_quantiles_are_within_the_rank_error(spark, data_root):
    path = f"{data_root}/sf0.01"
    check(ingest.feature_rows(spark, path).collect(), summaries.rolling_value_quantiles(spark, path).collect())


def test_infinite_values_and_replaced_days(spark, scratch):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    rows = [(at(1), "view", v) for v in (-math.inf, 1.0, math.inf)] + [(at(3), "view", 2.0)] * 3 + [(at(20), "view", 5.0)]
    frame = lambda part: spark.createDataFrame(part, "timestamp timestamp, event_type string, value double")
    store = TableStore(scratch)
    summaries.store_summaries(frame(rows), store)
    read = lambda: summaries.rolling_quantiles(store.read(spark, summaries.TABLE)).collect()
    check(frame(rows).collect(), read())
    changed = rows[:3] + [(at(3), "view", 9.0)] + rows[-1:]
    summaries.store_summaries(frame(changed[3:4]), store)
    check(frame(changed).collect(), read())
