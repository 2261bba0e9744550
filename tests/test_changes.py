"""Published changes of Silver against an hour-by-hour replay in plain Python."""

import datetime as dt

from brute import _value_key
from pyspark.sql import functions as F

from tidewatch.plans import changes, ingest
from tidewatch.sources.journal import RunJournal
from tidewatch.sources.tables import TableStore


class Stop(Exception):
    pass


class StoppingJournal(RunJournal):
    """Stops once before every mark, when the step has done its work."""

    def __init__(self, *args):
        super().__init__(*args)
        self.stopped = set()

    def mark(self, run, step):
        if (run, step) not in self.stopped:
            self.stopped.add((run, step))
            raise Stop
        super().mark(run, step)


def replay(rows):
    silver, out = {}, []
    key = lambda r: (r.timestamp, _value_key(r.value), r.event_type)
    for hour in sorted({r.run_hour for r in rows}):
        before = dict(silver)
        for r in rows:
            if r.run_hour == hour and (r.event_id not in silver or key(r) > key(silver[r.event_id])):
                silver[r.event_id] = r
        for i, r in silver.items():
            old = before.get(i)
            if old is not r:
                previous = (old.event_type, old.timestamp, old.value) if old else (None,) * 3
                out.append((hour, i, "update" if old else "insert", r.event_type, r.timestamp, r.value, *previous))
    return sorted(map(str, out))


def test_changes_equal_an_hourly_replay_and_survive_stops(spark, data_root, scratch):
    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    first = dt.datetime(2026, 11, 10, tzinfo=dt.timezone.utc)
    few = messages.where((F.col("kafka_ts") >= F.lit(first)) & (F.col("kafka_ts") < F.lit(first + dt.timedelta(days=6))))
    # Made up for the test: an event whose type changes, so that it leaves its partition empty.
    moved = lambda hours, kind: few.limit(1).withColumns({
        "kafka_ts": F.lit(first + dt.timedelta(hours=hours)),
        "message_value": F.encode(F.lit(f'{{"event_id": "moved", "event_type": "{kind}", "timestamp": "2026-11-1{hours // 24}T00:00:00Z", "value": 1}}'), "UTF-8"),
    })
    few.union(moved(1, "view")).union(moved(80, "click")).write.parquet(f"{scratch}/event_messages.parquet")
    parsed = ingest.ev.parse_events(spark.read.parquet(f"{scratch}/event_messages.parquet"), keep=("kafka_ts",))
    rows = ingest.ev.cleanse_events(parsed, keep=("kafka_ts",)).withColumn("run_hour", F.date_trunc("hour", "kafka_ts")).collect()
    want = replay(rows)
    assert any("'update'" in r for r in want)

    store, stops = TableStore(f"{scratch}/store"), 0
    journal = StoppingJournal(spark, store.path("_merges"))
    while True:
        try:
            got = changes.publish_silver_changes(spark, scratch, store, hours=50, journal=journal)
            break
        except Stop:
            stops += 1
    assert stops == 3 * 4
    assert sorted(str(tuple(r)) for r in got.collect()) == want
    silver = sorted(map(str, changes.silver_of(spark, store).collect()))
    assert silver == sorted(map(str, ingest.latest_per_event(spark, scratch).collect()))
    again = changes.publish_silver_changes(spark, scratch, store, hours=50)
    assert again.count() == len(want)


def test_no_messages(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet").limit(0).write.parquet(f"{scratch}/event_messages.parquet")
    assert changes.publish_silver_changes(spark, scratch).columns == changes.CHANGE_COLUMNS


def test_waiting_merges_share_one_decoding(spark, data_root, scratch, monkeypatch):
    passes, decode = [], changes.ev.parse_events
    monkeypatch.setattr(changes.ev, "parse_events", lambda *a, **k: passes.append(1) or decode(*a, **k))
    edges = [None, *[dt.datetime(2026, 11, 10, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h) for h in (5, 31, 80)]]
    backlog = changes.Backlog(spark, f"{data_root}/sf0.001", TableStore(scratch), edges[-1])
    counts = [backlog.events(since, until).count() for since, until in zip(edges, edges[1:])]
    assert len(passes) == 1
    parsed = decode(spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet"), keep=("kafka_ts",))
    whole = changes.ev.cleanse_events(parsed, keep=("kafka_ts",))
    assert counts == [changes.between(whole, since, until).count() for since, until in zip(edges, edges[1:])]
