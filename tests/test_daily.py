"""Daily runs against a day-by-day replay in plain Python, and with stops at every step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import daily, ingest, replies
from tidewatch.sources.journal import RunJournal
from tidewatch.sources.tables import TableStore

UTC = dt.timezone.utc
TABLES = ("silver_events", "monitor_logs", "human_review_queue", "business_impact_metrics")


@pytest.fixture(scope="module")
def three_days(spark, data_root, tmp_path_factory):
    """Messages and replies of three days. For the test every reply of the month also comes on
    the first day, when its event may still be unknown."""
    folder, first = str(tmp_path_factory.mktemp("days")), dt.datetime(2026, 11, 14, tzinfo=UTC)
    source = f"{data_root}/sf0.01"
    inside = lambda c: (F.col(c) >= F.lit(first)) & (F.col(c) < F.lit(first + dt.timedelta(days=3)))
    spark.read.parquet(f"{source}/event_messages.parquet").where(inside("kafka_ts")).write.parquet(f"{folder}/event_messages.parquet")
    log = spark.read.parquet(f"{source}/model_replies.parquet")
    early = log.withColumns({"request_id": -F.col("request_id") - 1, "responded_at": F.lit(first)})
    log.where(inside("responded_at")).union(early.select(*log.columns)).write.parquet(f"{folder}/model_replies.parquet")
    return folder


def expected_queue(spark, folder):
    better = lambda r: (r.timestamp, r.value is not None, r.value or 0.0, r.event_type)
    silver, queue = {}, {}
    parsed = ingest.parsed_messages(spark, folder)
    rows = ingest.ev.cleanse_events(parsed, keep=("kafka_ts",)).collect()
    log = [r for r in replies.rag_rows(spark, folder).collect() if r.structured_output_valid and r.risk_level in ("medium", "high")]
    for day in range(14, 17):
        as_of = dt.datetime(2026, 11, day) + dt.timedelta(days=1)
        for r in rows:
            if as_of - dt.timedelta(days=1) <= r.kafka_ts < as_of and (r.event_id not in silver or better(r) > better(silver[r.event_id])):
                silver[r.event_id] = r
        for r in log:
            if r.responded_at < as_of and r.request_id not in queue and r.event_id in silver:
                event, high = silver[r.event_id], r.risk_level == "high"
                queue[r.request_id] = (r.request_id, r.event_id, event.event_type, event.timestamp, event.value, r.risk_level, r.confidence,
                                       "escalated" if high else "approved", "urgent" if high else "normal", as_of, as_of)
    return sorted(queue.values())


class Stop(Exception):
    pass


class StoppingJournal(RunJournal):
    """Stops once before and once after every mark."""

    def __init__(self, *args):
        super().__init__(*args)
        self.stopped = set()

    def _stop_once(self, *place):
        if place not in self.stopped:
            self.stopped.add(place)
            raise Stop

    def mark(self, run, step):
        self._stop_once(run, step, "before")
        super().mark(run, step)
        self._stop_once(run, step, "after")


def rows_of(spark, store, name):
    return sorted(map(str, store.read(spark, name).collect()))


def test_runs_build_on_each_other_and_survive_stops(spark, three_days, scratch):
    whole = TableStore(f"{scratch}/whole")
    queue = daily.run_daily_operations(spark, three_days, whole)
    want = expected_queue(spark, three_days)
    assert sorted(map(tuple, queue.collect())) == want
    assert any(r[0] < 0 and r[-1] > dt.datetime(2026, 11, 15) for r in want)  # replies that waited for their event
    silver = whole.read(spark, "silver_events").select("event_id", "event_type", "timestamp", "value")
    assert sorted(map(str, silver.collect())) == sorted(map(str, ingest.latest_per_event(spark, three_days).collect()))
    assert whole.read(spark, "monitor_logs").count() == 3

    broken = TableStore(f"{scratch}/broken")
    journal, stops = StoppingJournal(spark, broken.path("_runs")), 0
    while True:
        try:
            daily.run_daily_operations(spark, three_days, broken, journal)
            break
        except Stop:
            stops += 1
    assert stops == 3 * 2 * (len(daily.DailyRun.STEPS) + 1)
    before = {name: rows_of(spark, whole, name) for name in TABLES}
    assert {name: rows_of(spark, broken, name) for name in TABLES} == before
    daily.run_daily_operations(spark, three_days, whole)
    assert {name: rows_of(spark, whole, name) for name in TABLES} == before


def test_no_arrivals(spark, three_days, scratch):
    for name in ("event_messages", "model_replies"):
        spark.read.parquet(f"{three_days}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert daily.run_daily_operations(spark, scratch).count() == 0


def test_waiting_days_are_landed_in_one_pass(spark, three_days, scratch, monkeypatch):
    store, passes, decode = TableStore(scratch), [], daily.ev.parse_events
    monkeypatch.setattr(daily.ev, "parse_events", lambda *a, **k: passes.append(1) or decode(*a, **k))
    midnights = [dt.datetime(2026, 11, day, tzinfo=UTC) for day in (15, 16, 17)]
    backlog = daily.Backlog(midnights[-1])
    for since, as_of in zip([None, *midnights], midnights):
        daily.DailyRun(spark, three_days, store, since, as_of, backlog=backlog).land()
    assert len(passes) == 1
    landed = {r["run"]: r["count"] for r in store.read(spark, "bronze_events").groupBy(F.col("run").cast("string").alias("run")).count().collect()}
    arrived = spark.read.parquet(f"{three_days}/event_messages.parquet").groupBy(F.date_add(F.to_date("kafka_ts"), 1).cast("string").alias("run")).count()
    assert landed == {r["run"]: r["count"] for r in arrived.collect()} and len(landed) == 3
