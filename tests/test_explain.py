"""Explanation runs against a day-by-day replay in plain Python, with stops."""

import datetime as dt

from brute import _value_key
from pyspark.sql import functions as F

from tidewatch.plans import explain, ingest
from tidewatch.sources.journal import RunJournal
from tidewatch.sources.tables import TableStore

FIRST = dt.datetime(2026, 11, 10)
FAILING = "01234"  # last characters of the ids whose first request fails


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


def replay(rows, days):
    key = lambda r: (r.timestamp, _value_key(r.value), r.event_type)
    silver, prompts = {}, {}
    for day in range(days):
        end = FIRST + dt.timedelta(days=day + 1)
        for r in rows:
            if end - dt.timedelta(days=1) <= r.kafka_ts < end and (r.event_id not in silver or key(r) > key(silver[r.event_id])):
                silver[r.event_id] = r
        for i, r in silver.items():
            if r.value is None or not r.value > 60:
                continue
            p = prompts.setdefault((i, r.timestamp, r.value, r.event_type), [end, 0, None])
            if p[2] is None:
                p[1] += 1
                p[2] = None if p[1] == 1 and i[-1:] in FAILING else end
    return sorted(str((i, p[0], kind, time, value, p[1], p[2])) for (i, time, value, kind), p in prompts.items())


def test_prompts_are_answered_once_and_failed_ones_sent_again(spark, data_root, scratch):
    days = 3
    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    utc = FIRST.replace(tzinfo=dt.timezone.utc)
    messages.where((F.col("kafka_ts") >= F.lit(utc)) & (F.col("kafka_ts") < F.lit(utc + dt.timedelta(days=days)))).write.parquet(f"{scratch}/event_messages.parquet")
    asked = []

    def score(features):
        score = (60 - F.col("value")) / 1000
        return features.withColumn("anomaly_score", score).withColumn("anomaly_flag", F.when(score < 0, -1).otherwise(1))

    def complete(prompts):
        """A made-up model that fails at the first request for ids with certain endings."""
        asked.append(prompts.count())
        fails = F.right("event_id", F.lit(1)).isin(*FAILING) & (F.col("requests") == 0)
        reply = F.lit('{"event_summary": "s", "user_intent": "u", "risk_level": "low", "risk_explanation": "r", "confidence": 0.5}')
        return prompts.withColumns({
            "raw_response": F.when(~fails, reply), "attempts": F.lit(1), "request_error": F.when(fails, "request_failed: TimeoutError"),
            "responded_at": F.current_timestamp(),
        })

    parsed = ingest.ev.parse_events(spark.read.parquet(f"{scratch}/event_messages.parquet"), keep=("kafka_ts",))
    want = replay(ingest.ev.cleanse_events(parsed, keep=("kafka_ts",)).collect(), days)
    store, stops = TableStore(f"{scratch}/store"), 0
    journal = StoppingJournal(spark, store.path("_explanations"))
    while True:
        try:
            got = explain.explain_new_anomalies(spark, scratch, store, score, complete, "made-up", journal).collect()
            break
        except Stop:
            stops += 1
    assert stops == days * 3
    assert sorted(str(tuple(r)) for r in got) == want
    assert {r.requests for r in got} == {1, 2}
    assert sum(asked) == sum(r.requests for r in got)  # no stop made it ask again
    enriched = store.read(spark, "gold_events_enriched")
    assert enriched.count() == sum(r.answered_ts is not None for r in got)
    assert enriched.where("structured_output_valid").count() == enriched.count()
    explain.explain_new_anomalies(spark, scratch, store, score, complete, "made-up")
    assert len(asked) == days
