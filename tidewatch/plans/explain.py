"""Explanations of anomalies on lasting tables: each event version is asked about once.

A run reads what the merges since the last run changed in Silver, scores it, and asks the
model about the flagged versions. Every request is stored with its reply. One that failed is
sent again by the next run, unless a newer version of its event has arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import utc_date
from tidewatch.operators import enrichment as en
from tidewatch.operators import events as ev
from tidewatch.operators import replies as rp
from tidewatch.operators import scoring
from tidewatch.plans.changes import NAME, Backlog, merge_until
from tidewatch.plans.daily import stored
from tidewatch.plans.enrich import ENRICHED_COLUMNS
from tidewatch.session import materialize
from tidewatch.sources import inputs
from tidewatch.sources.journal import FINISHED, RunJournal
from tidewatch.sources.tables import TableStore

UTC = dt.timezone.utc
REQUESTS = "prompt_requests"
VERSION = ["event_id", "event_type", "timestamp", "value", "anomaly_score", "anomaly_flag"]


class ExplanationRun:
    """The run at ``as_of`` after the one named ``previous`` (None for the first).

    ``score`` adds ``anomaly_score`` and ``anomaly_flag`` to event features. ``complete`` adds the
    reply columns of :func:`tidewatch.operators.enrichment.complete_prompts` to rendered prompts;
    their column ``requests`` says how often each was sent before."""

    def __init__(
        self, spark: SparkSession, store: TableStore, previous: str | None, as_of: dt.datetime,
        score: Callable[[DataFrame], DataFrame], complete: Callable[[DataFrame], DataFrame], model: str,
    ):
        self.spark, self.store, self.previous, self.as_of = spark, store, previous, as_of
        self.score, self.complete, self.model = score, complete, model
        self.name = as_of.strftime(NAME)

    def _requests(self, run: str | None) -> DataFrame | None:
        rows = stored(self.spark, self.store, REQUESTS)
        return None if rows is None else rows.where(F.col("run").cast("string") == F.lit(run))

    def ask(self) -> None:
        """Send the prompts of new flagged versions and those that failed last time. Replies that
        an earlier attempt of this run has stored are not asked for again."""
        sent = self._requests(self.name)
        if sent is not None and not sent.isEmpty():
            return
        run = F.col("run").cast("string")
        changes = self.store.read(self.spark, "silver_changes", evolving=False).where(run <= self.name)
        if self.previous is not None:
            changes = changes.where(run > self.previous)
        newest = changes.groupBy("event_id").agg(F.max(F.struct("run_hour", "event_type", "timestamp", "value")).alias("r"))
        newest = newest.select("event_id", "r.event_type", "r.timestamp", "r.value")
        prompts = scoring.flagged(self.score(ev.event_features(newest))).select(*VERSION)
        prompts = prompts.withColumns({"requests": F.lit(0), "first_sent_ts": F.lit(self.as_of)})
        failed = self._requests(self.previous)
        if failed is not None:
            again = failed.where("raw_response IS NULL").join(newest, "event_id", "left_anti")
            prompts = prompts.unionByName(again.select(*prompts.columns))
        asked = self.complete(materialize(en.render_prompts(prompts, en.INSIGHT_PROMPT), "prompts"))
        asked = asked.withColumns({"requests": F.col("requests") + 1, "sent_ts": F.lit(self.as_of), "run": F.lit(self.name)})
        self.store.overwrite_partitions(asked.drop("system_prompt", "user_prompt"), REQUESTS, ["run"])

    def enrich(self) -> None:
        """Add this run's replies, valid or not, to the enriched events."""
        asked = self._requests(self.name)
        if asked is None:
            return
        answered = asked.where("raw_response IS NOT NULL")
        valid = en.merge_request_error(rp.validate_replies(answered, rp.INSIGHT, keep=answered.columns))
        rows = en.stamp_model(valid, self.model, self.as_of).select(*ENRICHED_COLUMNS, F.lit(self.name).alias("run"))
        self.store.overwrite_partitions(rows, "gold_events_enriched", ["run"])

    STEPS = ("ask", "enrich")


def explain_until(
    spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.datetime,
    score: Callable[[DataFrame], DataFrame], complete: Callable[[DataFrame], DataFrame], model: str, journal: RunJournal | None = None,
    backlog: Backlog | None = None,
) -> None:
    """Merge the messages before the full hour ``as_of`` into Silver and explain what is new. A
    finished run is not repeated; a failed one continues at the step it had reached."""
    merge_until(spark, data_dir, store, as_of, backlog=backlog)
    journal = journal or RunJournal(spark, store.path("_explanations"))
    done = journal.finished_runs()
    if done and done[-1] >= as_of.strftime(NAME):
        return
    run = ExplanationRun(spark, store, done[-1] if done else None, as_of, score, complete, model)
    for step in run.STEPS:
        journal.step(run.name, step, getattr(run, step))
    journal.mark(run.name, FINISHED)


def prompt_history(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per prompt: when it was first sent, how often, and when it was answered."""
    rows = stored(spark, store, REQUESTS)
    if rows is None:
        return spark.createDataFrame([], "event_id string, first_sent_ts timestamp, event_type string, timestamp timestamp, value double, requests int, answered_ts timestamp")
    answered = F.when(F.col("raw_response").isNotNull(), F.col("sent_ts")).alias("answered_ts")
    last = F.max(F.struct("requests", "event_type", "timestamp", "value", answered)).alias("r")
    found = rows.groupBy("event_id", "first_sent_ts").agg(last)
    return found.select("event_id", "first_sent_ts", "r.event_type", "r.timestamp", "r.value", "r.requests", "r.answered_ts")


def explain_new_anomalies(
    spark: SparkSession, data_dir: str, store: TableStore,
    score: Callable[[DataFrame], DataFrame], complete: Callable[[DataFrame], DataFrame], model: str, journal: RunJournal | None = None,
) -> DataFrame:
    """One run at the midnight after each day with messages; returns the prompt history."""
    days = inputs.event_messages(spark, data_dir).select(utc_date(F.col("kafka_ts")).alias("day")).where("day IS NOT NULL").distinct()
    runs = [dt.datetime.combine(r["day"] + dt.timedelta(days=1), dt.time(), UTC) for r in days.collect()]
    backlog = Backlog(spark, data_dir, store, max(runs)) if runs else None
    for as_of in sorted(runs):
        explain_until(spark, data_dir, store, as_of, score, complete, model, journal, backlog)
    return prompt_history(spark, store)
