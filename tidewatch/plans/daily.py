"""Daily operations on lasting tables: land, merge into Silver, monitor, review, impact.

A run at midnight sees what arrived before it and continues from the tables that earlier
runs left. Every step writes partitions of its own, or rewrites partitions from a staged
copy, and is marked in a journal when done; a run that failed is started again and
continues at the step that did not finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import utc_date
from tidewatch.operators import events as ev
from tidewatch.operators import replies as rp
from tidewatch.operators import review as rv
from tidewatch.session import new_run_store
from tidewatch.sources import inputs
from tidewatch.sources.journal import FINISHED, RunJournal
from tidewatch.sources.tables import TableStore

UTC = dt.timezone.utc
REVIEWER = "ops_reviewer"
LASTING_QUEUE_COLUMNS = [
    "request_id", "event_id", "event_type", "timestamp", "value", "risk_level", "confidence", "review_status",
    "review_priority", "review_created_ts", "reviewed_ts",
]


def stored(spark: SparkSession, store: TableStore, name: str) -> DataFrame | None:
    """The rows of a lasting table, or None before its first write."""
    try:
        return store.read(spark, name, evolving=False)
    except AnalysisException:
        return None


class Backlog:
    """Several runs that wait for their messages, the last of them at ``until``. The first one to
    land takes the messages of all in one pass, so the topic is read once and not once a day."""

    def __init__(self, until: dt.datetime):
        self.until, self.landed = until, False


class DailyRun:
    """One run over ``[since, as_of)``; ``since`` is None for the first run."""

    def __init__(
        self, spark: SparkSession, data_dir: str, store: TableStore, since: dt.datetime | None, as_of: dt.datetime, reviewer: str = REVIEWER,
        backlog: Backlog | None = None,
    ):
        self.backlog = backlog or Backlog(as_of)
        self.spark, self.data_dir, self.store, self.reviewer = spark, data_dir, store, reviewer
        self.since, self.as_of = since, as_of
        self.name = as_of.strftime("%Y-%m-%d")

    def _arrived(self, rows: DataFrame, time: str, until: dt.datetime | None = None) -> DataFrame:
        new = rows.where(F.col(time) < F.lit(until or self.as_of))
        return new if self.since is None else new.where(F.col(time) >= F.lit(self.since))

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("run", F.lit(self.name))

    def _of_this_run(self, table: str) -> DataFrame | None:
        """What this run wrote to a table; None if that was nothing."""
        rows = stored(self.spark, self.store, table)
        return None if rows is None else rows.where(F.col("run").cast("string") == self.name)

    def land(self) -> None:
        """Decode the new messages into Bronze, each into the partition of the run that takes it."""
        if self.backlog.landed:
            return
        new = self._arrived(inputs.event_messages(self.spark, self.data_dir), "kafka_ts", self.backlog.until)
        taken_by = F.greatest(F.date_add(utc_date(F.col("kafka_ts")), 1), F.lit(self.as_of.date())).cast("string")
        landed = ev.parse_events(new, keep=("kafka_ts",)).withColumn("run", taken_by).drop("kafka_ts")
        self.store.overwrite_partitions(landed, "bronze_events", ["run"])
        self.backlog.landed = True

    def stage_silver(self) -> None:
        """Merge the new events with the partitions of Silver that know their ids.

        Silver is partitioned by the run that first saw an id, so a newer version replaces
        the old one inside one partition, and a day's merge leaves most of them alone."""
        landed = self._of_this_run("bronze_events")
        if landed is None:
            return
        new = ev.silver_from_bronze(landed)
        silver = stored(self.spark, self.store, "silver_events")
        if silver is None:
            self.store.overwrite(new.withColumn("first_run", F.lit(self.name)), "silver_merge")
            return
        silver = silver.withColumn("first_run", F.col("first_run").cast("string"))
        homes = silver.select("event_id", "first_run")
        placed = new.join(homes, "event_id", "left").withColumn("first_run", F.coalesce("first_run", F.lit(self.name)))
        self.store.overwrite(placed, "silver_new_versions")
        placed = self.store.read(self.spark, "silver_new_versions", evolving=False)
        touched = [r["first_run"] for r in placed.select("first_run").distinct().collect()]  # one a run at most
        both = silver.where(F.col("first_run").isin(touched)).select(*placed.columns).union(placed)
        self.store.overwrite(ev.latest_per_event(both, along=["first_run"]), "silver_merge")

    def replace_silver(self) -> None:
        """Put the staged partitions in place. It reads only the staged copy, so it can be
        repeated after a stop between two partitions."""
        merged = stored(self.spark, self.store, "silver_merge")
        if merged is not None:
            self.store.overwrite_partitions(merged, "silver_events", ["first_run"])

    def silver(self) -> DataFrame | None:
        rows = stored(self.spark, self.store, "silver_events")
        return None if rows is None else rows.select(*ev.EVENT_FIELDS)

    def monitor(self) -> None:
        """One row about Silver's freshness."""
        silver = self.silver()
        if silver is not None:
            self.store.overwrite_partitions(self._own(ev.stale_event_count(silver, self.as_of)), "monitor_logs", ["run"])

    def validate(self) -> None:
        """Keep the new replies that a person should review."""
        log = self._arrived(inputs.model_replies(self.spark, self.data_dir), "responded_at")
        grounded = log.where((F.col("task") == "rag_insight") & (F.col("status_code") == 200))
        keep = ["request_id", "event_id", "prompt_version", "raw_response", "responded_at"]
        valid = rp.validate_replies(grounded, rp.RAG_INSIGHT, keep=keep).withColumnRenamed("responded_at", "enrichment_ts")
        wanted = valid.where(F.col("structured_output_valid") & F.col("risk_level").isin(*rv.REVIEW_RISKS))
        self.store.overwrite_partitions(self._own(wanted.drop("raw_response", "error_message")), "reviewable_replies", ["run"])

    def review(self) -> None:
        """Queue and decide every reviewable reply whose event has arrived by now. Items of
        earlier runs are not touched; a reply without its event is looked at again next time."""
        replies, silver = stored(self.spark, self.store, "reviewable_replies"), self.silver()
        if replies is None or silver is None:
            return
        queue = stored(self.spark, self.store, "human_review_queue")
        if queue is not None:
            earlier = queue.where(F.col("run").cast("string") != self.name).select("request_id")
            replies = replies.join(earlier, "request_id", "left_anti")
        items = rv.build_review_queue(replies.drop("run").join(silver, "event_id"), self.as_of)
        self.store.overwrite_partitions(self._own(rv.apply_review_policy(items, self.reviewer, self.as_of)), "human_review_queue", ["run"])

    def impact(self) -> None:
        """Replace the impact table from the whole queue."""
        queue = stored(self.spark, self.store, "human_review_queue")
        if queue is not None:
            self.store.overwrite(rv.business_impact(queue.drop("run"), self.as_of), "business_impact_metrics")

    STEPS = ("land", "stage_silver", "replace_silver", "monitor", "validate", "review", "impact")


def run_day(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.datetime, journal: RunJournal | None = None,
            backlog: Backlog | None = None) -> None:
    """The run at midnight ``as_of``, from where the last finished run ended. A finished run
    is not repeated; neither is one before it. Runs of one ``backlog`` are started in order."""
    journal = journal or RunJournal(spark, store.path("_runs"))
    done = journal.finished_runs()
    if done and done[-1] >= as_of.strftime("%Y-%m-%d"):
        return
    since = dt.datetime.strptime(done[-1], "%Y-%m-%d").replace(tzinfo=UTC) if done else None
    run = DailyRun(spark, data_dir, store, since, as_of, backlog=backlog)
    for step in run.STEPS:
        journal.step(run.name, step, getattr(run, step))
    journal.mark(run.name, FINISHED)


def arrival_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """UTC dates on which messages or replies arrived, in order."""
    messages = inputs.event_messages(spark, data_dir).select(utc_date(F.col("kafka_ts")).alias("day"))
    replies = inputs.model_replies(spark, data_dir).select(utc_date(F.col("responded_at")).alias("day"))
    return sorted(r["day"] for r in messages.union(replies).where("day IS NOT NULL").distinct().collect())


def run_daily_operations(spark: SparkSession, data_dir: str, store: TableStore | None = None, journal: RunJournal | None = None) -> DataFrame:
    """One run per day of the history, each on the tables of the one before; returns the
    review queue with its decisions. With a ``store`` of earlier runs only new days run."""
    store = store or new_run_store(spark, "daily-operations")
    runs = [dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), UTC) for day in arrival_dates(spark, data_dir)]
    backlog = Backlog(runs[-1]) if runs else None
    for as_of in runs:
        run_day(spark, data_dir, store, as_of, journal, backlog)
    queue = stored(spark, store, "human_review_queue")
    if queue is None:
        schema = "request_id long, event_id string, event_type string, timestamp timestamp, value double, risk_level string, " \
                 "confidence double, review_status string, review_priority string, review_created_ts timestamp, reviewed_ts timestamp"
        return spark.createDataFrame([], schema)
    return queue.select(*LASTING_QUEUE_COLUMNS)
