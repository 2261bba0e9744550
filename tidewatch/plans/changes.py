"""Silver kept up to date by merges, and a table of what each merge changed.

Jobs that follow Silver read the changes since their last run instead of the whole table.
One merge can take any number of hours at once: the changes are worked out hour by hour
inside it, so a backlog gives the same rows as hourly merges would.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.parsing import utc_date
from tidewatch.operators import events as ev
from tidewatch.plans.daily import stored
from tidewatch.session import new_run_store
from tidewatch.sources import inputs
from tidewatch.sources.journal import FINISHED, RunJournal
from tidewatch.sources.tables import TableStore

UTC = dt.timezone.utc
NAME = "%Y-%m-%dT%H"
PLACE = ["event_type", "first_run"]  # partitions of Silver
CHANGE_COLUMNS = [
    "run_hour", "event_id", "change", "event_type", "timestamp", "value", "previous_event_type", "previous_timestamp", "previous_value",
]


def hourly_changes(events: DataFrame, silver: DataFrame | None) -> DataFrame:
    """What merging cleansed ``events`` (with their ``run_hour``) into ``silver`` changes in each hour.

    Each hour's newest version of an id is found by partial aggregation first, so an id that
    makes a large share of the traffic reaches the window with one row an hour."""
    version = F.struct("timestamp", "value", "event_type")
    best = events.groupBy("event_id", "run_hour").agg(F.max(version).alias("new"))
    if silver is None:
        best = best.withColumns({"stored": F.lit(None).cast(best.schema["new"].dataType), "first_run": F.lit(None).cast("string")})
    else:
        best = best.join(silver.select("event_id", version.alias("stored"), "first_run"), "event_id", "left")
    by_hour = Window.partitionBy("event_id").orderBy("run_hour")
    past = F.max("new").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    best = best.withColumn("old", F.greatest("stored", past)).withColumn("now", F.greatest("old", "new"))
    changed = best.where(~F.col("now").eqNullSafe(F.col("old")))
    return changed.select(
        "run_hour", "event_id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "now.event_type", "now.timestamp", "now.value",
        F.col("old.event_type").alias("previous_event_type"), F.col("old.timestamp").alias("previous_timestamp"), F.col("old.value").alias("previous_value"),
        "first_run",
    )


class Backlog:
    """Messages that several merges wait for, the last of them at ``until``. They are decoded and
    cleansed in one pass for the first merge and stored by day, where the others find theirs."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore, until: dt.datetime):
        self.spark, self.data_dir, self.store, self.until = spark, data_dir, store, until
        self.table: str | None = None

    def _cleansed(self, since: dt.datetime | None) -> DataFrame:
        new = between(inputs.event_messages(self.spark, self.data_dir), since, self.until)
        return ev.cleanse_events(ev.parse_events(new, keep=("kafka_ts",)), keep=("kafka_ts",))

    def events(self, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
        """Cleansed events of ``[since, until)``. Merges ask in order."""
        if self.table is None and until >= self.until:
            return self._cleansed(since)  # nobody else waits
        if self.table is None:
            table = f"waiting_events/{uuid.uuid4().hex[:12]}"
            self.store.overwrite(self._cleansed(since).withColumn("day", utc_date(F.col("kafka_ts"))), table, ["day"])
            self.table = table
        rows = between(self.store.read(self.spark, self.table, evolving=False), since, until).where(F.col("day") <= F.lit(until.date()))
        return (rows if since is None else rows.where(F.col("day") >= F.lit(since.date()))).drop("day")


def between(rows: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows whose ``kafka_ts`` is in ``[since, until)``."""
    rows = rows.where(F.col("kafka_ts") < F.lit(until))
    return rows if since is None else rows.where(F.col("kafka_ts") >= F.lit(since))


class Merge:
    """One merge of the messages of ``[since, until)``; ``since`` is None for the first."""

    def __init__(self, spark: SparkSession, backlog: Backlog, store: TableStore, since: dt.datetime | None, until: dt.datetime):
        self.spark, self.backlog, self.store, self.since, self.until = spark, backlog, store, since, until
        self.name = until.strftime(NAME)

    def silver(self) -> DataFrame | None:
        rows = stored(self.spark, self.store, "silver_events")
        return None if rows is None else rows.withColumn("first_run", F.col("first_run").cast("string"))

    def publish(self) -> None:
        """Write this merge's changes, as a partition of its own."""
        events = self.backlog.events(self.since, self.until).withColumn("run_hour", F.date_trunc("hour", "kafka_ts"))
        silver = self.silver()
        changes = hourly_changes(events, None if silver is None else silver.where("event_id IS NOT NULL"))
        changes = changes.withColumns({"first_run": F.coalesce("first_run", F.lit(self.name)), "run": F.lit(self.name)})
        self.store.overwrite_partitions(changes, "silver_changes", ["run"])

    def stage(self) -> None:
        """Apply the changes to the partitions of Silver that hold their ids.

        Silver is partitioned by type and by the merge that first saw an id, so most of it is left
        alone. A partition whose last event moved to another type keeps one empty row, since
        only partitions with rows are replaced."""
        changes = self.store.read(self.spark, "silver_changes", evolving=False).where(F.col("run").cast("string") == self.name)
        final = F.max(F.struct("run_hour", "event_type", "timestamp", "value", "first_run")).alias("r")
        merged = changes.groupBy("event_id").agg(final).select("event_id", "r.timestamp", "r.value", "r.event_type", "r.first_run")
        silver = self.silver()
        if silver is not None:
            touched = [r["first_run"] for r in merged.select("first_run").distinct().collect()]  # one a merge at most
            before = silver.where(F.col("first_run").isin(touched)).select(*merged.columns)
            merged = before.where("event_id IS NOT NULL").join(merged, "event_id", "left_anti").unionByName(merged)
            emptied = before.select(*PLACE).distinct().join(merged.select(*PLACE).distinct(), PLACE, "left_anti")
            merged = merged.unionByName(emptied, allowMissingColumns=True)
        self.store.overwrite(merged, "silver_merge")

    def replace(self) -> None:
        """Put the staged partitions in place; it reads only the staged copy, so it can be repeated."""
        self.store.overwrite_partitions(self.store.read(self.spark, "silver_merge", evolving=False), "silver_events", PLACE)

    STEPS = ("publish", "stage", "replace")


def merge_until(spark: SparkSession, data_dir: str, store: TableStore, until: dt.datetime, journal: RunJournal | None = None,
                backlog: Backlog | None = None) -> None:
    """Merge all messages before the full hour ``until`` that no finished merge has taken. A merge
    that failed continues at the step it had reached, if it is started with the same hour. Merges of one
    ``backlog`` are started in order."""
    journal = journal or RunJournal(spark, store.path("_merges"))
    done = journal.finished_runs()
    if done and done[-1] >= until.strftime(NAME):
        return
    backlog = backlog or Backlog(spark, data_dir, store, until)
    merge = Merge(spark, backlog, store, dt.datetime.strptime(done[-1], NAME).replace(tzinfo=UTC) if done else None, until)
    for step in merge.STEPS:
        journal.step(merge.name, step, getattr(merge, step))
    journal.mark(merge.name, FINISHED)


def silver_of(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stored Silver rows."""
    return store.read(spark, "silver_events", evolving=False).where("event_id IS NOT NULL").select(*ev.EVENT_FIELDS)


def publish_silver_changes(spark: SparkSession, data_dir: str, store: TableStore | None = None, hours: int = 168, journal: RunJournal | None = None) -> DataFrame:
    """Merge the whole topic, ``hours`` at a time, and return the published changes. The rows do
    not depend on ``hours``."""
    store = store or new_run_store(spark, "silver-changes")
    span = inputs.event_messages(spark, data_dir).agg(*[F.unix_seconds(f("kafka_ts")) for f in (F.min, F.max)]).first()
    if span[0] is None:
        return spark.createDataFrame([], "run_hour timestamp, event_id string, change string, event_type string, timestamp timestamp, value double, "
                                         "previous_event_type string, previous_timestamp timestamp, previous_value double")
    first, last = span[0] // 3600, span[1] // 3600 + 1
    backlog = Backlog(spark, data_dir, store, dt.datetime.fromtimestamp(last * 3600, UTC))
    for hour in range(min(first + hours, last), last + hours, hours):
        merge_until(spark, data_dir, store, dt.datetime.fromtimestamp(min(hour, last) * 3600, UTC), journal, backlog)
    return store.read(spark, "silver_changes", evolving=False).select(*CHANGE_COLUMNS)
