"""Watermarked de-duplication with hour-level watermarks inside larger micro-batches.

Spark advances a watermark once per micro-batch. Consuming a topic one micro-batch per
broker hour gives hour-level watermarks but thousands of tiny batches; here each
micro-batch (for example a day of records) is split into its broker hours, and the
watermark moves hour by hour inside the batch exactly as it would across hourly
batches. State carried between micro-batches is small and bounded: the largest event
time seen, and the (event_id, timestamp) pairs already emitted whose time is not yet
behind the watermark. Both are written per batch id, so a replayed batch reads the
state of the batch before it and rewrites its own output: replays change nothing.

The landed records can be replayed as such a stream: :func:`stage_replay_files` splits
them by broker period, and :func:`admit_period` lets one period after the other into the
folder that the stream reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.parsing import utc_hour_index
from tidewatch.operators.events import cleanse_events, decode_events, latest_per_event
from tidewatch.schemas import EVENT_FIELDS
from tidewatch.sources.tables import TableStore

STAGED, ARRIVED = "replay_staged", "replay"
EMITTED = "dedup_emitted"
PAIRS = "dedup_state_pairs"
MARKS = "dedup_state_marks"


def stage_replay_files(messages: DataFrame, store: TableStore, period_hours: int = 24) -> list[int]:
    """Split landed records by broker period, in one pass and with as many files a period as
    the records have partitions. Returns the periods, oldest first (one small collect of
    distinct period numbers)."""
    period = F.floor(F.unix_micros("kafka_ts") / F.lit(3_600_000_000 * period_hours)).cast("long")
    store.overwrite(messages.withColumn("period", period), STAGED, partition_by=["period"])
    return sorted(r["period"] for r in store.read(messages.sparkSession, STAGED, evolving=False).select("period").distinct().collect())


def admit_period(spark: SparkSession, store: TableStore, period: int) -> None:
    """Move the staged files of a period into the folder that the stream reads."""
    store.move(spark, f"{STAGED}/period={period}", f"{ARRIVED}/{period}")


def _previous(spark: SparkSession, store: TableStore, name: str, batch_id: int) -> DataFrame | None:
    try:
        table = store.read(spark, name)
    except AnalysisException:
        return None
    ids = [r[0] for r in table.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).collect()]
    if not ids or ids[0] is None:
        return None
    return table.where(F.col("batch_id") == ids[0]).drop("batch_id")


def dedup_batch(store: TableStore, delay: dt.timedelta = dt.timedelta(minutes=5)):
    """``foreachBatch`` body: emit new pairs of a batch of landed records.

    Appends the emitted rows to ``dedup_emitted`` and the new state to the state
    tables, each under the batch id. The largest event time of the last batch is also
    remembered in memory; after a restart it is read back from the state table.
    """
    last_mark: dict[int, object] = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept while the batch is worked on, so that its messages are decoded once.
        rows = cleanse_events(decode_events(batch, keep=("kafka_ts",)), keep=("kafka_ts",)).select(
            utc_hour_index(F.col("kafka_ts")).alias("hour"), *EVENT_FIELDS
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            emit(rows, batch_id)
        finally:
            rows.unpersist()

    def emit(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if batch_id - 1 in last_mark:
            carried = last_mark[batch_id - 1]
        else:
            marks = _previous(spark, store, MARKS, batch_id)
            carried = None if marks is None else marks.first()["max_ts"]
        hours = rows.groupBy("hour").agg(F.max("timestamp").alias("max_ts"))
        earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.max("max_ts").over(earlier)
        if carried is not None:
            seen = F.greatest(seen, F.lit(carried))
        wm = hours.select("hour", (seen - F.lit(delay)).alias("watermark"), "max_ts")
        passed = rows.join(F.broadcast(wm.select("hour", "watermark")), "hour").where(
            F.col("watermark").isNull() | (F.col("timestamp") >= F.col("watermark"))
        )
        pick = F.struct((F.lit(0) - F.col("hour")).alias("early"), "value", "event_type")
        first = passed.groupBy("event_id", "timestamp").agg(F.max(pick).alias("p")).select(
            "event_id", "p.event_type", "timestamp", "p.value"
        )
        pairs = _previous(spark, store, PAIRS, batch_id)
        new = first if pairs is None else first.join(pairs, ["event_id", "timestamp"], "left_anti")
        batch_max = hours.agg(F.max("max_ts")).first()[0]
        top = max([t for t in (carried, batch_max) if t is not None], default=None)
        store.overwrite(new, f"{EMITTED}/batch_id={batch_id}")
        emitted_now = store.read(spark, f"{EMITTED}/batch_id={batch_id}").select("event_id", "timestamp")
        keep = emitted_now if pairs is None else pairs.unionByName(emitted_now)
        if top is not None:
            keep = keep.where(F.col("timestamp") >= F.lit(top - delay))
        store.overwrite(keep, f"{PAIRS}/batch_id={batch_id}")
        store.overwrite(
            spark.createDataFrame([(top,)], "max_ts timestamp"), f"{MARKS}/batch_id={batch_id}"
        )
        last_mark.clear()
        last_mark[batch_id] = top

    return process


def run_dedup_stream(stream: DataFrame, store: TableStore, checkpoint: str, delay: dt.timedelta = dt.timedelta(minutes=5)) -> StreamingQuery:
    """Start the de-duplicating stream over landed records; it stops when the
    available records are consumed."""
    return (
        stream.writeStream.foreachBatch(dedup_batch(store, delay))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def emitted(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every row the stream emitted so far."""
    return store.read(spark, EMITTED).select(*EVENT_FIELDS)


def silver(spark: SparkSession, store: TableStore) -> DataFrame:
    """Silver kept by the stream: per id, the newest emitted version. Emitted rows are
    append-only, so this upsert is resolved on read with one aggregation."""
    return latest_per_event(emitted(spark, store))
