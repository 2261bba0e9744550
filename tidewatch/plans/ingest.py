"""Ingest jobs over a data folder: decode the landed topic, land Bronze, rebuild Silver,
monitor freshness, and the reports that account for every message.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the raw inputs as Parquet
datasets named after their tables. Jobs that publish tables write them into a fresh run
folder under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.session import materialize, new_run_store
from tidewatch.sources import inputs
from tidewatch.sources.tables import TableStore
from tidewatch.streaming import ingest as st

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
DEFAULT_SINCE = dt.datetime(2026, 11, 15, tzinfo=UTC)


# -- building blocks shared by the jobs -------------------------------------------------
def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_events(inputs.event_messages(spark, data_dir))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze content once the stream has consumed every landed record."""
    return parsed_messages(spark, data_dir).select(*ev.EVENT_FIELDS)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.silver_from_bronze(bronze_rows(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_features(silver_rows(spark, data_dir))


# -- stream and table jobs --------------------------------------------------------------
def land_bronze(spark: SparkSession, data_dir: str, store: TableStore, tap: bool = True) -> None:
    """Consume every record not yet landed into ``bronze_events`` and wait for it.

    The side output lands the rows with a non-null value in ``bronze_tap``.
    """
    folder, options = inputs.stream_location(spark, data_dir, "event_messages")
    stream = st.read_message_stream(spark, folder, options=options)
    query = st.land_decoded(
        stream,
        store.path("bronze_events"),
        store.path("_checkpoints/bronze"),
        tap_target=store.path("bronze_tap") if tap else None,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.read(spark, "bronze_events").select(*ev.EVENT_FIELDS)


def rebuild_silver(spark: SparkSession, store: TableStore) -> DataFrame:
    """Replace ``silver_events`` from ``bronze_events``, one folder per event type, and
    append the elapsed time to ``benchmark_logs``."""
    started = time.perf_counter()
    silver = ev.silver_from_bronze(read_bronze(spark, store))
    store.overwrite(silver, "silver_events", partition_by=["event_type"])
    elapsed = time.perf_counter() - started
    log = spark.range(1).select(
        F.lit("bronze_to_silver").alias("task"),
        F.lit(float(elapsed)).alias("elapsed_seconds"),
        F.current_timestamp().alias("run_time"),
    )
    store.append(log, "benchmark_logs")
    return read_silver(spark, store)


def read_silver(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.read(spark, "silver_events").select(*ev.EVENT_FIELDS)


def log_freshness(spark: SparkSession, store: TableStore, as_of: dt.datetime) -> DataFrame:
    row = ev.stale_event_count(read_silver(spark, store), as_of)
    store.append(row, "monitor_logs")
    return row


_RUN_LOCKS: dict[str, threading.Lock] = {}


def run_hourly_ingest(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """One run of the scheduled chain: land, rebuild Silver, log freshness.

    Runs on the same store never overlap in this process; a scheduler running the job
    keeps one concurrent run. A run that failed part-way is simply started again: the
    checkpoint resumes landing and the later steps replace or append whole results.
    """
    lock = _RUN_LOCKS.setdefault(store.root, threading.Lock())
    with lock:
        land_bronze(spark, data_dir, store)
        rebuild_silver(spark, store)
        log_freshness(spark, store, as_of)
    return read_silver(spark, store)


# -- jobs registered as queries ---------------------------------------------------------
def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message decoded into the four event fields, with its record keys."""
    return parsed_messages(spark, data_dir)


def stream_messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in Bronze with a checkpointed stream; returns the Bronze table."""
    store = new_run_store(spark, "bronze")
    land_bronze(spark, data_dir, store)
    return read_bronze(spark, store)


def cleanse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cleanse_events(bronze_rows(spark, data_dir))


def dedup_exact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.dedup_exact(ev.cleanse_events(bronze_rows(spark, data_dir)))


def latest_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(spark, data_dir)


def cleanse_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land Bronze, then rebuild the Silver table from it; returns Silver."""
    store = new_run_store(spark, "silver")
    land_bronze(spark, data_dir, store, tap=False)
    return rebuild_silver(spark, store)


def monitor_silver_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = new_run_store(spark, "monitor")
    store.overwrite(silver_rows(spark, data_dir), "silver_events", partition_by=["event_type"])
    log_freshness(spark, store, as_of)
    return store.read(spark, "monitor_logs")


def hourly_ingest_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = new_run_store(spark, "hourly")
    return run_hourly_ingest(spark, data_dir, store, as_of)


def run_hourly_dedup_stream(spark: SparkSession, data_dir: str, replay_period_hours: int = 168) -> TableStore:
    """Replay the landed topic as a file stream (one micro-batch per ``replay_period_hours``
    of broker time) through the de-duplicating stream with hour-level watermarks;
    returns its table store. The result does not depend on the replay period."""
    from tidewatch.streaming import hourly

    store = new_run_store(spark, "dedup-stream")
    for period in hourly.stage_replay_files(inputs.event_messages(spark, data_dir), store, replay_period_hours):
        hourly.admit_period(spark, store, period)
        stream = st.read_message_stream(spark, store.path(hourly.ARRIVED), options={"recursiveFileLookup": "true"})
        query = hourly.run_dedup_stream(stream, store, store.path("_checkpoints/dedup"))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return store


def dedup_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs emitted by the streaming de-duplication behind a five-minute watermark."""
    from tidewatch.streaming import hourly

    return hourly.emitted(spark, run_hourly_dedup_stream(spark, data_dir))


def stream_cleanse_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by the stream: newest surviving version per id."""
    from tidewatch.streaming import hourly

    return hourly.silver(spark, run_hourly_dedup_stream(spark, data_dir))


def silver_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.drop_counts(parsed_messages(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_report(inputs.event_messages(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_arrival_profile(inputs.event_messages(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.null_profile(silver_rows(spark, data_dir))


def latest_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_rows(silver_rows(spark, data_dir), 20)


def latest_events_of_type_since(
    spark: SparkSession, data_dir: str, event_type: str = "click", since: dt.datetime = DEFAULT_SINCE
) -> DataFrame:
    return ev.events_since(silver_rows(spark, data_dir), event_type, since, 50)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir)


def recent_or_fallback_slice(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ev.recent_or_fallback(materialize(silver_rows(spark, data_dir), "silver"), as_of)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in Bronze, Silver, the training feature set and the knowledge chunks.

    Bronze holds one row per landed record, so its count needs no decoding; Silver is
    written once and the feature count is taken from it.
    """
    from tidewatch.operators.reports import layer_counts
    from tidewatch.plans.knowledge import chunk_rows

    silver = materialize(silver_rows(spark, data_dir), "silver")
    return layer_counts(
        spark,
        bronze=inputs.event_messages(spark, data_dir),
        silver=silver,
        features=ev.event_features(silver),
        chunks=chunk_rows(spark, data_dir),
    )


def silver_for_events(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Silver rows of the given event ids only.

    The newest version of every id is found first, with partial aggregation, so an id that
    makes a large share of all messages reaches the join as one row.
    """
    wanted = ids.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    return ev.silver_from_bronze(bronze_rows(spark, data_dir)).join(wanted, "event_id", "left_semi")


def event_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-type spellings with their message counts and whether they are lost."""
    return ev.event_type_variants(parsed_messages(spark, data_dir))
