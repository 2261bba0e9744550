"""Structured Streaming ingest: the topic to Bronze, de-duplication of repeated events
behind a watermark, and Silver kept current by per-batch upserts.

The topic is read with Spark's Kafka source where a broker is configured; otherwise
from a folder of landed records with the same columns (a file stream). Offsets live in
the checkpoint, so a stopped query resumes without loss or repeats, and the Parquet sink
commits each batch's files exactly once through its metadata log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.parsing import utc_hour_index
from tidewatch.operators.events import cleanse_events, decode_events
from tidewatch.schemas import EVENT_FIELDS, EVENT_MESSAGES


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from its earliest record, with the landed-record columns.

    ``fmt="kafka"`` subscribes to topic ``source`` (security settings go in
    ``options``, e.g. ``kafka.security.protocol``); any file format reads the folder
    ``source``, where ``options`` may hold ``pathGlobFilter``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**opts)
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").alias("message_key"),
            F.col("value").alias("message_value"),
            F.col("headers"),
        )
    reader = spark.readStream.schema(EVENT_MESSAGES).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def decode_stream(stream: DataFrame) -> DataFrame:
    """Bronze rows of a message stream: the four decoded event fields."""
    return decode_events(stream, keep=())


def append_stream(
    rows: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True
) -> StreamingQuery:
    """Checkpointed append of a stream into a table folder (the sink's metadata log
    commits each batch's files exactly once)."""
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def land_decoded(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    tap_target: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode each micro-batch of landed records and write it under its batch id.

    A batch with fewer partitions than the cluster has cores (one large file, a topic
    with few partitions) is spread before decoding. Each batch overwrites its own
    ``batch_id=N`` folder, so a batch replayed after a failure lands exactly once. The
    optional tap receives the decoded rows whose value is not null.
    """
    from tidewatch.sources.inputs import spread_thin_input

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_events(spread_thin_input(batch, ["kafka_partition", "kafka_offset"]), keep=())
        decoded.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        if tap_target is not None:
            landed = batch.sparkSession.read.parquet(f"{target}/batch_id={batch_id}")
            landed.where(F.col("value").isNotNull()).write.mode("overwrite").parquet(f"{tap_target}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tap_stream(
    bronze_rows: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True
) -> StreamingQuery:
    """Side query on the same stream: the decoded rows whose value is not null."""
    return append_stream(bronze_rows.where(F.col("value").isNotNull()), target, checkpoint, fmt, available_now)


def dedup_stream(events: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Drop repeats of (event_id, timestamp) and rows behind the event-time watermark.

    The key holds the event time, so state for a pair expires once the watermark
    passes it and the state store stays bounded.
    """
    return events.withWatermark("timestamp", delay).dropDuplicates(["event_id", "timestamp"])


def cleansed_stream(stream: DataFrame) -> DataFrame:
    """Decoded and cleansed events of a message stream."""
    return cleanse_events(decode_stream(stream))


def hourly_replay_dedup(
    parsed: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """What :func:`dedup_stream` emits when the topic is consumed in one micro-batch per
    UTC hour of broker time, computed as a batch job over the landed records.

    ``parsed`` holds ``kafka_ts`` and the four decoded fields. The watermark of hour
    ``h`` is the largest event time of all earlier hours minus ``delay``; a cleansed row
    passes when its time is not below it. A pair is emitted from the first hour it
    passes in, keeping the largest value (NaN first, null last), then the largest type.
    """
    return hourly_dedup(cleanse_events(parsed.select(F.col("kafka_ts"), *EVENT_FIELDS), keep=("kafka_ts",)), delay)


def hourly_dedup(events: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """:func:`hourly_replay_dedup` of rows that are cleansed already. They are read twice."""
    rows = events.select(utc_hour_index(F.col("kafka_ts")).alias("batch"), *EVENT_FIELDS)
    # One row per broker hour, so the running maximum runs on a small table whose size
    # grows with the time span, not the data volume, and is broadcast back.
    hours = rows.groupBy("batch").agg(F.max("timestamp").alias("max_ts"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = hours.select("batch", (F.max("max_ts").over(earlier) - F.lit(delay)).alias("watermark"))
    passed = rows.join(F.broadcast(marks), "batch").where(
        F.col("watermark").isNull() | (F.col("timestamp") >= F.col("watermark"))
    )
    ranked = passed.select(
        "event_id",
        "timestamp",
        F.struct((F.lit(0) - F.col("batch")).alias("early"), "value", "event_type").alias("pick"),
    )
    kept = ranked.groupBy("event_id", "timestamp").agg(F.max("pick").alias("pick"))
    return kept.select("event_id", "pick.event_type", "timestamp", "pick.value")
