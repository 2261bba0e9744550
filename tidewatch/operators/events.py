"""Event ingest operators: decode landed messages, cleanse, deduplicate, keep the newest
version of each event, and derive model features.

Every operator is ``DataFrame -> DataFrame`` and built from Column expressions, so it
runs in whole-stage code generation. Deduplication uses hash aggregation with map-side
partial aggregation rather than windows: a hot id (a monitoring canary can be a tenth of
all traffic) is reduced inside each map task before the shuffle, so no task receives
all of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.jsonfields import json_text_field, strict_json_document
from tidewatch.functions.parsing import epoch_seconds, parse_event_time, parse_numeric_text
from tidewatch.schemas import EVENT_FIELDS, TRACKED_EVENT_TYPES

MESSAGE_KEYS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def decode_events(df: DataFrame, payload: str = "message_value", keep: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The kept columns plus the four event fields of a binary UTF-8 JSON payload.

    A payload that is null, not valid UTF-8 or not exactly one JSON value gives four
    nulls. ``timestamp`` is parsed from an ISO-like string only. The text and the parsed
    document are separate projections, so each is computed once per row and shared by
    the field extractions instead of being inlined into each of them.
    """
    keep = [c for c in keep if c != payload]
    staged = df.select(
        *keep, F.when(F.is_valid_utf8(F.col(payload)), F.col(payload).cast("string")).alias("_text")
    )
    staged = staged.select(*keep, "_text", strict_json_document(F.col("_text")).alias("_doc"))
    doc, text = F.col("_doc"), F.col("_text")
    fields = {key: json_text_field(doc, text, key) for key in ("event_id", "event_type", "value")}
    is_string_time = F.schema_of_variant(F.try_variant_get(doc, "$[0].timestamp", "variant")) == "STRING"
    raw_time = F.try_variant_get(doc, "$[0].timestamp", "string")
    fields["timestamp"] = F.when(is_string_time, raw_time)
    fields["timestamp"] = parse_event_time(fields["timestamp"])
    staged = staged.select(*keep, *[fields[n].alias(n) for n in EVENT_FIELDS])
    # The finished fields pass through a one-row generator: filters on them (the
    # cleansing rules) then run on the decoded values instead of being pushed beneath
    # the decode, where each predicate would re-parse the document. The decode itself
    # stays in the code-generated projection below.
    passed = F.struct(*[F.col(n).alias(n) for n in EVENT_FIELDS])
    return staged.select(*keep, F.inline(F.array(passed)))


def parse_events(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """One row per message: the kept message columns plus the four decoded fields."""
    return decode_events(messages, "message_value", keep)


def cleanse_events(
    bronze: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with id, time and raw value whose type is exactly one of ``types``;
    read the value as a double (unreadable text gives null and the row stays).
    ``keep`` names extra columns to carry along."""
    return bronze.where(
        F.col("event_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("value").isNotNull()
        & F.col("event_type").isin(*types)
    ).select(*keep, "event_id", "event_type", "timestamp", parse_numeric_text(F.col("value")).alias("value"))


def _best(*cols: str) -> Column:
    """Largest struct of ``cols``: Spark orders NaN above every number and null first,
    so the maximum prefers larger values, NaN highest, null last."""
    return F.max(F.struct(*cols))


def dedup_exact(events: DataFrame) -> DataFrame:
    """One row per (event_id, timestamp): largest value (NaN first, null last), then
    largest event_type."""
    return (
        events.groupBy("event_id", "timestamp")
        .agg(_best("value", "event_type").alias("best"))
        .select("event_id", "best.event_type", "timestamp", "best.value")
    )


def latest_per_event(events: DataFrame, along: Sequence[str] = ()) -> DataFrame:
    """Newest row of each event_id: latest timestamp, then largest value (NaN first,
    null last), then largest event_type. ``along`` names further columns to keep, each of
    which is equal in all rows of an id."""
    return (
        events.groupBy("event_id", *along)
        .agg(_best("timestamp", "value", "event_type").alias("best"))
        .select("event_id", "best.event_type", "best.timestamp", "best.value", *along)
    )


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """The Silver rows: cleanse, then newest version per id. Late rows are kept."""
    return latest_per_event(cleanse_events(bronze))


def event_features(silver: DataFrame) -> DataFrame:
    """Model features ``[value, whole epoch seconds]``; rows with a null or NaN value
    are dropped, infinite values stay."""
    ts_unix = epoch_seconds(F.col("timestamp"))
    return silver.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "event_id",
        "event_type",
        "timestamp",
        "value",
        ts_unix.alias("timestamp_unix"),
        F.array(F.col("value"), ts_unix.cast("double")).alias("features"),
    )


def recent_or_fallback(
    silver: DataFrame,
    as_of: dt.datetime,
    window: dt.timedelta = dt.timedelta(days=1),
    limit: int = 10_000,
) -> DataFrame:
    """Rows with ``timestamp >= as_of - window``; when there are none, the ``limit``
    newest rows (ties by event_id)."""
    recent = silver.where(F.col("timestamp") >= F.lit(as_of - window))
    if not recent.isEmpty():
        return recent
    from tidewatch.operators.stats import top_rows

    micros = silver.withColumn("_micros", F.unix_micros("timestamp"))
    return top_rows(micros, limit, "_micros", [F.col("event_id")]).drop("_micros")


def latest_rows(df: DataFrame, k: int = 20, time: str = "timestamp", key: str = "event_id") -> DataFrame:
    """The ``k`` newest rows, ranked from 1; ties by ``key`` ascending."""
    order = [F.col(time).desc_nulls_last(), F.col(key)]
    return attach_rank(df.orderBy(*order).limit(k), order)


def events_since(silver: DataFrame, event_type: str, since: dt.datetime, k: int = 50) -> DataFrame:
    """The ``k`` newest events of one type from ``since`` on."""
    return latest_rows(
        silver.where((F.col("event_type") == event_type) & (F.col("timestamp") >= F.lit(since))), k
    )


def attach_rank(limited: DataFrame, order: list[Column]) -> DataFrame:
    """Attach a 1-based rank to an already limited (small) result."""
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return limited.select(F.row_number().over(w).alias("rank"), *limited.columns)


def stale_event_count(silver: DataFrame, as_of: dt.datetime, age: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row: rows strictly older than ``as_of - age`` and whether there are none."""
    late = F.count_if(F.col("timestamp") < F.lit(as_of - age))
    return silver.agg(late.alias("late_events")).select(
        F.lit(as_of).alias("run_time"),
        F.col("late_events"),
        (F.col("late_events") == 0).alias("healthy"),
    )


def null_profile(silver: DataFrame) -> DataFrame:
    """Rows, rows with a null value (NaN is not null) and rows with a null time."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
    )


def drop_counts(parsed: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Where every message goes on the way to Silver, each counted at its first failing
    rule; the parts add up to ``total_messages``.

    One decode and one shuffle: rows are grouped by (stage, event_id), with the id kept
    only for rows that survive cleansing, so each surviving id's group yields its row
    count and its newest version; a second aggregation over the small grouped result
    gives every count.
    """
    undecodable = (
        F.col("event_id").isNull()
        & F.col("event_type").isNull()
        & F.col("timestamp").isNull()
        & F.col("value").isNull()
    )
    missing = F.col("event_id").isNull() | F.col("timestamp").isNull() | F.col("value").isNull()
    other = ~F.coalesce(F.col("event_type").isin(*types), F.lit(False))
    stage = (
        F.when(undecodable, "undecodable").when(missing, "missing_field").when(other, "other_type").otherwise("kept")
    )
    staged = parsed.select(stage.alias("stage"), "event_id", "timestamp", "value")
    kept = F.col("stage") == "kept"
    grouped = staged.select(
        "stage",
        F.when(kept, F.col("event_id")).alias("gid"),
        F.when(kept, F.struct("timestamp", parse_numeric_text(F.col("value")).alias("v"))).alias("version"),
    ).groupBy("stage", "gid").agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("newest"))

    def per_stage(name: str) -> Column:
        return F.sum(F.when(F.col("stage") == name, F.col("n")).otherwise(0))

    totals = grouped.agg(
        F.sum("n").alias("total_messages"),
        per_stage("undecodable").alias("undecodable"),
        per_stage("missing_field").alias("missing_field"),
        per_stage("other_type").alias("other_type"),
        per_stage("kept").alias("kept"),
        F.count_if(F.col("gid").isNotNull()).alias("silver_rows"),
        F.count_if(F.col("gid").isNotNull() & F.col("newest.v").isNull()).alias("null_value_rows"),
    )
    return totals.select(
        F.coalesce("total_messages", F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce("undecodable", F.lit(0)).cast("long").alias("undecodable"),
        F.coalesce("missing_field", F.lit(0)).cast("long").alias("missing_field"),
        F.coalesce("other_type", F.lit(0)).cast("long").alias("other_type"),
        (F.coalesce("kept", F.lit(0)) - F.col("silver_rows")).cast("long").alias("older_version"),
        "silver_rows",
        "null_value_rows",
    )


def distinct_records(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (topic, partition, offset) with its number of landed copies.

    Rows sharing the three keys are copies of one record, so any copy's ``columns``
    serve. Callers pass small derived columns (a payload digest, decoded fields) so the
    shuffle never carries payload bytes.
    """
    return rows.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in columns]
    )


def duplicate_report(messages: DataFrame) -> DataFrame:
    """Per topic: re-delivered rows, resent payloads and repeated event ids."""
    from tidewatch.session import materialize

    keys = ("topic", "kafka_partition", "kafka_offset")
    digested = messages.select(*keys, "message_value", F.unhex(F.sha2(F.col("message_value"), 256)).alias("payload_digest"))
    decoded = decode_events(digested, keep=(*keys, "payload_digest")).select(*keys, "payload_digest", "event_id")
    # One small row per record, read by three aggregations: write it once.
    records = materialize(distinct_records(decoded, ["payload_digest", "event_id"]), "distinct-records")
    base = records.groupBy("topic").agg(
        F.sum("copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count("payload_digest").alias("records_with_payload"),
    )
    payloads = (
        records.where(F.col("payload_digest").isNotNull())
        .groupBy("topic", "payload_digest")
        .agg(F.lit(1).alias("_one"))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("distinct_payloads"))
    )
    per_id = records.where(F.col("event_id").isNotNull()).groupBy("topic", "event_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    ids = per_id.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_event_ids"),
        F.max("n").alias("top_event_rows"),
    )
    # Largest count, ties to the smallest id in code-point order.
    top = (
        per_id.join(F.broadcast(ids.select("topic", "top_event_rows")), "topic")  # one row a topic
        .where(F.col("n") == F.col("top_event_rows"))
        .groupBy("topic")
        .agg(F.min("event_id").alias("top_event_id"))
    )
    out = (
        base.join(payloads, "topic", "left")
        .join(ids.select("topic", "distinct_event_ids", "top_event_rows"), "topic", "left")
        .join(top, "topic", "left")
    )
    return out.select(
        "topic",
        "total_rows",
        "distinct_records",
        (F.col("total_rows") - F.col("distinct_records")).alias("redelivered_rows"),
        F.coalesce("distinct_payloads", F.lit(0)).cast("long").alias("distinct_payloads"),
        (F.col("records_with_payload") - F.coalesce("distinct_payloads", F.lit(0))).cast("long").alias("resent_rows"),
        F.coalesce("distinct_event_ids", F.lit(0)).cast("long").alias("distinct_event_ids"),
        "top_event_id",
        F.col("top_event_rows").cast("long").alias("top_event_rows"),
    )


def late_arrival_profile(messages: DataFrame) -> DataFrame:
    """Per UTC broker day: how far event time trails broker time, in seconds.

    Records are decoded before copies are collapsed, so the shuffle carries only the
    record keys and two timestamps.
    """
    from tidewatch.functions.parsing import utc_date

    keys = ("topic", "kafka_partition", "kafka_offset")
    decoded = decode_events(messages, keep=(*keys, "kafka_ts")).select(*keys, "kafka_ts", F.col("timestamp").alias("ts"))
    records = distinct_records(decoded, ["kafka_ts", "ts"]).where(F.col("ts").isNotNull())
    lag = ((F.unix_micros("kafka_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lag")
    return (
        records.select(utc_date(F.col("kafka_ts")).alias("broker_date"), lag)
        .groupBy("broker_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > 300).alias("late_5m"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
            F.count_if(F.col("lag") < 0).alias("ahead"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def event_type_variants(parsed: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Per raw event-type spelling (exact, null when absent): messages, whether it is
    tracked, its trimmed lower-case form, and whether only that normalisation would
    make it tracked (events a stricter producer contract would recover)."""
    from tidewatch.functions.text import strip_unicode

    counts = parsed.groupBy("event_type").agg(F.count(F.lit(1)).alias("messages"))
    normalized = F.lower(strip_unicode(F.col("event_type")))
    tracked = F.coalesce(F.col("event_type").isin(*types), F.lit(False))
    return counts.select(
        "event_type",
        "messages",
        tracked.alias("tracked"),
        normalized.alias("normalized"),
        (~tracked & F.coalesce(normalized.isin(*types), F.lit(False))).alias("rescuable"),
    )
