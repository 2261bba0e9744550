"""Declared schemas of the raw inputs and of the layers the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_FIELDS = ("event_id", "event_type", "timestamp", "value")
TRACKED_EVENT_TYPES = ("click", "purchase", "view")

EVENT_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("message_key", T.BinaryType()),
        T.StructField("message_value", T.BinaryType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
            ),
        ),
    ]
)

BRONZE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SILVER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

KNOWLEDGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("prompt_version", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("raw_response", T.StringType()),
    ]
)
