"""Operators over scored events: selection of anomalies, labels, run stamps and the
join of scores keyed by feature values back to events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.events import attach_rank


def flagged(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("anomaly_flag") == -1)


def select_anomalies(scored: DataFrame, min_value: float | None = 60.0) -> DataFrame:
    """Flagged rows, optionally only those with ``value >= min_value``; no limit."""
    rows = flagged(scored)
    if min_value is not None:
        rows = rows.where(F.col("value") >= F.lit(min_value))
    return rows


def top_anomalies(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flagged rows with the lowest score, ties by event_id; ranked from 1.
    Planned as a bounded top-k (``TakeOrderedAndProject``)."""
    order = [F.col("anomaly_score").asc(), F.col("event_id").asc()]
    return attach_rank(flagged(scored).orderBy(*order).limit(k), order)


def recent_anomalies(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flagged rows with the newest event time, ties by event_id."""
    order = [F.col("timestamp").desc(), F.col("event_id").asc()]
    return attach_rank(flagged(scored).orderBy(*order).limit(k), order)


def predicted_label(flag: str = "anomaly_flag"):
    return F.when(F.col(flag) == -1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_label(scored: DataFrame, column: str = "anomaly_score", threshold: float = -0.5) -> DataFrame:
    """``predicted_label`` is 1 when ``column`` is strictly below ``threshold``."""
    return scored.withColumn("predicted_label", (F.col(column) < F.lit(threshold)).cast("int"))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One outcome per event_id: the non-null label recorded last, ties to 1.

    Repeated label rows change nothing. Partial aggregation keeps a hot id (a
    monitoring canary) from concentrating in one task.
    """
    return (
        labels.where(F.col("label").isNotNull())
        .groupBy("event_id")
        .agg(F.max(F.struct("labeled_at", "label")).alias("last"))
        .select("event_id", F.col("last.label").cast("int").alias("label"))
    )


def with_true_label(scored: DataFrame, labels: DataFrame, default: int | None = 0) -> DataFrame:
    """Attach the resolved investigation outcome as ``true_label``."""
    truth = resolve_labels(labels).withColumnRenamed("label", "true_label")
    out = scored.join(truth, "event_id", "left")
    if default is not None:
        out = out.withColumn("true_label", F.coalesce(F.col("true_label"), F.lit(default)).cast("int"))
    return out


def stamp_inference(scored: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Add the inference time and run id."""
    return scored.withColumn("inference_ts", F.lit(as_of)).withColumn("run_id", F.lit(run_id))


def attach_scores(events: DataFrame, scores: DataFrame, on: Sequence[str] = ("value", "timestamp_unix")) -> DataFrame:
    """Join scores keyed by feature values back to events: one row per event.

    The scores side is reduced to one row per key first, so events that share feature
    values are not multiplied by repeated score rows.
    """
    keys = list(on)
    one_per_key = scores.groupBy(*keys).agg(F.first("anomaly_score").alias("anomaly_score"))
    return events.join(one_per_key, keys, "inner")
