"""Quantiles of event values over any range of days, from small stored summaries.

Each day and event type has one KLL sketch, whose size is bounded whatever the traffic.
Sketches merge, so a range of days is answered without reading its events again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import utc_date
from tidewatch.plans.ingest import feature_rows
from tidewatch.session import new_run_store
from tidewatch.sources.tables import TableStore

SKETCH_SIZE = 1000  # rank error of about 0.3 %
TABLE = "value_summaries"


def summarize_days(features: DataFrame) -> DataFrame:
    """One row per ``day`` and ``event_type``: the number of ``rows`` and a sketch of ``value``.
    Null and NaN values belong in no quantile; ``features`` has none."""
    days = features.select(utc_date(F.col("timestamp")).alias("day"), "event_type", "value")
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    return days.groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("rows"), sketch)


def store_summaries(features: DataFrame, store: TableStore) -> None:
    """Replace the summaries of the days that ``features`` covers; other days stay."""
    store.overwrite_partitions(summarize_days(features), TABLE, ["day"])


def rolling_quantiles(summaries: DataFrame, days: int = 7, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """For each summarized day and type, ``rows`` and quantiles ``p50``, ``p90``... over that day and
    the ``days - 1`` calendar days before it."""
    ends = summaries.select("day", "event_type")
    spread = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    parts = spread.join(ends, ["day", "event_type"]).groupBy("day", "event_type").agg(F.sum("rows").alias("rows"), F.collect_list("sketch").alias("s"))
    rest = F.slice("s", F.lit(2), F.size("s"))  # at most ``days`` sketches
    merged = parts.withColumn("sketch", F.aggregate(rest, F.element_at("s", 1), F.kll_sketch_merge_double))
    return merged.select("day", "event_type", "rows", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{100 * q:g}") for q in quantiles])


def rolling_value_quantiles(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Summarize every day of events, then answer the week up to each day from the stored summaries."""
    store = store or new_run_store(spark, "value-summaries")
    features = feature_rows(spark, data_dir)
    store.overwrite(summarize_days(features), TABLE, ["day"])
    return rolling_quantiles(store.read(spark, TABLE, evolving=False))
