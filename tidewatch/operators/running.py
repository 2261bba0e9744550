"""Running totals and running maxima over time, also for keys that hold much of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(
    rows: DataFrame, keys: list[str], time: str, order: list[Column], value: Column, out: str,
    aggregate: Callable[[str], Column], merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """``rows`` with ``out``: ``value`` aggregated over the rows of equal ``keys`` (null equals
    null) up to and including the own one, by ``order``, which must begin with ``time``.

    No task sorts more than one hour of a key. What came before that hour is aggregated per
    hour first, and ``merge`` adds it (null in a key's first hour).
    """
    hourly = rows.withColumn("_hour", F.date_trunc("hour", F.col(time))).withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*keys, "_hour").agg(aggregate("_value").alias("_value"))
    before = hours.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "_hour"]], aggregate("_value").over(earlier).alias("_before"))
    within = Window.partitionBy(*keys, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.lit(True)
    for k in [*keys, "_hour"]:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    joined = hourly.withColumn("_within", aggregate("_value").over(within)).join(before, same)
    return joined.select(*[rows[c] for c in rows.columns], merge(F.col("_before"), F.col("_within")).alias(out))
