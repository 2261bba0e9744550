"""Order statistics computed without moving a column to one place.

``exact_quantile`` finds the value at a rank by narrowing a histogram: each pass is one
aggregation into at most ``buckets`` rows, and the final candidates are fetched only
once they number at most ``max_fetch``. The driver never holds more than that many
values, whatever the size of the column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(
    values: DataFrame, ranks: list[int], buckets: int = 4096, max_fetch: int = 20_000, n: int | None = None
) -> list[float]:
    """The values at the given 0-based ascending ``ranks`` of column ``x`` (no nulls).

    Each pass aggregates the rows of one window into at most ``buckets`` equal-width
    buckets. A rank that falls on the first or last row of its bucket is that bucket's
    smallest or largest value; every other rank is looked for again inside its own
    bucket, so heavily tied values far apart cannot keep a window open. A window of at
    most ``max_fetch`` rows is fetched and indexed directly.
    """
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    total = bounds["n"] if n is None else n
    if min(ranks) < 0 or max(ranks) >= total:
        raise ValueError(f"ranks {ranks} outside 0..{total - 1}")
    found: dict[int, float] = {}
    windows = [(bounds["lo"], bounds["hi"], 0, total, sorted(set(ranks)))]
    while windows:
        lo, hi, below, size, wanted = windows.pop()
        inside = values.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        if lo == hi:
            found.update((r, float(lo)) for r in wanted)
            continue
        if size <= max_fetch:
            ordered = sorted(r["x"] for r in inside.select("x").collect())
            found.update((r, float(ordered[r - below])) for r in wanted)
            continue
        width = hi / buckets - lo / buckets
        # A span too narrow to divide holds few distinct values: each is its own bucket.
        position = F.floor(F.col("x") / F.lit(width) - F.lit(lo / width)) if width > 1e-300 else F.col("x")
        hist = (
            inside.groupBy(position.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .orderBy("lo")
            .collect()
        )
        if len(hist) == 1:  # rounding put both ends into one bucket: split at the value itself
            hist = (
                inside.groupBy((F.col("x") > F.lit(lo)).alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
                .orderBy("lo")
                .collect()
            )
        for row in hist:
            own = [r for r in wanted if below <= r < below + row["c"]]
            found.update((r, float(row["lo"])) for r in own if r == below)
            found.update((r, float(row["hi"])) for r in own if r == below + row["c"] - 1)
            if rest := [r for r in own if r not in found]:
                windows.append((row["lo"], row["hi"], below, row["c"], rest))
            below += row["c"]
    return [found[r] for r in ranks]


def value_at_rank(values: DataFrame, rank: int, **kwargs) -> float:
    """The ``rank``-th smallest (0-based) of column ``x`` of ``values`` (no nulls)."""
    return values_at_ranks(values, [rank], **kwargs)[0]


def exact_quantiles(df: DataFrame, column: str, levels: Sequence[float], **kwargs) -> list[float | None]:
    """Linearly interpolated quantiles of a column (as NumPy's default method), found in one
    search; None when the column has no non-null value."""
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return [None] * len(levels)
    places = [q * (n - 1) for q in levels]
    ranks = sorted({rank for p in places for rank in (math.floor(p), math.ceil(p))})
    at = dict(zip(ranks, values_at_ranks(values, ranks, n=n, **kwargs)))
    return [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p - math.floor(p)) for p in places]


def exact_quantile(df: DataFrame, column: str, q: float, **kwargs) -> float | None:
    """One quantile as from ``exact_quantiles``."""
    return exact_quantiles(df, column, [q], **kwargs)[0]


def top_rows(df: DataFrame, n: int, key: str, tie_order: list) -> DataFrame:
    """The ``n`` rows with the largest ``key`` (ties by ``tie_order``), ascending rank.

    A plain ordered limit sends ``n`` rows from every partition to one task. So the
    cutoff key is found first (the ``n``-th largest value, by the bounded histogram
    search), and only rows at or above it are ordered.
    """
    order = [F.col(key).desc(), *tie_order]
    values = df.select(F.col(key).cast("double").alias("x")).where(F.col("x").isNotNull())
    total = values.count()
    if total <= n:
        return df.orderBy(*order).limit(n)
    cutoff = value_at_rank(values, total - n)
    return df.where(F.col(key).cast("double") >= F.lit(cutoff)).orderBy(*order).limit(n)


def grouped_values_at_ranks(
    values: DataFrame, group: str, ranks: DataFrame, buckets: int = 256, max_window: int = 20_000
) -> DataFrame:
    """Per group, the values at given 0-based ascending ranks of column ``x``.

    ``ranks`` holds ``(group, rank)`` rows. All groups narrow together: each pass is
    one aggregation of the rows still inside their group's window into ``buckets``
    buckets; the bucket holding each wanted rank is picked in Spark with a running
    count, so only one bounds row per group and rank reaches the driver. Once a window
    holds at most ``max_window`` rows, the ranks are read off with a window function
    inside that group. Returns ``(group, rank, x)``.
    """
    spark = values.sparkSession
    bounds = values.groupBy(group).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("size")
    )
    state = ranks.join(bounds, group).select(group, "rank", "lo", "hi", "size", F.lit(0).cast("long").alias("below"))
    state = state.collect()
    done: list[tuple] = []
    while True:
        active = [r for r in state if r["size"] > max_window and r["lo"] != r["hi"]]
        for r in state:
            if r["lo"] == r["hi"]:
                done.append((r[group], r["rank"], float(r["lo"])))
        small = [r for r in state if r["size"] <= max_window and r["lo"] != r["hi"]]
        if small:
            win = spark.createDataFrame(
                [(r[group], r["rank"], float(r["lo"]), float(r["hi"]), int(r["below"])) for r in small],
                f"{group} {values.schema[group].dataType.simpleString()}, rank long, lo double, hi double, below long",
            )
            inside = values.join(F.broadcast(win.select(group, "lo", "hi").distinct()), group).where(
                (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
            )
            pos = inside.withColumn(
                "_pos", F.row_number().over(Window.partitionBy(group, "lo", "hi").orderBy("x")) - 1
            )
            hits = pos.join(F.broadcast(win), [group, "lo", "hi"]).where(F.col("_pos") == F.col("rank") - F.col("below"))
            done.extend((r[group], r["rank"], float(r["x"])) for r in hits.select(group, "rank", "x").collect())
        if not active:
            break
        spec = spark.createDataFrame(
            [(r[group], r["rank"], float(r["lo"]), float(r["hi"]), int(r["below"])) for r in active],
            f"{group} {values.schema[group].dataType.simpleString()}, rank long, lo double, hi double, below long",
        )
        windows = spec.select(group, "lo", "hi").distinct()
        width = (F.col("hi") - F.col("lo")) / F.lit(buckets)
        b = F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(buckets - 1)).cast("int")
        hist = (
            values.join(F.broadcast(windows), group)
            .where((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
            .groupBy(group, "lo", "hi", b.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("blo"), F.max("x").alias("bhi"))
        )
        running = Window.partitionBy(group, "lo", "hi").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("before", F.coalesce(F.sum("c").over(running), F.lit(0)))
        chosen = spec.join(hist, [group, "lo", "hi"]).where(
            (F.col("rank") - F.col("below") >= F.col("before")) & (F.col("rank") - F.col("below") < F.col("before") + F.col("c"))
        )
        state = chosen.select(
            group, "rank", F.col("blo").alias("lo"), F.col("bhi").alias("hi"), F.col("c").alias("size"),
            (F.col("below") + F.col("before")).alias("below"),
        ).collect()
    return spark.createDataFrame(done, f"{group} {values.schema[group].dataType.simpleString()}, rank long, x double")
