"""Reports over scored events. All are aggregations that Spark plans as partial plus
final aggregation; grids and bin edges come from one small aggregate and are joined
back with a broadcast of a table whose size is fixed by the parameters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import utc_date
from tidewatch.operators.scoring import predicted_label, resolve_labels


def flag_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.col("anomaly_flag").cast("int").alias("anomaly_flag")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def daily_anomaly_trend(scored: DataFrame, time: str = "timestamp") -> DataFrame:
    """Rows and anomalies per UTC date of ``time``; newest first when shown."""
    return (
        scored.groupBy(utc_date(F.col(time)).alias("day"))
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(F.col("anomaly_flag") == -1).alias("anomalies"))
        .orderBy(F.col("day").desc())
    )


def anomaly_rate_by_type_day(scored: DataFrame, time: str = "timestamp") -> DataFrame:
    return (
        scored.groupBy(utc_date(F.col(time)).alias("day"), "event_type")
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(F.col("anomaly_flag") == -1).alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("total_events"))
    )


def _finite(scored: DataFrame, column: str) -> DataFrame:
    x = F.col(column)
    return scored.select(x.cast("double").alias("x")).where(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )


def score_histogram(scored: DataFrame, column: str = "anomaly_score", bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins from min to max; the last bin also holds the maximum.
    All bins appear (empty ones with 0). A constant column gives one bin."""
    spark = scored.sparkSession
    values = _finite(scored, column)
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, row_count bigint")
    if lo == hi:
        return values.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(0).alias("bin"), F.lit(lo).alias("bin_start"), F.lit(hi).alias("bin_end"), "row_count"
        )
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("bin_end"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def score_density(scored: DataFrame, column: str = "anomaly_score", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, bandwidth ``s * n^(-1/5)``.

    Every score contributes to every grid point. Each task sums the kernel over its own
    rows with NumPy and emits one partial sum per grid point; the partial sums are then
    added up per point. No (row, point) pairs are materialised.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    spark = scored.sparkSession
    values = _finite(scored, column)
    st = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).first()
    n, s = st["n"], st["s"]
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-1 / 5)
    grid = np.linspace(st["lo"] - 3 * h, st["hi"] + 3 * h, points)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))

    def partial_sums(batches):
        total = np.zeros(points)
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype="float64")
            for start in range(0, len(x), 4096):
                chunk = x[start : start + 4096]
                total += np.exp(-(((grid[None, :] - chunk[:, None]) / h) ** 2) / 2).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "k": total})

    schema = T.StructType([T.StructField("point", T.IntegerType()), T.StructField("k", T.DoubleType())])
    from tidewatch.session import ship_package

    ship_package(spark)
    sums = values.mapInPandas(partial_sums, schema).groupBy("point").agg(F.sum("k").alias("k"))
    xs = spark.createDataFrame([(i, float(v)) for i, v in enumerate(grid)], "point int, x double")
    return xs.join(sums, "point").select("point", "x", (F.col("k") * F.lit(norm)).alias("density"))


def confusion_counts(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per (true, predicted) label; events without an outcome count as 0."""
    truth = resolve_labels(labels)
    joined = scored.select("event_id", predicted_label().alias("predicted_label")).join(truth, "event_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("true_label"), "predicted_label"
    ).agg(F.count(F.lit(1)).alias("row_count"))


def inference_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"), F.avg(predicted_label()).cast("double").alias("mean_prediction")
    )


def label_coverage(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per flag: events, those with an outcome, confirmed ones and the confirmed share."""
    truth = resolve_labels(labels)
    joined = scored.select("event_id", F.col("anomaly_flag").cast("int").alias("anomaly_flag")).join(
        truth, "event_id", "left"
    )
    return (
        joined.groupBy("anomaly_flag")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("label").alias("labeled"),
            F.count_if(F.col("label") == 1).alias("confirmed"),
        )
        .withColumn(
            "confirmed_share",
            F.when(F.col("labeled") > 0, F.col("confirmed") / F.col("labeled")).cast("double"),
        )
    )


def layer_counts(spark: SparkSession, **layers: DataFrame) -> DataFrame:
    """One row per named layer with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
