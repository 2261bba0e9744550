"""Python workers that handle whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewatch.session import ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package and bound the batches that Python workers receive.

    Batches are otherwise counted in rows, and ten thousand long texts do not fit beside a
    task. A session that names its own ``spark.sql.execution.arrow.maxBytesPerBatch`` keeps it.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")
