"""Where a job keeps the tables it writes.

Jobs write their layers (Bronze, Silver, Gold, logs) under a shared folder that every
executor can reach. The folder is the one the cluster names in ``spark.checkpoint.dir``;
a local session without one (a laptop or a test) gets a private folder set as its checkpoint
directory, so ``DataFrame.checkpoint()`` works there too.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.tables import TableStore


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a private one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidewatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_store(spark: SparkSession, job: str, fmt: str = "parquet") -> TableStore:
    """A fresh table folder for one run of ``job`` under the shared root."""
    run = uuid.uuid4().hex[:12]
    return TableStore(f"{shared_root(spark)}/tidewatch/{job}-{run}", fmt=fmt)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, once per context.

    Operators that run Python on executors (tree growing, scoring, model calls) pickle
    functions of this package by reference. A deployment that installs the package on
    every node needs nothing; otherwise a zip of it is distributed with ``addPyFile``,
    as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidewatch_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidewatch-pyfiles-"), "tidewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._tidewatch_shipped = True


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single time
    (a reliable checkpoint recomputes it to write its files), stores it columnar, and
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tidewatch/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
