"""Named tables under one root folder: the Bronze, Silver and Gold layers and the logs.

Writes go through Spark's own writers. Parquet is the default format; ``delta`` can be
named when its package is on the classpath. Appends admit new columns: readers merge
the schemas of all files, so older rows read new columns as null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reads ---------------------------------------------------------------------
    def read(self, spark: SparkSession, name: str, evolving: bool = True) -> DataFrame:
        """The table's rows. Merging the schemas of all files opens every one of them;
        ``evolving=False`` spares that for tables whose columns never change, and reads their
        schema from the files once."""
        reader = spark.read.format(self.fmt)
        if self.fmt == "parquet" and evolving:
            reader = reader.option("mergeSchema", "true")
        elif self.fmt == "parquet" and name in self._schemas:
            reader = reader.schema(self._schemas[name])
        rows = reader.load(self.path(name))
        if not evolving:
            self._schemas[name] = rows.schema
        return rows

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            self.read(spark, name).schema
            return True
        except AnalysisException:
            return False

    # -- writes --------------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's rows and schema."""
        writer = df.write.mode("overwrite").format(self.fmt)
        if self.fmt == "delta":
            writer = writer.option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace the partitions that ``df`` has rows for and leave all others untouched.
        Repeating it with the same rows changes nothing."""
        writer = df.write.mode("overwrite").format(self.fmt).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).save(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows; new columns are admitted and older rows read them as null."""
        writer = df.write.mode("append").format(self.fmt)
        if self.fmt == "delta":
            writer = writer.option("mergeSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))

    def rewrite(
        self,
        spark: SparkSession,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace a table with a transform of itself.

        A Parquet table cannot be overwritten while it is being read, so the new content is
        written beside it and takes its place by renaming. Until then, and after any failure,
        readers find the former content. That stays as ``<name>.before-<run>``; whoever owns
        the store removes it.
        """
        if self.fmt == "delta":
            self.overwrite(transform(self.read(spark, name)), name, partition_by)
            return
        run = uuid.uuid4().hex[:8]
        staging, former = f"{name}.staging-{run}", f"{name}.before-{run}"
        self.overwrite(transform(self.read(spark, name)), staging, partition_by)
        self._rename(spark, name, former)
        try:
            self._rename(spark, staging, name)
        except Exception:
            self._rename(spark, former, name)
            raise
        spark.catalog.refreshByPath(self.path(name))

    def move(self, spark: SparkSession, old: str, new: str) -> None:
        """Give a folder of this store another place in it."""
        path = spark._jvm.org.apache.hadoop.fs.Path
        parent = path(self.path(new)).getParent()
        parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(parent)
        self._rename(spark, old, new)

    def _rename(self, spark: SparkSession, old: str, new: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path
        source = path(self.path(old))
        if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, path(self.path(new))):
            raise OSError(f"could not rename table {old} to {new}")
