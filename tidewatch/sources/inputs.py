"""Readers for the raw inputs: landed topic records, knowledge files, model reply logs,
analyst questions, investigation labels and stored embeddings.

Each input is one Parquet dataset named after the table inside a data folder. Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Folder and options for reading an input as a file stream.

    A dataset stored as a folder of files is streamed from that folder; a dataset
    stored as one file is streamed from its parent folder, filtered to that file name
    (the file source only streams folders).
    """
    path = table_path(data_dir, name)
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
            return path, {}
    return data_dir.rstrip("/"), {"pathGlobFilter": f"{name}.parquet"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread_thin_input(spark.read.parquet(table_path(data_dir, name)), SPREAD_KEYS.get(name))


# Cheap, well-spread columns to hash when a thin input is spread over more tasks.
SPREAD_KEYS = {
    "event_messages": ["kafka_partition", "kafka_offset"],
    "knowledge_files": ["path"],
    "model_replies": ["request_id"],
    "operator_questions": ["question_id"],
    "event_labels": ["event_id", "labeled_at"],
    "embeddings": ["vec_id"],
}


def spread_thin_input(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan over the number of tasks that ``spark.tidewatch.inputTasks`` names.

    Decoding, chunking and validation are CPU-bound, and a dataset stored as one row group
    is read by a single task. A job that reads such a file sets this; rows are then
    hash-partitioned on cheap ``keys`` (a round-robin exchange would first sort every row to
    stay deterministic on retry). Unset, as for any table of many files, nothing is
    shuffled.
    """
    tasks = int(df.sparkSession.conf.get("spark.tidewatch.inputTasks", "0"))
    if not tasks:
        return df
    present = [k for k in (keys or []) if k in df.columns]
    return df.repartition(tasks, *present)


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_messages")


def knowledge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "knowledge_files")


def document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` with the columns of ``knowledge_files``; ``path`` starts
    below the folder and ``content`` is read as UTF-8.

    Spark lists empty files but reads none of them. They are added from the list, without
    ``modified_at``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Spark plans a task for every few dozen small files; a task takes many of them here.
    few = files.coalesce(8 * spark.sparkContext.defaultParallelism)
    read = few.select(
        F.substring("path", len(root.toString()) + 2, 1 << 30).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("content"),
    )
    start = len(root.toUri().getPath()) + 1
    listed = spark.createDataFrame([(unquote(urlparse(file).path)[start:],) for file in files.inputFiles()], "path string")
    empty = listed.join(read.select("path"), "path", "left_anti")
    return read.unionByName(empty.withColumns({"size_bytes": F.lit(0).cast("long"), "content": F.lit("")}), allowMissingColumns=True)


def model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_replies")


def operator_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "operator_questions")


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_labels")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "embeddings")
