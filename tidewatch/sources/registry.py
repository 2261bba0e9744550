"""A model registry kept as two tables: ``model_registry`` (one row per version with its
settings and training row count) and ``forest_nodes`` (the node rows of every version).
A forest is addressed by name and version; registering takes the next free version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.forest import Forest, ForestSettings
from tidewatch.sources.tables import TableStore

REGISTRY = "model_registry"
NODES = "forest_nodes"


def next_version(spark: SparkSession, store: TableStore, name: str) -> int:
    if not store.exists(spark, REGISTRY):
        return 1
    top = store.read(spark, REGISTRY).where(F.col("model_name") == name).agg(F.max("model_version")).first()[0]
    return 1 if top is None else int(top) + 1


def register_forest(spark: SparkSession, store: TableStore, name: str, forest: Forest) -> int:
    """Store the forest under ``name`` and a new version; returns the version."""
    version = next_version(spark, store, name)
    s = forest.settings
    entry = spark.createDataFrame(
        [(name, version, s.trees, s.max_samples, forest.sample_size, float(s.contamination), s.seed,
          forest.training_rows, float(forest.offset), dt.datetime.now(dt.timezone.utc))],
        "model_name string, model_version int, trees int, max_samples int, sample_size int, "
        "contamination double, seed int, training_rows long, offset double, registered_at timestamp",
    )
    nodes = forest.nodes.select(
        F.lit(name).alias("model_name"),
        F.lit(version).alias("model_version"),
        "tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child", "leaf_size",
        F.lit(float(forest.offset)).alias("offset"),
    )
    store.append(nodes, NODES)
    store.append(entry, REGISTRY)
    return version


def load_forest(spark: SparkSession, store: TableStore, name: str, version: int) -> Forest:
    entry = (
        store.read(spark, REGISTRY)
        .where((F.col("model_name") == name) & (F.col("model_version") == version))
        .first()
    )
    if entry is None:
        raise KeyError(f"no forest {name} version {version}")
    nodes = store.read(spark, NODES).where(
        (F.col("model_name") == name) & (F.col("model_version") == version)
    )
    settings = ForestSettings(entry["trees"], entry["max_samples"], entry["contamination"], entry["seed"])
    return Forest(nodes, entry["sample_size"], entry["offset"], entry["training_rows"], settings)


def read_nodes(spark: SparkSession, store: TableStore, name: str, version: int):
    """The registered node rows with the output columns of a fitted forest."""
    return store.read(spark, NODES).where(
        (F.col("model_name") == name) & (F.col("model_version") == version)
    ).select(
        "model_name", "model_version", "tree_id", "node_id", "depth", "feature", "threshold",
        "left_child", "right_child", "leaf_size", "offset",
    )
