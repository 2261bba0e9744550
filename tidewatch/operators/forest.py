"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied on Spark.

Fitting
    The ``trees * m`` rows (``m = min(max_samples, n)``) with the smallest seeded hash
    are taken in one bounded top-k pass. Tree ``t`` takes the ``m`` consecutive hash
    positions from ``t * m``, wrapping when the table is smaller, so no tree repeats a
    row. Trees are grown in parallel, one ``applyInPandas`` group each (at most ``m``
    rows), with a random stream seeded by ``(seed, tree)``: results do not depend on
    partitioning. Each tree has at most ``2^(limit+1) - 1`` nodes, so the whole forest
    is bounded by the settings, never by the data.

Scoring
    The node table is broadcast and every row is routed through all trees at once with
    NumPy inside ``mapInPandas`` (Arrow batches). Path length is leaf depth plus
    ``c(leaf size)``; ``raw = -2^(-mean path / c(m))``. The offset is the interpolated
    ``contamination`` quantile of ``raw`` over the training rows, and
    ``anomaly_score = raw - offset`` flags a row (-1) when negative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.stats import exact_quantile
from tidewatch.session import materialize, ship_package

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_size", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_samples: int = 256
    contamination: float = 0.1
    seed: int = 42


@dataclass
class Forest:
    """A fitted forest: its node rows (a small DataFrame) and scalar settings."""

    nodes: DataFrame
    sample_size: int
    offset: float
    training_rows: int
    settings: ForestSettings
    training_scores: DataFrame | None = None  # the training rows with their ``raw_score``


def average_path_length(k: np.ndarray | float) -> np.ndarray:
    """``c(k)``: expected path length of an unsuccessful search in a BST of k items."""
    k = np.asarray(k, dtype="float64")
    out = np.zeros_like(k)
    out = np.where(k == 2, 1.0, out)
    big = k > 2
    safe = np.where(big, k, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def depth_limit(m: int) -> int:
    return int(math.ceil(math.log2(max(m, 2))))


# -- fitting ----------------------------------------------------------------------------
def _grow_trees(x: np.ndarray, tree_of_row: np.ndarray, rngs: list, limit: int) -> pd.DataFrame:
    """Grow several isolation trees at once, one depth at a time.

    ``x`` holds the sample rows of all trees (n x features) and ``tree_of_row`` their
    tree (0 .. len(rngs) - 1). At each depth every node of every tree is split with a
    few vectorised operations; tree ``j`` draws its random feature choices and
    thresholds from ``rngs[j]`` in breadth-first node order, so a tree does not depend
    on which other trees it is grown with. Returns one row per node with local ids
    assigned breadth first.
    """
    n_feat = x.shape[1]
    span = 1 << (limit + 2)
    node_of_row = tree_of_row.astype(np.int64) * span
    active = np.ones(len(x), dtype=bool)
    next_id = np.ones(len(rngs), dtype=np.int64)
    out = {k: [] for k in ("tree", "node", "depth", "feature", "threshold", "left", "right", "leaf_size")}

    def emit(tree, node, depth, feature, threshold, left, right, leaf_size):
        for key, val in zip(out, (tree, node, depth, feature, threshold, left, right, leaf_size)):
            out[key].append(val)

    for depth in range(limit + 1):
        rows = np.flatnonzero(active)
        if len(rows) == 0:
            break
        keys = node_of_row[rows]
        order = np.argsort(keys, kind="stable")
        rows, keys = rows[order], keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        level_keys = keys[starts]
        counts = np.diff(np.r_[starts, len(rows)])
        lo = np.minimum.reduceat(x[rows], starts, axis=0)
        hi = np.maximum.reduceat(x[rows], starts, axis=0)
        varying = lo < hi
        splits = (counts > 1) & varying.any(axis=1) & (depth < limit)
        leaf_keys = level_keys[~splits]
        nan = np.full(len(leaf_keys), np.nan)
        emit(leaf_keys // span, leaf_keys % span, np.full(len(leaf_keys), depth), nan, nan, nan, nan, counts[~splits])
        s_keys = level_keys[splits]
        if len(s_keys) == 0:
            active[:] = False
            break
        s_tree = s_keys // span
        seg = np.flatnonzero(np.r_[True, s_tree[1:] != s_tree[:-1]])
        seg_end = np.r_[seg[1:], len(s_keys)]
        pick = np.empty(len(s_keys), dtype=np.int64)
        u = np.empty(len(s_keys))
        left = np.empty(len(s_keys), dtype=np.int64)
        for a, b in zip(seg, seg_end):
            tr = s_tree[a]
            pick[a:b] = rngs[tr].randint(0, n_feat, size=b - a)
            u[a:b] = rngs[tr].uniform(size=b - a)
            left[a:b] = next_id[tr] + 2 * np.arange(b - a)
            next_id[tr] += 2 * (b - a)
        vary = varying[splits]
        feat = np.where(vary.sum(axis=1) == n_feat, pick, np.argmax(vary, axis=1))
        lo_f = lo[splits][np.arange(len(s_keys)), feat]
        hi_f = hi[splits][np.arange(len(s_keys)), feat]
        with np.errstate(invalid="ignore", over="ignore"):
            thr = lo_f + u * (hi_f - lo_f)
        for i in np.flatnonzero(~((lo_f < thr) & (thr <= hi_f))):
            # The draw fell on the minimum or the range is infinite: split just above it.
            col = x[node_of_row == s_keys[i], feat[i]]
            thr[i] = np.min(col[col > lo_f[i]])
        emit(s_tree, s_keys % span, np.full(len(s_keys), depth), feat, thr, left, left + 1, np.full(len(s_keys), np.nan))
        # Route the rows of split nodes to their children; rows of leaves stop.
        pos = np.searchsorted(s_keys, node_of_row[rows])
        pos = np.minimum(pos, len(s_keys) - 1)
        moving = s_keys[pos] == node_of_row[rows]
        r, k = rows[moving], pos[moving]
        go_left = x[r, feat[k]] < thr[k]
        node_of_row[r] = s_tree[k] * span + np.where(go_left, left[k], left[k] + 1)
        active[rows[~moving]] = False
    frame = pd.DataFrame({k: np.concatenate(v) if v else np.array([]) for k, v in out.items()})
    return frame


TREES_PER_GROUP = 10
_NODE_COLUMNS = ["tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child", "leaf_size"]


def _tree_builder(seed: int, limit_of, group_cols: list[str]):
    """A grouped-map function growing every tree of its group (a block of trees).

    ``limit_of(group_row)`` gives the depth limit for the group. Each tree's random
    stream is seeded by ``(seed, tree_id)``, and its rows are ordered by sample
    position, so the result does not depend on how rows arrive.
    """

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        limit = limit_of(pdf.iloc[0])
        pdf = pdf.sort_values(["tree_id", "pos"], kind="stable")
        tree_ids = np.unique(pdf["tree_id"].to_numpy())
        local = np.searchsorted(tree_ids, pdf["tree_id"].to_numpy())
        rngs = [np.random.RandomState((seed * 1_000_003 + int(t)) % (2**32)) for t in tree_ids]
        x = pdf[["f0", "f1"]].to_numpy(dtype="float64")
        grown = _grow_trees(x, local, rngs, limit)
        out = pd.DataFrame(
            {
                "tree_id": tree_ids[grown["tree"].to_numpy(dtype="int64")].astype("int32"),
                "node_id": grown["node"].to_numpy(dtype="int64").astype("int32"),
                "depth": grown["depth"].to_numpy(dtype="int64").astype("int32"),
                "feature": pd.array(grown["feature"], dtype="Float64").astype("Int32"),
                "threshold": pd.array(grown["threshold"], dtype="Float64"),
                "left_child": pd.array(grown["left"], dtype="Float64").astype("Int32"),
                "right_child": pd.array(grown["right"], dtype="Float64").astype("Int32"),
                "leaf_size": pd.array(grown["leaf_size"], dtype="Float64").astype("Int32"),
            }
        )
        for c in reversed(group_cols):
            out.insert(0, c, pdf[c].iloc[0])
        return out

    return build


def smallest_hash_rows(keyed: DataFrame, params: DataFrame, group_cols: list[str], tie_cols: list[str]) -> DataFrame:
    """Per group, the ``take`` rows with the smallest hash ``h``, with 0-based ``pos``.

    ``params`` holds ``group_cols``, ``n`` (rows in the group) and ``take``. A row
    passes a pre-filter when its hash lies in the lowest fraction ``p`` of the hash
    range, with ``p`` set so about twice ``take`` rows pass; the prefix by hash is kept
    exactly, and only those candidates are ranked. A group that falls short (vanishingly
    rare) is retried with a doubled fraction.
    """
    u = F.col("h").cast("double") / F.lit(2.0**64) + F.lit(0.5)
    boost = 1.0
    while True:
        frac = params.select(
            *group_cols, "take", F.least(F.lit(1.0), (F.col("take") * 2 + 64) * F.lit(boost) / F.col("n")).alias("p")
        )
        cand = keyed.join(F.broadcast(frac), group_cols).where(u < F.col("p"))
        from pyspark.sql import Window

        w = Window.partitionBy(*group_cols).orderBy("h", *tie_cols)
        ranked = cand.select("*", (F.row_number().over(w) - 1).alias("pos")).where(F.col("pos") < F.col("take"))
        ranked = materialize(ranked)
        if params.where(F.col("take") * 2 + 64 < F.col("n") / F.lit(boost)).isEmpty():
            # Every group kept all of its rows, so none can fall short.
            return ranked.drop("take", "p")
        got = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("got"))
        short = params.join(got, group_cols, "left").where(F.coalesce(F.col("got"), F.lit(0)) < F.col("take")).count()
        if short == 0:
            return ranked.drop("take", "p")
        boost *= 2.0


def nested_samples(features: DataFrame, choices: Sequence[ForestSettings], n: int) -> dict[int, tuple[DataFrame, int]]:
    """For each of several sample sizes, by ``max_samples``, the rows assigned to trees,
    ``(tree_id, pos, f0, f1)``, and their number ``m`` per tree.

    Sampling keys hash every column of the row with the seed, so the draw depends only on
    the data and the seed. The rows are picked once; smaller samples are its first rows.
    The choices differ in nothing but the sample size.
    """
    trees, seed, spark = choices[0].trees, choices[0].seed, features.sparkSession
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in features.columns])
    keyed = features.select(
        F.lit(0).alias("_g"), key.alias("h"), F.col("value").alias("f0"), F.col("timestamp_unix").cast("double").alias("f1")
    )
    most = min(trees * max(s.max_samples for s in choices), trees * n, n)
    params = spark.createDataFrame([(0, n, most)], "_g int, n long, take long")
    picked = smallest_hash_rows(keyed, params, ["_g"], ["f0", "f1"]).select("pos", "f0", "f1")
    out = {}
    for settings in choices:
        m = min(settings.max_samples, n)
        take = min(trees * m, n)
        slots = spark.range(trees * m).select((F.col("id") / m).cast("int").alias("tree_id"), (F.col("id") % take).alias("pos"))
        # Both sides hold at most trees * max_samples rows.
        out[settings.max_samples] = slots.join(F.broadcast(picked), "pos"), m
    return out


def tree_samples(features: DataFrame, settings: ForestSettings, n: int) -> tuple[DataFrame, int]:
    """The rows assigned to the trees of one forest, as from ``nested_samples``."""
    return nested_samples(features, [settings], n)[settings.max_samples]


def grow_trees(samples: DataFrame, settings: ForestSettings, m: int, group_cols: list[str] = ()) -> DataFrame:
    """Node rows of every tree, grown in parallel, ``TREES_PER_GROUP`` trees per group."""
    ship_package(samples.sparkSession)
    group_cols = list(group_cols)
    schema = T.StructType([samples.schema[c] for c in group_cols] + NODE_SCHEMA.fields)
    limit = depth_limit(m)
    blocks = samples.withColumn("_block", (F.col("tree_id") / TREES_PER_GROUP).cast("int"))
    return blocks.groupBy(*group_cols, "_block").applyInPandas(
        _tree_builder(settings.seed, lambda _row: limit, group_cols), schema
    )


# -- scoring ----------------------------------------------------------------------------
class _PackedForest:
    """Node arrays shaped ``[tree, node]`` for vectorised routing, built from a pandas
    frame of node rows."""

    def __init__(self, nodes: pd.DataFrame, trees: int):
        t = nodes["tree_id"].to_numpy(dtype="int64")
        i = nodes["node_id"].to_numpy(dtype="int64")
        depth = nodes["depth"].to_numpy(dtype="float64")
        leaf = nodes["leaf_size"].notna().to_numpy()
        size = int(i.max()) + 1 if len(i) else 1
        self.trees = trees
        self.feature = np.zeros((trees, size), dtype="int64")
        self.threshold = np.zeros((trees, size), dtype="float64")
        self.left = np.full((trees, size), -1, dtype="int64")
        self.right = np.full((trees, size), -1, dtype="int64")
        self.path = np.zeros((trees, size), dtype="float64")
        inner = ~leaf
        self.feature[t[inner], i[inner]] = nodes["feature"].to_numpy()[inner].astype("int64")
        self.threshold[t[inner], i[inner]] = nodes["threshold"].to_numpy()[inner].astype("float64")
        self.left[t[inner], i[inner]] = nodes["left_child"].to_numpy()[inner].astype("int64")
        self.right[t[inner], i[inner]] = nodes["right_child"].to_numpy()[inner].astype("int64")
        sizes = nodes["leaf_size"].to_numpy()[leaf].astype("float64")
        self.path[t[leaf], i[leaf]] = depth[leaf] + average_path_length(sizes)
        self.max_depth = int(depth.max()) if len(depth) else 0

    def mean_path(self, x: np.ndarray) -> np.ndarray:
        n = len(x)
        total = np.zeros(n, dtype="float64")
        rows = np.arange(n)
        for t in range(self.trees):
            node = np.zeros(n, dtype="int64")
            for _ in range(self.max_depth):
                left = self.left[t, node]
                inner = left >= 0
                if not inner.any():
                    break
                go_left = x[rows, self.feature[t, node]] < self.threshold[t, node]
                node = np.where(inner, np.where(go_left, left, self.right[t, node]), node)
            total += self.path[t, node]
        return total / self.trees


def raw_of_paths(forest: _PackedForest, x: np.ndarray, m: int) -> np.ndarray:
    """``-2^(-mean path / c(m))`` for each row, or -0.5 when ``m = 1``."""
    if m <= 1:
        return np.full(len(x), -0.5)
    return -np.power(2.0, -forest.mean_path(x) / float(average_path_length(m)))


def raw_under_all(features: DataFrame, scorers: dict[str, ForestScorer]) -> DataFrame:
    """Append the raw scores under several forests in one pass, a column for each."""
    forests = {name: (s.packed, s.m) for name, s in scorers.items()}
    schema = T.StructType(features.schema.fields + [T.StructField(name, T.DoubleType()) for name in forests])

    def score(batches):
        for pdf in batches:
            x = np.column_stack([pdf["value"].to_numpy(dtype="float64"), pdf["timestamp_unix"].to_numpy(dtype="float64")])
            yield pdf.assign(**{name: raw_of_paths(packed.value, x, m) for name, (packed, m) in forests.items()})

    return features.mapInPandas(score, schema)


class ForestScorer:
    """Routes rows through a forest whose node table was collected and broadcast once;
    reuse one scorer for many DataFrames (micro-batches, slices) of the same forest.

    The node table is bounded by the forest settings (at most trees x 511 rows).
    """

    def __init__(self, spark: SparkSession, nodes: DataFrame, m: int, trees: int):
        ship_package(spark)
        self.m = m
        frame = nodes.select("tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child", "leaf_size")
        self.packed = spark.sparkContext.broadcast(_PackedForest(frame.toPandas(), trees))

    def raw(self, features: DataFrame, out: str = "raw_score") -> DataFrame:
        """Append the raw score as the column ``out``."""
        return raw_under_all(features, {out: self})


def raw_scores(features: DataFrame, nodes: DataFrame, m: int, trees: int, out: str = "raw_score") -> DataFrame:
    """Append the raw score of each row under the forest of ``nodes``."""
    return ForestScorer(features.sparkSession, nodes, m, trees).raw(features, out)


def fit_forest(features: DataFrame, settings: ForestSettings = ForestSettings(), materialize_input: bool = True) -> Forest:
    """Fit on ``features`` (``value``, ``timestamp_unix``); raises on empty input.

    The input is read three times (count, sampling, offset scoring); it is written
    once unless the caller has already materialised it. The node table and the raw
    training scores are written once as well; the latter keep all columns, so whoever wants
    the training rows scored need not send them through the forest again.
    """
    if materialize_input:
        features = materialize(features, "forest-input")
    n = features.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    samples, m = tree_samples(features.select(*[c for c in ("event_id", "value", "timestamp_unix") if c in features.columns]), settings, n)
    nodes = materialize(grow_trees(samples, settings, m), "forest-nodes")
    raw = materialize(raw_scores(features, nodes, m, settings.trees), "forest-raw")
    offset = exact_quantile(raw, "raw_score", settings.contamination)
    return Forest(nodes=nodes, sample_size=m, offset=float(offset), training_rows=n, settings=settings, training_scores=raw)


def above_offset(raw: DataFrame, offset: float, column: str = "raw_score") -> DataFrame:
    """``anomaly_score = raw - offset`` and ``anomaly_flag`` (-1 anomaly, 1 normal) in place of
    the raw score."""
    s = F.col(column) - F.lit(offset)
    flag = F.when(s < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    return raw.withColumns({"anomaly_score": s, "anomaly_flag": flag}).drop(column)


def score(features: DataFrame, forest: Forest, scorer: ForestScorer | None = None) -> DataFrame:
    """The rows with ``anomaly_score`` and ``anomaly_flag`` under a fitted forest."""
    scorer = scorer or ForestScorer(features.sparkSession, forest.nodes, forest.sample_size, forest.settings.trees)
    return above_offset(scorer.raw(features, "_raw"), forest.offset, "_raw")
