"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are split into two halves, each with its own centroids; a pair of centroids is a
cell. A query walks the cells in order of summed distance, with a heap over the two sorted
lists of centroids, until the cells hold enough vectors; these are ranked by the exact
inner product. An extra coordinate gives all vectors the same length, so that the nearest
vector is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

BLOCK = 4096
ANSWER = "query_id long, rank int, vec_id long, score double"


@dataclass
class MultiIndex:
    centroids: tuple[np.ndarray, np.ndarray]
    longest: float  # squared length of the longest vector
    sizes: np.ndarray  # vectors per cell


def halves(x: np.ndarray, longest: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of each vector; the extra coordinate (0 for queries) joins the second."""
    cut = x.shape[1] // 2
    extra = np.zeros(len(x)) if longest is None else np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
    return x[:, :cut], np.column_stack([x[:, cut:], extra])


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def k_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    centroids = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = distances(x, centroids).argmin(1)
        n = np.bincount(own, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, own, x)
        centroids[n > 0] = total[n > 0] / n[n > 0, None]
    return centroids


def walk_cells(index: MultiIndex, near: np.ndarray, far: np.ndarray, enough: int) -> list[int]:
    """Cells in order of summed distance until they hold ``enough`` vectors. ``near`` and
    ``far``: the query's distance to every centroid of the first and second half."""
    a, b = near.argsort(), far.argsort()
    heap, seen, cells, total = [(near[a[0]] + far[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and total < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(far) + int(b[j])
        if index.sizes[cell]:
            cells.append(cell)
            total += index.sizes[cell]
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (near[a[i]] + far[b[j]], i, j))
    return cells


def needed_depth(entries: DataFrame, queries: DataFrame, index: MultiIndex, k: int, recall: float, tried: int = 256) -> int:
    """How many vectors a query must visit to meet ``recall`` of its ``k`` nearest: measured for
    ``tried`` of the queries, which are compared with every entry."""
    some = queries.orderBy(F.xxhash64("entry", F.lit(7)), "entry").limit(tried).toPandas()
    if some.empty:
        return 0
    x, names = np.array(some["v"].tolist()), some["entry"].to_numpy()

    def best(batches):
        top, cells = np.full((len(x), k), -np.inf), np.full((len(x), k), -1)
        for batch in batches:
            if len(batch):
                score = x @ np.array(batch["v"].tolist()).T
                score[names[:, None] == batch["entry"].to_numpy()] = -np.inf
                top = np.concatenate([top, score], axis=1)
                cells = np.concatenate([cells, np.broadcast_to(batch["cell"].to_numpy(), score.shape)], axis=1)
                keep = np.argpartition(-top, k - 1, axis=1)[:, :k]
                top, cells = np.take_along_axis(top, keep, 1), np.take_along_axis(cells, keep, 1)
        i, j = np.nonzero(top > -np.inf)
        yield pd.DataFrame({"query": i, "cell": cells[i, j], "score": top[i, j]})

    order = Window.partitionBy("query").orderBy(F.col("score").desc())
    true = entries.select("entry", "v", "cell").mapInPandas(best, "query int, cell int, score double")
    true = true.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("query", "cell").toPandas()
    x = x * (np.sqrt(index.longest) / np.linalg.norm(x, axis=1, keepdims=True))
    near, far = (distances(h, c) for h, c in zip(halves(x, None), index.centroids))
    depths = [np.zeros(0)]
    for query, cells in true.groupby("query")["cell"]:
        walk = (near[query][:, None] + far[query]).ravel().argsort()
        before = np.empty(len(walk), np.int64)
        before[walk] = np.cumsum(index.sizes[walk]) - index.sizes[walk]
        depths.append(before[cells.to_numpy()] + 1)
    depths = np.sort(np.concatenate(depths))
    return int(depths[min(len(depths) - 1, int(recall * len(depths)))]) if len(depths) else 0


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero, as ``vec_id``
    and ``v`` (doubles)."""
    v = F.col("embedding").cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, enough: int = 8192, centroids: int | None = None, sample: int = 20_000, recall: float = 0.95) -> DataFrame:
    """For every row that ``is_query`` (a condition on ``vec_id``) picks, its ``k`` nearest
    among the cells that it visits: ``query_id``, ``rank``,
    ``vec_id``, ``score``; ties go to the smaller ``vec_id``. Rows that repeat an id and a
    vector count once. Fewer than ``k`` others give fewer rows. Only vectors of the same
    length have an inner product, so each length has an index of its own.

    A query visits cells until they hold ``enough`` vectors, and more if a share of ``recall``
    of the true neighbours needs more; some queries are compared with all vectors to find
    that out. So directions without clusters are searched widely, at any size of the table.

    Equal vectors are one entry that keeps its smallest ids, as many as one answer can need,
    so popular vectors cost no more than others. The centroids are fitted on about
    ``sample`` vectors; every vector is indexed. Their number grows with the root of that of
    the vectors (4 to 1024 a half), so a cell holds about a block. Large cells are split into blocks."""
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = usable(vectors).dropDuplicates(["vec_id", "v"]).withColumn("entry", F.xxhash64("v"))
    rows = materialize(rows, "vectors")
    lengths = rows.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_query, 1)).alias("asked"))
    widths = [r["width"] for r in lengths.where("n > 1 AND asked > 0").orderBy("width").collect()]
    found = [_nearest_of_length(rows.where(F.size("v") == w), w, is_query, k, enough, centroids, sample, recall) for w in widths]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], ANSWER)


def _nearest_of_length(rows: DataFrame, width: int, is_query, k: int, enough: int, centroids: int | None, sample: int, recall: float) -> DataFrame:
    """``nearest_vectors`` among prepared rows whose vectors all have ``width`` numbers."""
    spark = rows.sparkSession
    # The smallest ids of each vector: first within a slice of its rows, then over all.
    ids = rows.select("entry", "vec_id")
    for keys in (["entry", F.pmod(F.xxhash64("vec_id"), F.lit(64))], ["entry"]):
        ids = ids.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("n") <= k + 1).drop("n")
    ids = ids.groupBy("entry").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = materialize(rows.groupBy("entry").agg(F.first("v").alias("v")).join(ids, "entry"), "entries")
    stats = entries.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x)).alias("longest")).first()
    longest = stats["longest"]
    centroids = centroids or int(np.clip(np.sqrt(stats["n"] / BLOCK), 4, 1024))
    picked = entries.where(F.pmod("entry", F.lit(1 << 20)) < min(1.0, sample / stats["n"]) * (1 << 20)).select("v").toPandas()
    x = np.array(picked["v"].tolist() or [[0.0] * width])
    index = MultiIndex(tuple(k_means(h, min(centroids, len(h))) for h in halves(x, longest)), longest, np.zeros(0))
    shape = tuple(len(c) for c in index.centroids)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        a, b = (distances(h, c).argmin(1) for h, c in zip(halves(np.array(v.tolist()), longest), index.centroids))
        return pd.Series(a * shape[1] + b, dtype="int32")

    entries = materialize(entries.withColumn("cell", cell_of("v")), "indexed-vectors")
    index.sizes = np.zeros(shape[0] * shape[1], np.int64)
    filled = materialize(entries.groupBy("cell").count(), "cells")
    for r in filled.toLocalIterator():
        index.sizes[r["cell"]] = r["count"]
    asked = rows.where(is_query).select("vec_id", "entry")
    queries = entries.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "v")
    enough = max(enough, needed_depth(entries, queries, index, k, recall))
    blocks = np.maximum(-(-index.sizes // BLOCK), 1)
    shared = spark.sparkContext.broadcast((index, blocks))

    def walk(batches):
        index, blocks = shared.value
        for batch in batches:
            x = np.array(batch["v"].tolist()).reshape(len(batch), -1)
            x *= np.sqrt(index.longest) / np.linalg.norm(x, axis=1, keepdims=True)
            near, far = (distances(h, c) for h, c in zip(halves(x, None), index.centroids))
            out = [(e, c, b) for e, p, q in zip(batch["entry"], near, far) for c in walk_cells(index, p, q, enough) for b in range(blocks[c])]
            yield pd.DataFrame(out, columns=["query", "cell", "block"])

    visits = materialize(queries.mapInPandas(walk, "query long, cell int, block int"), "visits")
    many = visits.groupBy("cell", "block").count().select("cell", "block", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))

    def rank(left, right):
        """The best of one block of entries for the queries that visit it."""
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "entry": [], "score": []})
        q, x, found = np.array(left["v"].tolist()), np.array(right["v"].tolist()), []
        names = right["entry"].to_numpy()
        for a in range(0, len(q), 256):
            score = q[a : a + 256] @ x.T
            if score.shape[1] > k + 1:
                floor = np.partition(score, -k - 1, axis=1)[:, -k - 1 : -k]
                i, j = np.nonzero(score >= floor - 1e-9)
            else:
                i, j = np.indices(score.shape).reshape(2, -1)
            found.append(pd.DataFrame({"query": left["query"].to_numpy()[a + i], "entry": names[j], "score": score[i, j]}))
        return pd.concat(found)

    # Both sides of a visited block are dealt out alike; a block that many queries visit
    # is copied once per part of them.
    left = visits.join(many, ["cell", "block"]).withColumn("part", F.pmod(F.xxhash64("query"), "parts").cast("int")).join(queries.withColumnRenamed("entry", "query"), "query")
    split = F.broadcast(filled.select("cell", F.ceil(F.col("count") / BLOCK).alias("of")))  # one row a cell
    right = entries.join(split, "cell").withColumn("block", F.pmod(F.xxhash64("entry", F.lit(1)), "of").cast("int")).join(many, ["cell", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = ["cell", "block", "part"]
    left = left.select(*[F.col(c).alias(c) for c in (*keys, "query", "v")])
    right = right.select(*[F.col(c).alias(c) for c in (*keys, "entry", "v")])
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(rank, "query long, entry long, score double")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "first")
    best = best.join(entries.select("entry", F.col("ids")[0].alias("first"), "ids"), "entry").withColumn("n", F.row_number().over(order)).where(F.col("n") <= 2 * k + 2)
    lists = best.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("found"))

    def answer(batches):
        for batch in batches:
            out = []
            for query, found in zip(batch["vec_id"], batch["found"]):
                flat = sorted((-f["score"], i) for f in found for i in f["ids"] if i != query)
                out += [(query, n, i, -s) for n, (s, i) in enumerate(flat[:k], 1)]
            yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    return asked.join(lists, asked["entry"] == lists["query"]).select("vec_id", "found").mapInPandas(answer, ANSWER)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every stored vector whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
