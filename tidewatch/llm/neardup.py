"""Near-duplicate documents by order min-hashing and alignment.

Runs of five words, numbered when they recur in a text, are hashed under several seeds.
Under each seed the two smallest are kept in the order of the text, so two texts agree
where they have the same passages in the same order. Texts that agree under a seed become
candidates; a banded alignment of their runs of words decides. Groups are the connected
components of what it accepts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.components import connected_components
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

SHINGLE = 5
SKETCHES = 16
SIMILARITY = 0.8
BLOCK = 512  # texts that are compared with each other in one piece


def labelled(shingles: np.ndarray) -> np.ndarray:
    """The hashes, each changed by how often the same one came before."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    count = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    out = np.empty_like(shingles)
    out[order] = ta.mix(ordered + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def order_sketches(shingles: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """Per seed, one number for the two smallest labelled shingles in text order."""
    seeds = ta.mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    values = labelled(shingles)
    mixed = (values[None] * seeds[:, None]) ^ (values[None] >> np.uint64(29))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    if len(values) == 1:
        return ta.mix(values[[0] * sketches] + seeds)
    two = np.sort(np.argpartition(mixed, 1, axis=1)[:, :2], axis=1)
    return ta.mix(values[two[:, 0]] * np.uint64(3) + ta.mix(values[two[:, 1]]) + seeds)


def shingles_of(texts: list[str], width: int = SHINGLE) -> list[np.ndarray]:
    """Hashes of every run of ``width`` words (lower case, letters and digits only) in text
    order; of all words if there are fewer; none for a text without words."""
    out = []
    for a, b in ta.blocks(texts):
        hashes, owner, _, _, first = ta.words_of([t.lower() for t in texts[a:b]], "alnum")
        at, windows = ta.window_hashes(hashes, owner, width)
        cuts = np.searchsorted(at, first)
        for i in range(b - a):
            own = windows[cuts[i] : cuts[i + 1]]
            if not len(own) and first[i] < first[i + 1]:
                own = ta.run_hashes(hashes, first[i : i + 1], first[i + 1 : i + 2])
            out.append(own)
    return out


def within_distance(pairs: list[tuple[np.ndarray, np.ndarray]], limits: np.ndarray, lanes: int = 1 << 16) -> np.ndarray:
    """Whether the edit distance of each pair of sequences is at most its limit.

    Elements that only one side has bound the distance from below and settle most unlike
    pairs. A narrow band around the diagonal gives an upper bound, which settles most like
    ones. The rest gets the band that no alignment within the limit can leave. Pairs of like
    length are aligned side by side in one array."""
    out, left, wide = np.zeros(len(pairs), bool), [], []
    apart = np.array([abs(len(a) - len(b)) for a, b in pairs], int)
    for i, (a, b) in enumerate(pairs):
        if len(a) == len(b) and (a == b).all():
            out[i] = True
        elif apart[i] <= limits[i]:
            both = np.sort(np.concatenate([labelled(a), labelled(b)]))
            if max(len(a), len(b)) - (both[1:] == both[:-1]).sum() <= limits[i]:
                left.append(i)
    # Leaving the band takes one more insertion than its width, and as many back.
    needed = (limits + apart) // 2 + 1
    for narrow in (True, False):
        left.sort(key=lambda i: len(pairs[i][0]))
        start = 0
        while start < len(left):
            band = 8 if narrow else int(needed[left[start]])
            group = left[start : start + max(1, lanes // (2 * band + 1))]
            start += len(group)
            band = 8 if narrow else int(needed[group].max())
            near = _banded([pairs[i] for i in group], band) <= limits[group]
            out[np.array(group)[near]] = True
            wide += [i for i, ok in zip(group, near) if not ok and needed[i] > band]
        left, wide = wide, []
    return out


def _banded(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Lengths of the best alignments that stay within ``band`` of the diagonal. Column ``k`` of the state
    stands for the cell ``k - band`` right of the diagonal."""
    n = np.array([len(a) for a, _ in pairs])
    m = np.array([len(b) for _, b in pairs])
    rows = int(n.max(initial=0))
    a = np.zeros((len(pairs), rows), np.uint64)
    b = np.ones((len(pairs), rows + 2 * band + 2), np.uint64)
    for i, (x, y) in enumerate(pairs):
        a[i, : len(x)] = x
        y = y[: rows + band + 1]
        b[i, band : band + len(y)] = y
    k = np.arange(-band, band + 1)
    far = 1 << 28
    state = np.where(k >= 0, k, far).astype(np.int32)[None].repeat(len(pairs), 0)
    out = np.full(len(pairs), far)
    inside = np.abs(m - n) <= band
    for i in range(rows + 1):
        if i:
            change = state + (b[:, i - 1 : i + 2 * band] != a[:, i - 1 : i])
            change[:, :-1] = np.minimum(change[:, :-1], state[:, 1:] + 1)
            if i < band:
                change[:, : band - i] = far
            state = np.minimum.accumulate(change - k, axis=1) + k
        done = np.flatnonzero((n == i) & inside)
        out[done] = state[done, m[done] - i + band]
    return out


def joining_links(texts: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between components ``a`` and ``b`` that join texts of one set (``seed`` says under which
    seed they agree). Each text is compared with all others that are not yet joined to it; pairs that agree under an
    earlier seed belong to that seed's set. If the rows come from two blocks, only pairs across them count.

    Texts that share most with the others go first, since they join many at once."""
    runs = [np.frombuffer(r, np.uint32).astype(np.uint64) for r in texts["runs"]]
    sizes = np.array([len(r) for r in runs])
    starts = np.append(0, np.cumsum(sizes))
    codes = np.unique(np.concatenate([labelled(r) for r in runs]), return_inverse=True)[1]
    sketches, seed = np.array(texts["s"].tolist()), int(texts["seed"].iloc[0])
    component = texts["component"].to_numpy()
    joined, block = component.copy(), texts["block"].to_numpy()
    across = len(np.unique(block)) > 1
    shared = np.add.reduceat(np.bincount(codes)[codes], starts[:-1]) / sizes
    left, mark, out = np.ones(len(texts), bool), np.zeros(codes.max() + 1, bool), []
    for i in np.argsort(-shared, kind="stable"):
        left[i] = False
        open_ = left & (joined != joined[i]) & ~(sketches[:, :seed] == sketches[i, :seed]).any(1)
        if across:
            open_ &= block != block[i]
        if not open_.any():
            continue
        own = codes[starts[i] : starts[i + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[codes], starts[:-1], dtype=np.int64)
        mark[own] = False
        longer = np.maximum(sizes, sizes[i])
        limits = ((1 - similarity) * longer + 1e-9).astype(int)
        at = np.flatnonzero(open_ & (longer - common <= limits))
        for j in at[within_distance([(runs[i], runs[j]) for j in at], limits[at])]:
            if joined[j] != joined[i]:
                joined[joined == joined[j]] = joined[i]
                out.append((component[i], component[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def join_components(nodes: DataFrame, runs: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """``components`` (``node``, ``component``) after all pairs of texts that agree under a seed and lie
    in different components are compared. ``nodes`` has the sketches ``s`` of each ``node``.

    Sets within one component need nothing more, nor do sets with the same texts as one of an earlier
    seed, which compares all their pairs. In the others, components that fill a block are split into
    blocks of their own, which are not paired with each other."""
    members = nodes.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.posexplode("s").alias("seed", "x"))
    members = members.select("node", "component", "seed", F.xxhash64("x", "seed").alias("key"))
    sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.min("seed").alias("seed"), F.bit_xor(F.xxhash64("node")).alias("texts"))
    # Both texts of a set of two have been compared.
    small = F.sum(F.when(F.col("n") < BLOCK, F.col("n"))).alias("small")
    sets = sizes.groupBy("key").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("parts"), small, F.min("seed").alias("seed"), F.bit_xor("texts").alias("texts"))
    sets = sets.where("all > 2 AND parts > 1").groupBy("texts", "all").agg(F.min(F.struct("seed", "key", "small")).alias("s")).select("s.key", "s.small")
    large = F.col("n") >= BLOCK
    sizes = sizes.join(sets, "key").select("key", "component", F.when(large, F.col("component")).alias("whole"), F.ceil(F.when(large, F.col("n")).otherwise(F.col("small")) / BLOCK).alias("of"))
    dealt = F.pmod(F.xxhash64(F.when(F.col("whole").isNull(), F.col("component")).otherwise(F.col("node"))), F.col("of"))
    members = members.join(sizes, ["key", "component"]).withColumn("block", F.xxhash64(F.col("whole").isNull(), "whole", dealt))
    members = materialize(members.select("key", "seed", "node", "component", "whole", "block"), "open-sets")
    blocks = members.select("key", "block", "whole").distinct()
    other = blocks.select("key", F.col("block").alias("b"), F.col("whole").alias("other"))
    meetings = blocks.join(other, "key").where("block <= b AND (whole IS NULL OR other IS NULL OR whole != other)")
    meetings = meetings.select("key", F.col("block").alias("a"), "b", F.explode(F.array_distinct(F.array("block", "b"))).alias("block"))
    texts = members.drop("whole").join(meetings, ["key", "block"]).join(runs, "node").join(nodes, "node")
    links = texts.groupBy("key", "a", "b").applyInPandas(lambda rows: joining_links(rows, similarity), "a long, b long")
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    all_nodes = nodes.select("node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return all_nodes.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``group_id`` for every row.

    ``group_id`` is the smallest ``doc_id`` of the texts that links join, directly or over
    others. A link joins two texts whose sequences of five-word runs have an edit distance
    of at most ``1 - similarity`` of the longer one. Texts with equal words are one node, so
    copies are never paired. Texts without words and rows without id stand alone.

    Within a set of texts that agree under a seed, each is first compared with one of them;
    finer sets, which agree under two seeds, are compared with another one. That joins most
    copies at two comparisons a text. Then all pairs of a set that are not joined yet are
    compared, so a link is missed only if its texts agree under no seed."""
    spark = docs.sparkSession
    prepare_workers(spark)

    def sketch(batches):
        for batch in batches:
            runs = shingles_of([t or "" for t in batch["text"]])
            batch["node"] = [int(ta.run_hashes(r, np.array([0]), np.array([len(r)])).view(np.int64)[0]) if len(r) else None for r in runs]
            batch["node"] = batch["node"].astype("Int64")
            batch["sketches"] = [order_sketches(r).view(np.int64) if len(r) else None for r in runs]
            yield batch.drop(columns="text")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    rows = materialize(rows.where("doc_id IS NOT NULL").mapInPandas(sketch, "doc_id long, text_key long, node long, sketches array<long>"), "sketches")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("sketches").alias("s"))
    keys = nodes.select("node", F.explode(F.concat(
        F.transform("s", lambda x, i: F.struct(F.xxhash64(x, i).alias("key"), F.lit(0).cast("long").alias("turn"))),
        F.transform("s", lambda x, i: F.struct(F.xxhash64(x, F.element_at("s", F.pmod(i + 1, F.size("s")) + 1), i).alias("key"), F.lit(0x5DEECE66D1234567).alias("turn"))),
    )).alias("k")).select("node", "k.key", F.col("node").bitwiseXOR(F.col("k.turn")).alias("rank"), "k.turn")
    centres = keys.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high").drop("high")
    pairs = keys.join(centres, "key").where("rank != low").select("node", F.col("low").bitwiseXOR(F.col("turn")).alias("centre"))
    pairs = materialize(pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(), "near-pairs")

    def runs_of(batches):
        for batch in batches:
            batch["runs"] = [r.astype(np.uint32).tobytes() for r in shingles_of(batch["text"].tolist())]
            yield batch[["node", "runs"]]

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = rows.join(wanted, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("r")).select("node", "r.*")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")).join(chosen, ["doc_id", "text_key"]).select("node", "text")
    runs = materialize(texts.mapInPandas(runs_of, "node long, runs binary").dropDuplicates(["node"]), "near-texts")

    def verify(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                both = [tuple(np.frombuffer(side, np.uint32).astype(np.uint64) for side in pair) for pair in zip(part["x"], part["y"])]
                limits = np.array([int((1 - similarity) * max(len(x), len(y)) + 1e-9) for x, y in both])
                yield part.loc[within_distance(both, limits), ["a", "b"]]

    sides = pairs.join(runs.select(F.col("node").alias("a"), F.col("runs").alias("x")), "a").join(runs.select(F.col("node").alias("b"), F.col("runs").alias("y")), "b")
    # Aligning costs far more than its input's size suggests, so tasks get a number of pairs.
    tasks = max(2 * spark.sparkContext.defaultParallelism, pairs.count() // 2000)
    groups = connected_components(sides.repartition(tasks, "a", "b").mapInPandas(verify, "a long, b long"))
    groups = join_components(nodes, runs, groups, similarity)
    member = rows.select("doc_id", "text_key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return member.join(first, "component", "left").select("doc_id", "text_key", F.coalesce("group_id", "doc_id").alias("group_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of its group of near duplicates, its own id if alone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    alone = docs.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("group_id"))
    return near_duplicate_groups(docs).select("doc_id", "group_id").unionByName(alone)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with one of each group of near duplicates: the one with the smallest
    id. Documents without id stay."""
    keep = near_duplicate_groups(docs).where("doc_id = group_id").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    joined = docs.join(keep, (F.col("doc_id").cast("long") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    kept = joined.dropDuplicates(["_id", "_key"]).select(*docs.columns)
    return kept.union(docs.where("doc_id IS NULL"))
