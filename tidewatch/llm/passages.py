"""Removal of passages that an earlier document already has.

A passage counts as repeated from ``words`` consecutive words on. Window lengths grow by
doubling: windows of about half the length come first, and only where these are repeated
across documents is the text looked at in windows of twice the length. Text that is not
repeated drops out early; the loop ends at the wanted length or when nothing survives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.hashbits import hash_bitmap, may_contain
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

COMMON_WINDOWS = 50_000


def doubling_lengths(words: int, shortest: int = 4) -> list[int]:
    """Window lengths up to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > 2 * shortest - 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def level_windows(hashes: np.ndarray, owner: np.ndarray, lengths: list[int], filters: list[np.ndarray], final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows to count at level ``len(filters)``.

    At the first level, of all windows inside one window of the next length only the one
    with the smallest hash counts: equal texts pick equal windows, and a quarter of the
    windows are enough. Later a window counts if that smallest window and, from the third
    level on, both its halves are repeated."""
    base, step = lengths[0], lengths[min(1, len(lengths) - 1)]
    at, small = ta.window_hashes(hashes, owner, base)
    if final and not filters:
        return at, small
    lead = np.full(len(hashes), np.uint64(2**64 - 1))
    lead[at] = small
    inside = np.flatnonzero(owner[: max(len(owner) - step + 1, 0)] == owner[step - 1 :]) if len(owner) >= step else np.zeros(0, int)
    pick = lead[inside]
    for k in range(1, step - base + 1):
        pick = np.minimum(pick, lead[inside + k])
    if not filters:
        new = np.ones(len(pick), bool)
        new[1:] = (pick[1:] != pick[:-1]) | (np.diff(inside) > 1)
        return inside[new], pick[new]
    alive = np.zeros(len(hashes), bool)
    alive[inside[may_contain(filters[0], pick)]] = True
    for level in range(1, len(filters) + 1):
        length = lengths[level]
        at, windows = ta.window_hashes(hashes, owner, length)
        if level > 1:
            back = length - lengths[level - 1]
            keep = alive[at] & alive[at + back]
        else:
            keep = alive[at]
        at, windows = at[keep], windows[keep]
        alive[:] = False
        if level < len(filters):
            alive[at[may_contain(filters[level], windows)]] = True
    return at, windows


def first_documents(docs: DataFrame, lengths: list[int], filters: list[Broadcast]) -> DataFrame:
    """The hash ``h`` of every window of the level ``len(filters)`` that starts in more than
    one document, with the smallest ``doc_id`` as ``first`` and ``seen``, a count that grows
    with the places it has. ``docs``: ``doc_id`` (long), ``text``."""
    final = len(filters) == len(lengths) - 1

    def count(batches):
        bitmaps = [f.value for f in filters]
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for a, b in ta.blocks(texts):
                hashes, owner, *_ = ta.words_of(texts[a:b], "word")
                at, windows = level_windows(hashes, owner, lengths, bitmaps, final)
                if not len(windows):
                    continue
                order = np.argsort(windows)
                windows, doc = windows[order].view(np.int64), ids[a:b][owner[at[order]]]
                cut = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
                low, high = np.minimum.reduceat(doc, cut), np.maximum.reduceat(doc, cut)
                more = low < high  # one row a window, a second one only where documents differ
                yield pd.DataFrame({"h": np.concatenate([windows[cut], windows[cut][more]]), "doc": np.concatenate([low, high[more]])})

    seen = docs.mapInPandas(count, "h long, doc long").groupBy("h").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("seen"))
    return seen.where("first < last").drop("last")


def commonest(firsts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and first documents of the windows that make more than one in
    ``most`` of all that ``firsts`` has seen. There can be no more than ``most`` of them."""
    total = firsts.agg(F.sum("seen")).first()[0] or 0
    found = firsts.where(F.col("seen") * most > total).where("seen > 2").select("h", "first").toPandas().sort_values("h")
    return found["h"].to_numpy(np.int64), found["first"].to_numpy(np.int64)


def repeated_starts(docs: DataFrame, words: int = 13) -> DataFrame:
    """Where a window of ``words`` words starts that also starts in a document with a
    smaller id: ``doc_id``, ``text_key`` (a hash of the text, for ids that occur twice)
    and ``starts`` (word positions, a list per piece of text).

    Windows meet their first document in a join. The commonest ones are decided before it,
    so a passage that a large part of all documents share does not come to one task."""
    spark = docs.sparkSession
    prepare_workers(spark)
    schema = "h long, doc_id long, text_key long, pos int, repeated boolean"
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    lengths, filters = doubling_lengths(words), []
    for _ in lengths[:-1]:
        bitmap = hash_bitmap(first_documents(known, lengths, list(filters)), "h")
        filters.append(spark.sparkContext.broadcast(bitmap))
        if not bitmap.any():
            return spark.createDataFrame([], "doc_id long, text_key long, starts array<int>")
    firsts = materialize(first_documents(known, lengths, filters), "repeated-windows")
    decisions = spark.sparkContext.broadcast(commonest(firsts, COMMON_WINDOWS))

    def windows(batches):
        bitmaps, (common, common_first) = [f.value for f in filters], decisions.value
        for batch in batches:
            texts, ids, keys = batch["text"].tolist(), batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for a, b in ta.blocks(texts):
                hashes, owner, _, _, first = ta.words_of(texts[a:b], "word")
                at, h = level_windows(hashes, owner, lengths, bitmaps, True)
                if not len(at):
                    continue
                h, doc = h.view(np.int64), owner[at]
                place = np.minimum(np.searchsorted(common, h), max(len(common) - 1, 0))
                decided = common[place] == h if len(common) else np.zeros(len(h), bool)
                repeated = decided.copy()
                repeated[decided] = common_first[place[decided]] < ids[a:b][doc[decided]]
                pos = (at - first[doc]).astype(np.int32)
                # A decided window meets nothing in the join and needs no common task.
                h = np.where(decided, ta.mix(keys[a:b][doc] ^ pos).view(np.int64), h)
                rows = pd.DataFrame({"h": h, "doc_id": ids[a:b][doc], "text_key": keys[a:b][doc], "pos": pos, "repeated": repeated})
                yield rows[repeated | ~decided]

    candidates = known.withColumn("text_key", F.xxhash64("text")).mapInPandas(windows, schema)
    repeated = candidates.join(firsts.drop("seen"), "h", "left").where("repeated OR first < doc_id")
    return repeated.groupBy("doc_id", "text_key").agg(F.collect_list("pos").alias("starts"))


def without_repeats(docs: DataFrame, words: int = 13) -> DataFrame:
    """Every document with ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by
    one space) beside ``doc_id``. Words are runs of anything but ASCII white space. A word
    goes if a repeated window covers it. Null texts have no words; documents without id
    keep all of theirs and make no other document lose any."""
    starts = materialize(repeated_starts(docs, words), "repeated-starts").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "starts")
    # Only texts that may lose words meet their starts in a join; a fixed-size bitmap tells.
    row_hash = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))
    touched = docs.sparkSession.sparkContext.broadcast(hash_bitmap(starts.select(F.xxhash64("_id", "_key").alias("h")), "h"))

    @F.pandas_udf("boolean")
    def may_lose(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_contain(touched.value, hashes.to_numpy(np.int64)))

    rows = docs.select("doc_id", "text", may_lose.asNondeterministic()(row_hash).alias("touched"))
    met = rows.where("touched").join(starts, (F.col("doc_id").cast("long") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    joined = met.select("doc_id", "text", "starts").union(rows.where("NOT touched").select("doc_id", "text", F.lit(None).cast("array<int>")))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, starts):
            all_words = [w.decode() for w in (text or "").encode().split()]
            if own is None:
                out.append((len(all_words), 0, " ".join(all_words)))
                continue
            change = np.zeros(len(all_words) + 1, np.int32)
            own = np.unique(own)
            change[own] += 1
            np.subtract.at(change, own + words, 1)
            kept = [w for w, c in zip(all_words, np.cumsum(change).tolist()) if not c]
            out.append((len(all_words), len(all_words) - len(kept), " ".join(kept)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return joined.select("doc_id", cut.asNondeterministic()("text", "starts").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words and of words removed as repeats of 13 words or
    more, with a digest of the words kept."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
