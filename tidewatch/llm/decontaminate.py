"""Documents that contain benchmark items, also in another order.

Greedy string tiling covers an item with passages of a document: the longest common run of
words that is still free is marked on both sides, again and again, until none of the
minimum length is left. The share of the item that is covered counts, wherever its parts
stand in the document. Pairs to tile come from a join on shared short runs of words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.hashbits import hash_bitmap, may_contain
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

SHORTEST = 5
COVERAGE = 0.6
NO_ID = -(2**63)


def longest_common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, shortest: int, longest: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The length of the longest run that is free and equal on both sides, and the starts
    and hashes of ``a``'s such runs. Rolling hashes compare all runs of one length at once; as every
    part of a common run is common too, halving finds the longest length."""

    def common(size: int):
        found = []
        for side, free in ((a, free_a), (b, free_b)):
            used = np.concatenate([[0], np.cumsum(~free)])
            at = np.flatnonzero(used[size:] == used[:-size]) if len(side) >= size else np.zeros(0, int)
            found.append((at, ta.run_hashes(side, at, at + size)))
        (at, h), (_, other) = found
        hit = np.isin(h, other)
        return at[hit], h[hit]

    low, high, best = shortest, longest, (0, np.zeros(0, int), np.zeros(0, np.uint64))
    while low <= high:
        size = (low + high) // 2
        at, h = common(size)
        if len(at):
            best, low = (size, at, h), size + 1
        else:
            high = size - 1
    return best


def tile(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Tiles as (start in item, start in text, length), none overlapping on either side."""
    free_item, free_text, tiles = np.ones(len(item), bool), text != 0, []
    longest = min(len(item), len(text))
    while longest >= shortest:
        longest, starts, hashes = longest_common(item, text, free_item, free_text, shortest, longest)
        if not longest:
            break
        used = np.concatenate([[0], np.cumsum(~free_text)])
        at = np.flatnonzero(used[longest:] == used[:-longest])
        places: dict[int, list[int]] = {}
        for place, h in zip(at.tolist(), ta.run_hashes(text, at, at + longest).tolist()):
            places.setdefault(h, []).append(place)
        for start, h in zip(starts.tolist(), hashes.tolist()):
            if free_item[start : start + longest].all():
                place = next((p for p in places[h] if free_text[p : p + longest].all()), None)
                if place is not None:
                    free_item[start : start + longest] = free_text[place : place + longest] = False
                    tiles.append((start, place, longest))
    return tiles


def shortest_tile(words: int) -> int:
    """The least length of a tile of an item: a shorter item is one tile or none."""
    return min(words, SHORTEST)


def item_words(benchmark: DataFrame) -> DataFrame:
    """``item`` (a key), ``item_id``, ``n`` and ``words`` (64-bit hashes of lower-case words as
    bytes) of every item with a word. Texts that share an ``item_id`` are items of their own."""

    def words(batches):
        for batch in batches:
            hashes = [ta.words_of([t.lower()], "alnum")[0] for t in batch["text"]]
            yield batch[["item", "item_id"]].assign(n=[len(h) for h in hashes], words=[h.tobytes() for h in hashes])

    known = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    keyed = known.withColumn("item", F.xxhash64("item_id", "text"))
    return keyed.mapInPandas(words, "item long, item_id long, n int, words binary").where("n > 0")


def needed_places(n: Column | np.ndarray | int, shortest: Column | np.ndarray | int, coverage: float):
    """How many of an item's runs of ``shortest`` words a text must have at least: a tile of
    any length holds a run for every ``shortest`` words it covers."""
    return n * coverage / shortest


def item_runs(items: DataFrame) -> DataFrame:
    """``h``, the hash of a run of words, with its ``item``, the item's ``n`` words and the
    number of ``places`` that the run has there."""

    def runs(batches):
        for batch in batches:
            for item, n, words in zip(batch["item"], batch["n"], batch["words"]):
                _, h = ta.window_hashes(np.frombuffer(words, np.uint64), np.zeros(n), shortest_tile(n))
                h, places = np.unique(h, return_counts=True)
                yield pd.DataFrame({"h": h.view(np.int64), "item": item, "n": n, "places": places})

    return items.select("item", "n", "words").mapInPandas(runs, "h long, item long, n int, places int")


def rarest_runs(found: DataFrame, coverage: float) -> DataFrame:
    """``h`` and ``item``: of each item's runs the rarest among all items, so many that a text
    covering the item has one of them. Runs that many items share are seldom needed."""
    common = found.groupBy("h").agg(F.count(F.lit(1)).alias("items"))
    before = Window.partitionBy("item").orderBy("items", "h").rowsBetween(Window.unboundedPreceding, -1)
    shortest = F.least("n", F.lit(SHORTEST))
    spare = F.col("n") - shortest + 1 - F.ceil(needed_places(F.col("n"), shortest, coverage) - 1e-9)
    return found.join(common, "h").withColumn("before", F.coalesce(F.sum("places").over(before), F.lit(0))).where(F.col("before") <= spare).select("h", "item")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and an item of which at least ``coverage`` of the words are tiled:
    ``doc_id``, ``text_key`` (a hash of the text), ``item_id``, ``covered``, ``tiles``.

    Items of fewer than five words count where a text has them whole. Null texts have and are
    no items; documents without an id are checked like all others, and several items may share
    an id. Only the parts of a text that share a run of words with some item travel; a
    fixed-size bitmap of the items' runs finds them, the join on the runs themselves is exact."""
    spark = docs.sparkSession
    prepare_workers(spark)
    items = materialize(item_words(benchmark), "benchmark-words")
    runs = materialize(item_runs(items), "benchmark-runs")
    seeds = materialize(rarest_runs(runs, coverage), "benchmark-seeds")
    widths = sorted(r["width"] for r in items.select(F.least("n", F.lit(SHORTEST)).alias("width")).distinct().collect())
    bitmap = spark.sparkContext.broadcast(hash_bitmap(runs, "h", 1 << 25))

    def shared_parts(batches):
        for batch in batches:
            texts, out = batch["text"].tolist(), []
            for a, b in ta.blocks(texts):
                hashes, owner, _, _, first = ta.words_of([t.lower() for t in texts[a:b]], "alnum")
                cover, found = np.zeros(len(hashes) + 1, np.int32), []
                for width in widths:
                    at, h = ta.window_hashes(hashes, owner, width)
                    hit = may_contain(bitmap.value, h)
                    at, h = at[hit], h[hit]
                    np.add.at(cover, at, 1)
                    np.subtract.at(cover, at + width, 1)
                    found.append((owner[at], h))
                inside = np.cumsum(cover)[:-1] > 0
                text_of_run, h = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
                order = np.argsort(text_of_run, kind="stable")
                text_of_run, h = text_of_run[order], h[order]
                own_texts, start = np.unique(text_of_run, return_index=True)
                for i, own_runs in zip(own_texts, np.split(h, start[1:])):
                    own = slice(first[i], first[i + 1])
                    part = np.where(inside[own], hashes[own], np.uint64(0))
                    part = part[inside[own] | np.append(False, inside[own][:-1])]  # a zero between parts
                    out.append((batch["doc_id"].iloc[a + i], batch["text_key"].iloc[a + i], part.tobytes(), np.unique(own_runs).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "words", "runs"])

    known = docs.select(id_or_none(F.col("doc_id")).alias("doc_id"), "text", F.xxhash64("text").alias("text_key")).where("text IS NOT NULL")
    parts = materialize(known.mapInPandas(shared_parts, "doc_id long, text_key long, words binary, runs array<long>"), "shared-parts")
    pairs = parts.select("doc_id", "text_key", F.explode("runs").alias("h")).join(seeds, "h").select("doc_id", "text_key", "item").distinct()

    def tiled(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_words"], batch["words"]):
                item, text = np.frombuffer(item, np.uint64), np.frombuffer(text, np.uint64)
                shortest = shortest_tile(len(item))
                own, theirs = (ta.window_hashes(w, np.zeros(len(w)), shortest)[1] for w in (item, text))
                enough = np.isin(own, theirs).sum() >= needed_places(len(item), shortest, coverage) - 1e-9
                tiles = tile(item, text, shortest) if enough else []
                rows.append((sum(t[2] for t in tiles) / len(item), len(tiles)))
            batch[["covered", "tiles"]] = rows if rows else np.zeros((0, 2))
            yield batch[["doc_id", "text_key", "item_id", "covered", "tiles"]]

    both = pairs.join(parts.drop("runs").dropDuplicates(["doc_id", "text_key"]), ["doc_id", "text_key"]).join(items.withColumnRenamed("words", "item_words"), "item")
    found = both.select("doc_id", "text_key", "item_id", "words", "item_words").mapInPandas(tiled, "doc_id long, text_key long, item_id long, covered double, tiles int")
    return found.where(F.col("covered") >= coverage).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def id_or_none(doc_id: Column) -> Column:
    """An id that joins also where it is null."""
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item found."""
    found = contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "covered", "tiles")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(id_or_none(F.col("doc_id")).alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(found, (id_or_none(docs["doc_id"]) == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_anti")
