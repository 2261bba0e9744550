"""Benchmark leaks against greedy tiling of every pair of an item and a text, word by word."""

import random
import re

from tidewatch.llm import decontaminate


def tiles_one_by_one(item, text, shortest):
    """Lengths of the tiles: always the longest free common run, first in the item, then in the text."""
    free_item, free_text, lengths = [True] * len(item), [True] * len(text), []

    def run(i, j):
        n = 0
        while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
            n += 1
        return n

    while True:
        n, i, j = max(((run(i, j), -i, -j) for i in range(len(item)) for j in range(len(text))), default=(0, 0, 0))
        if n < shortest:
            return lengths
        for k in range(n):
            free_item[k - i] = free_text[k - j] = False
        lengths.append(n)


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((str(r.doc_id), r.item_id, round(r.covered, 6), r.tiles) for r in decontaminate.contaminated(docs, items).collect())


def test_leaks_as_by_brute_force(spark):
    rng = random.Random(11)
    words = ["tra", "la", "red", "blue", "one", "two", "Three", "four"]
    passage = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(passage(rng.choice([1, 2, 3, 4, 5, 7, 12, 20, 36])))) for i in range(40)]
    docs = []
    for i in range(60):
        parts = [passage(rng.randint(0, 9))]
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(items)[1].split()
            cut = rng.randint(0, len(own))
            parts += [own[cut:], passage(rng.randint(0, 4)), own[:cut]]
        docs.append((i if i % 7 else None, " ".join(w for p in parts for w in p)))
    docs = list({text: (i, text) for i, text in docs}.values())
    want = []
    for i, text in docs:
        for k, item in items:
            a, b = (re.findall(r"\w+", t.lower()) for t in (item, text))
            tiles = tiles_one_by_one(a, b, min(5, len(a)))
            if sum(tiles) >= 0.6 * len(a):
                want.append((str(i), k, round(sum(tiles) / len(a), 6), len(tiles)))
    assert found(spark, docs, items) == sorted(want)
    assert len(want) > 100


def test_repeated_words_short_items_and_missing_ids(spark):
    song = " ".join(["tra la"] * 18)
    items = [(1, song), (2, "Zebra crossing"), (3, None), (4, "  ?! "), (None, "an item without any id at all"), (5, "first text of one id here"), (5, "and quite another text of it")]
    docs = [(10, f"they sang {song} all night"), (None, "the zebra-crossing is closed"), (11, "a zebra is crossing"), (12, None), (13, ""),
            (14, "an item without any id at all"), (15, "and quite another text of it")]
    assert found(spark, docs, items) == sorted([("10", 1, 1.0, 1), ("None", 2, 1.0, 1), ("14", None, 1.0, 1), ("15", 5, 1.0, 1)])


def test_documents_without_id_go_too(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "so one two three four five six"), (None, "clean"), (7, "one two three four five six"), (8, "x")], "doc_id long, text string")
    assert sorted(r.text for r in decontaminate.without_benchmark(spark, docs, str(tmp_path)).collect()) == ["clean", "x"]
