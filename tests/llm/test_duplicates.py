import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import neardup, passages
from tidewatch.llm.components import connected_components


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_alignment_decides_as_the_full_table():
    rng = np.random.default_rng(0)
    pairs = []
    for _ in range(400):
        a = rng.integers(2, 50, rng.integers(0, 70)).tolist()
        b = list(a)
        for _ in range(rng.integers(0, 16)):
            k = int(rng.integers(0, len(b) + 1))
            if rng.random() < 0.5:
                b[k:k] = rng.integers(2, 50, rng.integers(1, 6)).tolist()
            else:
                del b[k : k + int(rng.integers(1, 6))]
        pairs.append((np.array(a, np.uint64), np.array(b, np.uint64)))
    limits = rng.integers(0, 45, len(pairs))
    want = [distance(a, b) <= n for (a, b), n in zip(pairs, limits)]
    assert neardup.within_distance(pairs, limits).tolist() == want


def test_groups(spark, corpus):
    got = {(r.doc_id, r.group_id) for r in neardup.near_duplicate_groups(corpus).collect()}
    assert {(1, 1), (2, 1), (2, 2), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10), (11, 11)} == got
    kept = neardup.one_of_each_group(spark, corpus, "")
    assert kept.columns == corpus.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 2, 4, 5, 6, 7, 8, 9, 10, 11, None]))
    assert neardup.near_duplicate_groups(corpus.limit(0)).count() == 0


@pytest.mark.parametrize("block", [40, 512])
def test_copies_that_each_differ_elsewhere(spark, monkeypatch, block):
    """Every copy is similar to the original only, which joins them all. Texts that share a
    long template but no more stay apart."""
    monkeypatch.setattr(neardup, "BLOCK", block)
    rng = random.Random(6)
    original = [f"word{i}" for i in range(100)]
    rows = [(1000, " ".join(original))]
    for i in range(150):
        words = list(original)
        for k in (rng.randrange(5, 30), rng.randrange(36, 62), rng.randrange(68, 95)):
            words[k] = f"other{i}at{k}"
        rows.append((i, " ".join(words)))
        rows.append((2000 + i, " ".join([f"template{k}" for k in range(60)] + [f"own{i}at{k}" for k in range(40)])))
    got = {r.doc_id: r.group_id for r in neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if i >= 2000 else 0 for i, _ in rows}


def test_similar_documents_share_a_group(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").toPandas()
    group = {r.doc_id: r.group_id for r in neardup.document_groups(spark, f"{data_root}/sf0.001").collect()}
    runs = {i: set(s.tolist()) for i, s in zip(docs.doc_id, neardup.shingles_of(docs.text.tolist()))}
    ids = sorted(runs)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            either = len(runs[a] | runs[b])
            if either and len(runs[a] & runs[b]) / either >= 0.8:
                assert group[a] == group[b]
            if not runs[a] & runs[b]:
                assert group[a] != group[b] or len(set(group.values())) < len(ids)


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(1, 40)] + [(rng.randint(100, 180), rng.randint(100, 180)) for _ in range(60)] + [(500, i) for i in range(501, 560)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for a, b in edges if a != b for n in (a, b)}


@pytest.mark.parametrize(("width", "common"), [(3, 50_000), (13, 50_000), (13, 1), (30, 20)])
def test_repeats_as_by_brute_force(monkeypatch, corpus, split_words, width, common):
    monkeypatch.setattr(passages, "COMMON_WINDOWS", common)
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    first = {}
    for doc_id, text in rows:
        words = split_words(text)
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[k : k + width])
            first[window] = min(first.get(window, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        words, gone = split_words(text), set()
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            if first[tuple(words[k : k + width])] < doc_id:
                gone.update(range(k, k + width))
        want.append((str(doc_id), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(corpus, width).collect()]
    assert sorted(got) == sorted(want)


def test_repeats_of_an_empty_table(corpus):
    assert passages.without_repeats(corpus.where(F.lit(False))).count() == 0
