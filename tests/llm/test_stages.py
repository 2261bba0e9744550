"""Every step of corpus preparation over odd rows: nothing crashes, columns stay, clean rows stay."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import decontaminate, language, nearest, neardup, personal, tokencount, toxicity


@pytest.fixture(scope="module")
def folder(spark, scratch_folder):
    spark.createDataFrame([(1, "nothing of this stands in any document at all")], "item_id long, text string").write.parquet(f"{scratch_folder}/benchmark.parquet")
    return scratch_folder


@pytest.mark.parametrize("stage, gone", [
    (language.keep_known_languages, {5, 6, 7, 8}),
    (neardup.one_of_each_group, {3}),
    (decontaminate.without_benchmark, set()),
    (personal.redact_documents, set()),
])
def test_stage_over_odd_rows(spark, corpus, folder, stage, gone):
    docs = corpus.withColumn("n_chars", F.lit(1).cast("long"))
    # One more language, or there is nothing to tell apart.
    docs = docs.union(spark.createDataFrame([(20 + i, f"жили были дед и баба номер {i}" + " щи" * i, "ru", "n", 1, 1) for i in range(12)], docs.schema))
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in out.collect()} == gone
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_tokens_and_toxicity_of_odd_rows(spark, corpus):
    counted = corpus.select("text", tokencount.token_count(spark, [("<unk>", 0.0), ("▁", -1.0), ("a", -2.0)], F.col("text")).alias("n")).collect()
    assert [r.n == 0 for r in counted] == [not r.text for r in counted]
    model = toxicity.fit_toxicity(corpus, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r.r.score for r in corpus.select(toxicity.toxicity_of(spark, model, F.col("text")).alias("r")).collect()]
    assert len(scores) == corpus.count() and max(scores) < 0.1


def test_index_with_many_cells(spark):
    """With far more cells than one answer visits, most of the true neighbours are found."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (40, 12))
    x = centres[rng.integers(0, 40, 4000)] + rng.normal(0, 0.15, (4000, 12))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 200 == 0, k=10, enough=800, centroids=48).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(0, 4000, 200), 10)
    right = 0
    for q in range(0, 4000, 200):
        score = x @ x[q]
        score[q] = -np.inf
        right += len(set(np.argsort(-score)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert right >= 0.9 * 200


def test_vectors_of_several_lengths(spark):
    """A longer row that stands alone takes nothing from the others, and each length is searched."""
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 1, 8 if i < 60 else 5).tolist()) for i in range(100)] + [(100, [1.0] * 11)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=3).collect()
    want = set()
    for q in range(0, 100, 20):
        others = [(-np.dot(rows[q][1], v), i) for i, v in rows if i != q and len(v) == len(rows[q][1])]
        want |= {(q, n, i) for n, (_, i) in enumerate(sorted(others)[:3], 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == want


def test_neighbours_among_random_directions(spark):
    """Without clusters, near cells hold few of the true neighbours, so a query has to visit more."""
    x = np.random.default_rng(2).normal(0, 1, (6000, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 60 == 0, k=10, enough=300, centroids=8).collect()
    right = 0
    for q in range(0, 6000, 60):
        score = x @ x[q]
        score[q] = -np.inf
        right += len(set(np.argsort(-score)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert right >= 0.9 * 1000
