import math

import numpy as np
from pyspark.sql import functions as F
from tidewatch.plans import knowledge


def test_search_queries_return_k_rows(spark, data_root):
    path = f"{data_root}/sf0.001"
    ks = {r.question_id: r.k for r in knowledge.search_questions(spark, path).collect()}
    n = knowledge.chunk_rows(spark, path).count()
    got = knowledge.tfidf_search(spark, path).collect()
    for qid, k in ks.items():
        assert sorted(r.rank for r in got if r.question_id == qid) == list(range(1, min(k, n) + 1))


def _plain_rank(chunks, qvec, vec_of, k, cosine):
    scored = []
    for c in chunks:
        v = vec_of(c)
        dot = float(np.dot(v, qvec))
        if cosine:
            den = float(np.linalg.norm(v) * np.linalg.norm(qvec))
            dot = 0.0 if den == 0 else dot / den
        scored.append((-round(dot, 12), c.doc_type, c.source_doc, c.chunk_index, c.chunk_id))
    return [s[4] for s in sorted(scored)[:k]]


def test_tfidf_search_matches_plain_python(spark, data_root):
    from test_knowledge import java_split, murmur3_32

    path = f"{data_root}/sf0.01"
    chunks = knowledge.chunk_rows(spark, path).collect()
    n = len(chunks)

    def tf(text):
        v = np.zeros(256)
        for tok in java_split(text):
            v[murmur3_32(tok.encode("utf-8")) % 256] += 1
        return v

    tfs = {c.chunk_id + c.source_doc: tf(c.chunk_text) for c in chunks}
    df = sum((v > 0).astype(int) for v in tfs.values())
    idf = np.log((n + 1) / (df + 1))

    def unit(v):
        w = v * idf
        norm = np.linalg.norm(w)
        return w / norm if norm else w

    got = {}
    for r in knowledge.tfidf_search(spark, path).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.chunk_id))
    for q in knowledge.search_questions(spark, path).collect():
        want = _plain_rank(chunks, unit(tf(q.question_text)), lambda c: unit(tfs[c.chunk_id + c.source_doc]), q.k, False)
        assert [cid for _, cid in sorted(got[q.question_id])] == want, q.question_id


def test_embedding_search_matches_plain_python(spark, data_root):
    import hashlib

    from test_knowledge import java_split

    path = f"{data_root}/sf0.01"
    chunks = knowledge.chunk_rows(spark, path).collect()

    def emb(text):
        v = np.zeros(64)
        for tok in java_split(text):
            v[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 64] += 1
        return v

    got = {}
    for r in knowledge.embedding_cosine_search(spark, path).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.chunk_id))
    for q in knowledge.search_questions(spark, path).collect():
        want = _plain_rank(chunks, emb(q.question_text), lambda c: emb(c.chunk_text), q.k, True)
        assert [cid for _, cid in sorted(got[q.question_id])] == want, q.question_id
