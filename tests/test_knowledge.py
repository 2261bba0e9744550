import re

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import knowledge as kn
from tidewatch.operators import retrieval as rt
from tidewatch.plans import knowledge

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def chunk_plain(text, max_chars=900):
    sections = [s.strip(WS) for s in text.split("\n\n")]
    sections = [s for s in sections if s]
    out, cur = [], ""
    for s in sections:
        if len(cur) + len(s) <= max_chars:
            cur = s if not cur else cur + "\n\n" + s
        else:
            out.append(cur)
            cur = s
    if cur:
        out.append(cur)
    return out


def java_split(text):
    low = text.lower()
    parts = re.split(r"[ \t\n\x0b\f\r]", low)
    if low == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j in range(len(tail) - 1, -1, -1):
        k = (k << 8) | tail[j]
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _docs(spark, texts):
    return spark.createDataFrame([(f"d{i}.md", "incident", t) for i, t in enumerate(texts)], "source_doc string, doc_type string, text string")


def test_chunk_edge_cases(spark):
    texts = ["a" * 450 + "\n\n" + "b" * 450 + "\n\n" + "c", "x" * 901 + "\n\n" + "y" * 5, " \n\n \t ", "one\r\n\r\ntwo"]
    out = kn.chunk_documents(_docs(spark, texts)).orderBy("source_doc", "chunk_index").collect()
    lens = {}
    for r in out:
        lens.setdefault(r.source_doc, []).append(len(r.chunk_text))
    assert lens["d0.md"] == [902, 1]
    assert lens["d1.md"] == [0, 901, 5]
    assert "d2.md" not in lens
    assert lens["d3.md"] == [len("one\r\n\r\ntwo")]
    assert [r.chunk_id for r in out if r.source_doc == "d1.md"] == ["d1_0", "d1_1", "d1_2"]


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_chunks_match_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    docs = knowledge.read_knowledge_documents(spark, path).collect()
    want = {(d.doc_type, d.source_doc, i): c for d in docs for i, c in enumerate(chunk_plain(d.text))}
    got = {(r.doc_type, r.source_doc, r.chunk_index): r.chunk_text for r in knowledge.chunk_rows(spark, path).collect()}
    assert got == want


def test_documents_filter(spark):
    rows = [("kb/incidents/a.md", "x"), ("kb/playbooks/B.MD", "y"), ("kb/incidents/archive/c.md", "z"),
            ("kb/runbooks/d.md", "w"), ("kb/notes/e.txt", "v"), ("kb/playbooks/f.txt", "u")]
    files = spark.createDataFrame(rows, "path string, content string")
    got = sorted((r.source_doc, r.doc_type) for r in kn.read_documents(files).collect())
    assert got == [("B.MD", "playbook"), ("a.md", "incident")]


def test_idf_and_unit_vectors(spark, data_root):
    import math

    path = f"{data_root}/sf0.001"
    chunks = knowledge.chunk_rows(spark, path)
    n = chunks.count()
    index, vecs = knowledge.fitted_index(chunks)
    for r in index.weights().collect():
        assert math.isclose(r.idf, math.log((n + 1) / (r.df + 1)))
    for r in vecs.select("normalized_features").collect():
        norm = math.sqrt(sum(x * x for x in r.normalized_features))
        assert norm == 0 or math.isclose(norm, 1.0, rel_tol=1e-9)


def test_retrieval_terms_threshold(spark):
    rows = [("a", "Click", 59.99, -1), ("b", "click", 60.0, -1), ("c", "view", 70.0, 1)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, value double, anomaly_flag int")
    got = {r.event_id: r.terms for r in rt.retrieval_terms(df).collect()}
    assert got["a"] == ["click", "anomaly"]
    assert got["b"] == ["click", "anomaly", "high", "suspicious", "fraud", "repeated"]
    assert got["c"] == ["view", "high", "suspicious", "fraud", "repeated"]


def test_keyword_match_and_context(spark):
    chunks = spark.createDataFrame(
        [("d1_0", "d1.md", "incident", 0, "Clickstream spike"), ("d1_1", "d1.md", "incident", 1, "more click noise"),
         ("d2_0", "d2.md", "playbook", 0, "nothing here"), ("d3_0", "d3.md", "playbook", 0, "FRAUD ring")],
        "chunk_id string, source_doc string, doc_type string, chunk_index long, chunk_text string",
    )
    sets = spark.createDataFrame([("click", ["click"]), ("view", ["view"]), ("purchase fraud", ["purchase", "fraud"])],
                                 "term_set string, terms array<string>")
    matches = rt.keyword_matches(sets, chunks)
    assert sorted((r.term_set, r.chunk_id) for r in matches.collect()) == [
        ("click", "d1_0"), ("click", "d1_1"), ("purchase fraud", "d3_0")]
    ctx = {r.term_set: r for r in rt.assemble_context(rt.first_chunk_per_doc(matches, chunks), sets).collect()}
    assert ctx["click"].context == "Source: d1.md\nClickstream spike" and ctx["click"].chunks_used == 1
    assert ctx["view"].context == "" and ctx["view"].chunks_used == 0
    fixed = rt.fixed_term_context(chunks, "click").first()
    assert fixed.chunks_used == 2
    assert fixed.context == "Source: d1.md\nClickstream spike\n\nSource: d1.md\nmore click noise"
