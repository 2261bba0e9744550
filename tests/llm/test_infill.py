"""Fill-in-the-middle examples against a plain per-text version."""

import hashlib
import re

from tidewatch.llm import infill


def example(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text, text
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def key(row):
    return tuple((v is not None, v) for v in row)


def test_examples_as_from_single_texts(spark, corpus):
    texts = ["one\ntwo\nthree", "\n", "\n\n\n", "no end", "end\n", "a\r\nb\r\n", "<P", ">x\n<", "é\n日本\n🙂 x\n", "has <S> inside\n", "a\n\nb", "x\x00y\nz w\x0bq\n", None, ""]
    rows = [(i, t) for i, t in enumerate(texts * 9)] + [(None, "x\ny\n"), (3, "again\n3\n")] + [(500, "line\n" * 30_000)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string"), corpus):
        got = infill.with_restored_text(infill.fill_in_middle(docs)).collect()
        want = [example(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_share_of_reordered_texts(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = infill.fill_in_middle(docs, reordered_percent=30, suffix_first_percent=100).groupBy("form").count().collect()
    counts = {r.form: r["count"] for r in forms}
    assert set(counts) == {"plain", "spm"} and 1000 < counts["spm"] < 1400
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
