"""Requests of the reply log, judged explanations and cited documents, against plain Python.
All rows are made up for the tests."""

import datetime as dt
import random
from itertools import groupby

from tidewatch.operators import replies as rp
from tidewatch.operators import retrieval as rt
from tidewatch.plans import replies as jobs
from tidewatch.sources.tables import TableStore

START = dt.datetime(2026, 3, 1)


def log_rows(n=400, seed=5):
    rng = random.Random(seed)
    return [
        (i, rng.choice(["insight", "rag_insight"]), rng.choice(["a", "a", "b", None]), "m", rng.choice(["v1", "v2"]), rng.choice([1, 1, 2, 3]),
         START + dt.timedelta(minutes=20 * rng.randrange(200)), rng.choice([200, 500, None]), f"reply {i}", None)
        for i in range(n)
    ]


LOG = "request_id long, task string, event_id string, model string, prompt_version string, attempt int, requested_at timestamp, status_code int, raw_response string, responded_at timestamp"


def test_tries_of_a_request(spark):
    rows = log_rows()
    want = {}
    key = lambda r: (r[1], r[2] or "", r[3], r[4])
    for _, tries in groupby(sorted(rows, key=lambda r: (key(r), r[6], r[5], r[0])), key=key):
        requests = [[]]
        for r in tries:
            if r[5] == 1:
                requests.append([])
            requests[-1].append(r)
        for request in requests:
            good = [r for r in request if r[7] == 200]
            if good:
                want[good[-1][0]] = len(request)
    got = rp.answered_requests(spark.createDataFrame(rows, LOG)).collect()
    assert {r.request_id: r.tries for r in got} == want and len(got) == len(want)


def test_judgements_meet_the_explanation_before_them(spark):
    rng = random.Random(9)
    time = lambda: rng.choice([None, *[START + dt.timedelta(minutes=30 * rng.randrange(60)) for _ in range(9)]])
    given = [(i, rng.choice(["a", "b", None]), time()) for i in range(80)]
    asked = [(i, rng.choice(["a", "b", "c", None]), time()) for i in range(1000, 1120)]
    want = {}
    for i, event, at in asked:
        before = [(-t.timestamp(), e) for e, other, t in given if event and other == event and t and at and t <= at]
        want[i] = min(before)[1] if before else None
    got = rp.judged_explanations(
        spark.createDataFrame(asked, "request_id long, event_id string, requested_at timestamp"),
        spark.createDataFrame(given, "request_id long, event_id string, enrichment_ts timestamp"),
    ).collect()
    assert {r.request_id: r.explanation_id for r in got} == want and len(got) == len(asked)


def test_cited_documents(spark):
    names = ["Login-Storm-01.md", "login-storm-02.md", "login-storm-02.md", "aaa.md", "É-play.md"]
    cited = ["login-storm", " LOGIN-STORM-02 ", "a", "", "  ", None, "é-play", "no such document", "x" * 500, "login-storm-02.md", "%", "."]
    given = [names[:2], names[1:4], [], names[:1]]
    replies = [(i, c, given[i % 4]) for i, c in enumerate(cited)]
    want = {}
    for i, c, docs in replies:
        c = (c or "").lower().strip()
        count = lambda found: sum(c in d.lower() for d in found) if c else 0
        want[i] = (count(names), count(docs))
    frame = spark.createDataFrame(replies, "request_id long, source_document string, context_documents array<string>")
    got = rt.cited_documents(frame, spark.createDataFrame([(n,) for n in names], "source_doc string")).collect()
    assert {r.request_id: (r.documents_named, r.retrieved_named) for r in got} == want
    assert {r.request_id: r.source_document for r in got} == {i: c for i, c, _ in replies}
    none = rt.cited_documents(frame, spark.createDataFrame([], "source_doc string")).collect()
    assert len(none) == len(cited) and not any(r.documents_named for r in none)


def test_replay_replaces_its_tables(spark, data_root, scratch):
    store = TableStore(scratch)
    first = jobs.replay_model_replies(spark, f"{data_root}/sf0.001", store).collect()
    again = jobs.replay_model_replies(spark, f"{data_root}/sf0.001", store).collect()
    assert first and sorted(first, key=lambda r: r.request_id) == sorted(again, key=lambda r: r.request_id)
    assert {r.task for r in first} == {"insight", "rag_insight"}
    checked = {r.request_id: r for r in jobs.validate_rag_replies(spark, f"{data_root}/sf0.001").collect()}
    for r in first:
        if r.task == "rag_insight":
            assert r.structured_output_valid == checked[r.request_id].structured_output_valid
            assert r.source_document == checked[r.request_id].source_document
        else:
            assert r.source_document is None
