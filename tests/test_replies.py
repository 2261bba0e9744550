import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import replies as rp
from tidewatch.plans import replies

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def clean(raw):
    c = (raw or "").strip(WS)
    if c.startswith("```json"):
        c = c[7:].strip(WS)
    if c.startswith("```"):
        c = c[3:].strip(WS)
    if c.endswith("```"):
        c = c[:-3].strip(WS)
    return c


def _reject(name):
    raise ValueError(name)


def check_insight(raw, extra=()):
    """Plain-Python statement of the insight contract; returns parsed fields or None."""
    try:
        obj = json.loads(clean(raw), parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for k in ("event_summary", "user_intent", "risk_explanation", *extra):
        if not isinstance(obj.get(k), str):
            return None
    if obj.get("risk_level") not in ("low", "medium", "high"):
        return None
    c = obj.get("confidence")
    if isinstance(c, bool) or c is None:
        return None
    if isinstance(c, str):
        if not NUM.fullmatch(c.strip(WS)):
            return None
        c = float(c.strip(WS))
    if not isinstance(c, (int, float)) or not 0 <= c <= 1:
        return None
    return obj


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_insight_validation_matches_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    got = {r.request_id: r for r in replies.validate_insight_replies(spark, path).collect()}
    rows = [r for r in pq.read_table(f"{path}/model_replies.parquet").to_pylist()
            if r["task"] == "insight" and r["status_code"] == 200]
    assert len(got) == len(rows)
    for r in rows:
        want = check_insight(r["raw_response"])
        g = got[r["request_id"]]
        assert g.structured_output_valid == (want is not None), r["raw_response"]
        if want is not None:
            assert g.event_summary == want["event_summary"] and g.risk_level == want["risk_level"]
            assert math.isclose(g.confidence, float(want["confidence"]))
            assert g.error_message is None
        else:
            assert g.error_message and g.event_summary is None and g.confidence is None


def _validate(spark, texts, contract=rp.INSIGHT):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw_response string")
    return [r.structured_output_valid for r in rp.validate_replies(df, contract).orderBy("i").collect()]


def test_insight_edge_cases(spark):
    # Made-up model replies.
    body = '{"event_summary": "s", "user_intent": "u", "risk_level": "high", "risk_explanation": "e", "confidence": %s}'
    ok = [body % "0.5", "```json\n" + body % "0" + "\n```", "```\n" + body % "1" + "\n```", body % '"0.5"',
          body.replace("}", ', "extra": 1}') % "0.5"]
    bad = [body % "1.01", body.replace("high", "High") % "0.5", '{"event_summary": "s"}', "note: " + body % "0.5",
           body % "0.5" + " thanks", "```JSON\n" + body % "0.5" + "\n```", body.replace('"', "'") % "0.5", "", None,
           body % "null", (body % "0.5")[:-5]]
    assert _validate(spark, ok) == [True] * len(ok)
    assert _validate(spark, bad) == [False] * len(bad)


def test_judge_edge_cases(spark):
    # Made-up judge replies.
    base = {"relevance_score": 5, "groundedness_score": 4, "completeness_score": 4, "hallucination_risk": "low",
            "hallucination_detected": False, "evaluation_summary": "e", "recommended_improvement": "r"}

    def variant(**kw):
        d = dict(base)
        d.update(kw)
        return json.dumps(d)

    texts = [variant(), variant(relevance_score=4.0), variant(relevance_score="4"), variant(hallucination_detected="TRUE"),
             variant(relevance_score=4.5), variant(relevance_score=0), variant(relevance_score=6),
             variant(hallucination_detected="yes"), variant(hallucination_risk="Low")]
    assert _validate(spark, texts, rp.JUDGEMENT) == [True, True, True, True, False, False, False, False, False]
    df = spark.createDataFrame([(texts[0],)], "raw_response string")
    v = rp.validate_replies(df, rp.JUDGEMENT)
    assert v.select(rp.overall_quality(v).alias("q")).first().q == 4.33


def test_recheck_is_three_valued(spark):
    rows = [("s", "u", "e", "low", 0.5), ("s", "u", "e", None, 0.5), ("s", None, "e", None, None), ("s", "u", "e", "low", None)]
    df = spark.createDataFrame(rows, "event_summary string, user_intent string, risk_explanation string, risk_level string, confidence double")
    assert [r.v for r in df.select(rp.recheck_validity(df).alias("v")).collect()] == [True, None, False, None]


def test_metrics_on_empty_input_are_zero(spark):
    empty = spark.createDataFrame([], "event_summary string, user_intent string, risk_explanation string, risk_level string, confidence double")
    r = rp.enrichment_metrics(empty).first()
    assert (r.total_rows, r.valid_outputs, r.invalid_outputs, r.structured_output_validity_pct, r.avg_confidence) == (0, 0, 0, 0.0, 0.0)


def test_validity_rate_rounds(spark, data_root):
    r = replies.reply_validity_rate(spark, f"{data_root}/sf0.01").first()
    assert r.validity_pct == round(r.valid_outputs * 100 / r.total_rows + 1e-12, 2)


def _whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        t = v.strip(WS)
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def check_judge(raw):
    """Plain-Python statement of the judgement contract; returns the parsed fields or None."""
    try:
        obj = json.loads(clean(raw), parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    scores = [_whole(obj.get(k)) for k in ("relevance_score", "groundedness_score", "completeness_score")]
    if any(s is None or not 1 <= s <= 5 for s in scores):
        return None
    if obj.get("hallucination_risk") not in ("low", "medium", "high"):
        return None
    h = obj.get("hallucination_detected")
    if isinstance(h, str) and h.lower() in ("true", "false"):
        h = h.lower() == "true"
    if not isinstance(h, bool):
        return None
    if not isinstance(obj.get("evaluation_summary"), str) or not isinstance(obj.get("recommended_improvement"), str):
        return None
    from decimal import ROUND_HALF_UP, Decimal

    overall = float((Decimal(sum(scores)) / Decimal(3)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return scores, h, overall


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_judge_validation_matches_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    got = {r.request_id: r for r in replies.validate_judge_replies(spark, path).collect()}
    rows = [r for r in pq.read_table(f"{path}/model_replies.parquet").to_pylist()
            if r["task"] == "judgement" and r["status_code"] == 200]
    assert len(got) == len(rows)
    for r in rows:
        want = check_judge(r["raw_response"])
        g = got[r["request_id"]]
        assert g.structured_output_valid == (want is not None), r["raw_response"]
        if want is not None:
            assert [g.relevance_score, g.groundedness_score, g.completeness_score] == want[0]
            assert g.hallucination_detected == want[1] and g.overall_quality_score == want[2]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_rag_validation_matches_plain_python(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    got = {r.request_id: r for r in replies.validate_rag_replies(spark, path).collect()}
    rows = [r for r in pq.read_table(f"{path}/model_replies.parquet").to_pylist()
            if r["task"] == "rag_insight" and r["status_code"] == 200]
    for r in rows:
        want = check_insight(r["raw_response"], extra=("related_incident", "recommended_action", "source_document"))
        g = got[r["request_id"]]
        assert g.structured_output_valid == (want is not None), r["raw_response"]
        if want is not None:
            assert g.source_document == want["source_document"]
