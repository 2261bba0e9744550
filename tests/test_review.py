import datetime as dt

from tidewatch.operators import review as rv

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
SCHEMA = ("request_id long, event_id string, prompt_version string, enrichment_ts timestamp, risk_level string, "
          "confidence double, structured_output_valid boolean")


def test_queue_keeps_medium_and_high(spark):
    rows = [(1, "a", "v", AS_OF, "low", 0.5, True), (2, "b", "v", AS_OF, None, 0.5, True),
            (3, "c", "v", AS_OF, "medium", 0.5, True), (4, "d", "v", AS_OF, "high", 0.5, True),
            (5, "e", "v", AS_OF, "high", 0.5, False)]
    q = rv.build_review_queue(spark.createDataFrame(rows, SCHEMA), AS_OF)
    got = {r.event_id: r.review_priority for r in q.collect()}
    assert got == {"c": "normal", "d": "urgent"}
    again = rv.build_review_queue(spark.createDataFrame(rows, SCHEMA), AS_OF)
    assert sorted(r.review_id for r in q.collect()) == sorted(r.review_id for r in again.collect())


def test_policy_touches_only_pending_and_is_idempotent(spark):
    rows = [(1, "a", "v", AS_OF, "high", 0.9, True), (2, "b", "v", AS_OF, "medium", 0.6, True)]
    q = rv.build_review_queue(spark.createDataFrame(rows, SCHEMA), AS_OF)
    q = q.withColumn("review_status", rv.F.when(rv.F.col("event_id") == "b", "dismissed").otherwise(rv.F.col("review_status")))
    once = rv.apply_review_policy(q, "ana", AS_OF)
    twice = rv.apply_review_policy(once, "bob", AS_OF + dt.timedelta(days=1))
    a = {r.event_id: (r.review_status, r.reviewed_by, r.reviewer_notes) for r in once.collect()}
    b = {r.event_id: (r.review_status, r.reviewed_by, r.reviewer_notes) for r in twice.collect()}
    assert a == b
    assert a["a"] == ("escalated", "ana", rv.ESCALATED_NOTE)
    assert a["b"] == ("dismissed", "", "")


def test_impact_rules(spark):
    rows = [("m75", "medium", 0.75), ("m74", "medium", 0.74), ("hnull", "high", None), ("lo", "low", 0.99), ("nul", None, 0.5)]
    q = spark.createDataFrame(rows, "event_id string, risk_level string, confidence double")
    got = {r.event_id: r for r in rv.business_impact(q, AS_OF).collect()}
    assert got["m75"].recommended_escalation == "escalate_to_operations" and got["m75"].priority_score == 100.0
    assert got["m74"].recommended_escalation == "monitor_and_review"
    assert got["hnull"].priority_score is None and got["hnull"].recommended_escalation == "escalate_to_operations"
    assert got["lo"].estimated_revenue_at_risk == 250.0 and got["lo"].recommended_escalation == "escalate_to_operations"
    assert got["nul"].affected_sessions_estimate == 10 and got["nul"].recommended_escalation == "log_only"


def test_plain_number_format():
    assert rv.plain_number(5000.0) == "5000.0"
    assert rv.plain_number(1e22) == "10000000000000000000000.0"
    assert rv.plain_number(1e-7) == "0.0000001"
    assert rv.plain_number(250) == "250"
    assert rv.plain_number(None) == ""


def test_queue_and_briefing_on_tables(spark, data_root):
    from tidewatch.plans import ingest, replies, review

    path = f"{data_root}/sf0.01"
    silver_ids = {r.event_id for r in ingest.latest_per_event(spark, path).select("event_id").collect()}
    rag = replies.validate_rag_replies(spark, path).collect()
    want = {r.request_id for r in rag if r.structured_output_valid and r.risk_level in ("medium", "high") and r.event_id in silver_ids}
    queue = review.create_review_queue(spark, path).collect()
    assert {r.request_id for r in queue} == want
    assert len({r.review_id for r in queue}) == len(queue)

    impact = review.simulate_business_impact(spark, path).collect()
    ordered = sorted(impact, key=lambda r: (r.priority_score is None, -(r.priority_score or 0), r.event_id, r.request_id))[:50]
    fields = [label for label, _ in rv.BRIEFING_FIELDS]
    blocks = []
    for r in ordered:
        vals = [r.event_id, r.risk_level, r.confidence, r.related_incident, r.review_status,
                r.estimated_revenue_at_risk, r.affected_sessions_estimate, r.priority_score, r.recommended_escalation]
        blocks.append("\n".join(f + rv.plain_number(v) for f, v in zip(fields, vals)))
    ctx = review.ops_briefing_context(spark, path).collect()
    assert ctx and all(c.context == "\n\n".join(blocks) for c in ctx)
    assert all(c.rows_included == len(ordered) and c.rows_omitted == len(impact) - len(ordered) for c in ctx)
