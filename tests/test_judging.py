"""Judging stored explanations with a made-up judge."""

import datetime as dt
import json

from pyspark import cloudpickle

from tidewatch.plans import enrich
from tidewatch.sources.tables import TableStore

cloudpickle.register_pickle_by_value(__import__(__name__))


def judge_factory():
    """Rates relevance by the length of the summary it is shown."""
    def judge(system, user):
        summary = user.split("Summary: ")[1].split("\n")[0]
        return json.dumps({"relevance_score": len(summary), "groundedness_score": 4, "completeness_score": 3, "hallucination_risk": "low",
                           "hallucination_detected": False, "evaluation_summary": "made up", "recommended_improvement": "none"})

    return judge


def test_all_valid_explanations_or_the_newest(spark, scratch):
    store, start = TableStore(scratch), dt.datetime(2026, 11, 1)
    rows = [(i, f"event{i % 3}", "high", "s" * (i % 5 + 1), "why", None, None, "a.md", "", i % 4 != 0, start + dt.timedelta(hours=i) if i != 7 else None) for i in range(12)]
    columns = "request_id long, event_id string, risk_level string, event_summary string, risk_explanation string, related_incident string, " \
              "recommended_action string, source_document string, rag_context string, structured_output_valid boolean, enrichment_ts timestamp"
    store.overwrite(spark.createDataFrame(rows, columns), "gold_events_enriched_rag")
    got = enrich.judge_rag_outputs(spark, store, judge_factory, "made-up-judge").collect()
    assert {r.explanation_id: r.relevance_score for r in got} == {i: i % 5 + 1 for i in range(12) if i % 4}
    newest = enrich.judge_rag_outputs(spark, store, judge_factory, "made-up-judge", k=3).collect()
    assert sorted(r.explanation_id for r in newest) == [9, 10, 11]
    assert store.read(spark, "ai_quality_eval_metrics").count() == 3
