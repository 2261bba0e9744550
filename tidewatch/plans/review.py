"""Review and impact jobs: the human review queue built from valid grounded
explanations, the rule-based review policy, business impact, and the operations
briefing context."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import review as rv
from tidewatch.plans.ingest import DEFAULT_AS_OF, silver_for_events
from tidewatch.plans.replies import rag_rows
from tidewatch.session import materialize, new_run_store
from tidewatch.sources import inputs
from tidewatch.sources.tables import TableStore

QUEUE_COLUMNS = [
    "review_id", "request_id", "event_id", "event_type", "timestamp", "value", "risk_level", "confidence",
    "related_incident", "recommended_action", "source_document", "prompt_version", "enrichment_ts", "review_status",
    "review_priority", "reviewer_notes", "reviewed_by", "review_created_ts", "reviewed_ts",
]
POLICY_COLUMNS = [
    "review_id", "request_id", "event_id", "risk_level", "confidence", "related_incident", "review_status",
    "review_priority", "reviewer_notes", "reviewed_by", "reviewed_ts",
]
IMPACT_COLUMNS = [
    "review_id", "request_id", "event_id", "risk_level", "confidence", "related_incident", "review_status",
    "estimated_revenue_at_risk", "affected_sessions_estimate", "priority_score", "recommended_escalation",
    "impact_simulation_ts",
]
DEFAULT_REVIEWER = "ops_reviewer"


def explained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated grounded explanations joined to their Silver events."""
    replies = materialize(rag_rows(spark, data_dir).withColumnRenamed("responded_at", "enrichment_ts"), "replies")
    return replies.join(silver_for_events(spark, data_dir, replies), "event_id")


def build_queue(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    queue = rv.build_review_queue(explained_events(spark, data_dir), as_of).select(*QUEUE_COLUMNS)
    store.overwrite(queue, "human_review_queue")


def decide_queue(spark: SparkSession, store: TableStore, reviewer: str, as_of: dt.datetime) -> None:
    store.rewrite(spark, "human_review_queue", lambda q: rv.apply_review_policy(q, reviewer, as_of))


def impact_table(spark: SparkSession, store: TableStore, as_of: dt.datetime) -> DataFrame:
    impact = rv.business_impact(store.read(spark, "human_review_queue"), as_of)
    store.overwrite(impact, "business_impact_metrics")
    return store.read(spark, "business_impact_metrics")


def reviewed_store(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> TableStore:
    store = new_run_store(spark, "review")
    build_queue(spark, data_dir, store, as_of)
    decide_queue(spark, store, DEFAULT_REVIEWER, as_of)
    return store


# -- registered queries -----------------------------------------------------------------
def create_review_queue(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = new_run_store(spark, "queue")
    build_queue(spark, data_dir, store, as_of)
    return store.read(spark, "human_review_queue").select(*QUEUE_COLUMNS)


def pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_store(spark, "queue")
    build_queue(spark, data_dir, store)
    return rv.pending_reviews(store.read(spark, "human_review_queue")).select(
        "review_id", "request_id", "event_id", "risk_level", "review_priority", "review_created_ts"
    )


def apply_review_policy(
    spark: SparkSession, data_dir: str, reviewer: str = DEFAULT_REVIEWER, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    store = new_run_store(spark, "policy")
    build_queue(spark, data_dir, store, as_of)
    decide_queue(spark, store, reviewer, as_of)
    return store.read(spark, "human_review_queue").select(*POLICY_COLUMNS)


def simulate_business_impact(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = reviewed_store(spark, data_dir, as_of)
    return impact_table(spark, store, as_of).select(*IMPACT_COLUMNS)


def review_backlog_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    store = reviewed_store(spark, data_dir)
    return rv.backlog_by_priority(store.read(spark, "human_review_queue"))


def escalation_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = reviewed_store(spark, data_dir, as_of)
    return rv.escalation_summary(impact_table(spark, store, as_of))


def ops_briefing_context(spark: SparkSession, data_dir: str, max_rows: int = 50, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each assistant question, the briefing context it is answered from."""
    store = reviewed_store(spark, data_dir, as_of)
    context, included, omitted = rv.briefing_context(impact_table(spark, store, as_of), max_rows)
    questions = inputs.operator_questions(spark, data_dir).where(F.col("surface") == "assistant")
    return questions.select(
        "question_id",
        "question_text",
        F.lit(context).alias("context"),
        F.lit(included).cast("int").alias("rows_included"),
        F.lit(omitted).cast("long").alias("rows_omitted"),
    )
