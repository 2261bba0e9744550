"""Human review workflow and business-impact rules over grounded explanations.

All steps are projections and filters; the queue is rewritten in place through the
table store. Review ids are a hash of the reply's identity, so a rebuilt queue keeps
its ids.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_RISKS = ("medium", "high")
ESCALATED_NOTE = "Escalated due to high AI-assessed risk and related incident context."
APPROVED_NOTE = "Approved for monitoring. AI recommendation reviewed and accepted."


def review_id(*cols: str) -> Column:
    """Stable id of a review item: SHA-256 of the identifying columns."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256)


def build_review_queue(explained: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Valid medium and high risk explanations become pending items; high risk is
    ``urgent``, medium ``normal``."""
    items = explained.where(F.col("structured_output_valid") & F.col("risk_level").isin(*REVIEW_RISKS))
    return items.select(
        review_id("request_id", "event_id", "prompt_version", "enrichment_ts").alias("review_id"),
        "*",
        F.lit("pending").alias("review_status"),
        F.when(F.col("risk_level") == "high", "urgent").otherwise("normal").alias("review_priority"),
        F.lit("").alias("reviewer_notes"),
        F.lit("").alias("reviewed_by"),
        F.lit(as_of).alias("review_created_ts"),
        F.lit(None).cast("timestamp").alias("reviewed_ts"),
    )


def pending_reviews(queue: DataFrame) -> DataFrame:
    return queue.where(F.col("review_status") == "pending")


def apply_review_policy(queue: DataFrame, reviewer: str, as_of: dt.datetime) -> DataFrame:
    """Decide pending items only: high becomes ``escalated``, medium ``approved``, with
    notes, reviewer and time. Everything else passes through, so a rerun is a no-op."""
    pending = F.col("review_status") == "pending"
    high = pending & (F.col("risk_level") == "high")
    medium = pending & (F.col("risk_level") == "medium")
    decided = high | medium
    return queue.withColumns(
        {
            "review_status": F.when(high, "escalated").when(medium, "approved").otherwise(F.col("review_status")),
            "reviewer_notes": F.when(high, ESCALATED_NOTE).when(medium, APPROVED_NOTE).otherwise(F.col("reviewer_notes")),
            "reviewed_by": F.when(decided, F.lit(reviewer)).otherwise(F.col("reviewed_by")),
            "reviewed_ts": F.when(decided, F.lit(as_of)).otherwise(F.col("reviewed_ts")),
        }
    )


def business_impact(queue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Revenue at risk, affected sessions, priority and escalation by risk level.

    | risk    | revenue | sessions | priority          | escalation                                 |
    | high    | 5000.0  | 250      | confidence*100+50 | escalate_to_operations                     |
    | medium  | 1500.0  | 75       | confidence*100+25 | escalate at >= 100, else monitor_and_review |
    | other   | 250.0   | 10       | confidence*100+5  | escalate at >= 100, else log_only          |

    A null confidence gives a null priority, which counts as below 100.
    """
    risk = F.col("risk_level")
    priority = F.col("confidence") * 100 + F.when(risk == "high", 50).when(risk == "medium", 25).otherwise(5)
    urgent = F.coalesce(F.col("priority_score") >= 100, F.lit(False))
    return (
        queue.withColumn(
            "estimated_revenue_at_risk",
            F.when(risk == "high", 5000.0).when(risk == "medium", 1500.0).otherwise(250.0),
        )
        .withColumn(
            "affected_sessions_estimate",
            F.when(risk == "high", 250).when(risk == "medium", 75).otherwise(10).cast("int"),
        )
        .withColumn("priority_score", priority.cast("double"))
        .withColumn(
            "recommended_escalation",
            F.when(risk == "high", "escalate_to_operations")
            .when(urgent, "escalate_to_operations")
            .when(risk == "medium", "monitor_and_review")
            .otherwise("log_only"),
        )
        .withColumn("impact_simulation_ts", F.lit(as_of))
    )


def backlog_by_priority(queue: DataFrame) -> DataFrame:
    return queue.groupBy("review_status", "review_priority").agg(
        F.count(F.lit(1)).alias("items"), F.min("review_created_ts").alias("oldest_created")
    )


def escalation_summary(impact: DataFrame) -> DataFrame:
    return impact.groupBy("recommended_escalation").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("estimated_revenue_at_risk").alias("revenue_at_risk"),
        F.sum("affected_sessions_estimate").cast("long").alias("sessions"),
        F.max("priority_score").alias("max_priority"),
    )


# -- operations briefing context --------------------------------------------------------
BRIEFING_FIELDS = [
    ("Event ID: ", "event_id"),
    ("Risk Level: ", "risk_level"),
    ("Confidence: ", "confidence"),
    ("Related Incident: ", "related_incident"),
    ("Review Status: ", "review_status"),
    ("Estimated Revenue at Risk: ", "estimated_revenue_at_risk"),
    ("Affected Sessions Estimate: ", "affected_sessions_estimate"),
    ("Priority Score: ", "priority_score"),
    ("Recommended Escalation: ", "recommended_escalation"),
]


def plain_number(value) -> str:
    """Integers as written; doubles as the shortest decimal that reads back to the same
    value, without exponent and with at least one decimal; null as empty."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        text = format(Decimal(repr(value)), "f")
        return text if "." in text else text + ".0"
    return str(value)


def briefing_context(impact: DataFrame, max_rows: int = 50) -> tuple[str, int, int]:
    """Context text of the ``max_rows`` highest-priority impact rows (priority
    descending with nulls last, then event_id, then request_id), with the numbers of
    rows included and left out. Only the bounded top rows reach the driver."""
    order = [F.col("priority_score").desc_nulls_last(), F.col("event_id"), F.col("request_id")]
    cols = [c for _, c in BRIEFING_FIELDS]
    top = impact.orderBy(*order).limit(max_rows).select(*cols).collect()
    total = impact.count()
    blocks = ["\n".join(label + plain_number(row[c]) for label, c in BRIEFING_FIELDS) for row in top]
    return "\n\n".join(blocks), len(top), total - len(top)
