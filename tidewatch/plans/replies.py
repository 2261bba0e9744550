"""Jobs over the model reply log: validation against the three reply contracts,
validity and confidence metrics, the evaluation log, latency and retry profile, and
the judge's quality scores."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import replies as rp
from tidewatch.operators.events import attach_rank
from tidewatch.operators.vectors import global_rank
from tidewatch.session import materialize, new_run_store
from tidewatch.sources import inputs
from tidewatch.sources.tables import TableStore

INSIGHT_COLUMNS = [
    "request_id", "event_id", "llm_model", "prompt_version", "event_summary", "user_intent", "risk_level",
    "risk_explanation", "confidence", "structured_output_valid", "error_message", "raw_response",
]
RAG_COLUMNS = [
    "request_id", "event_id", "llm_model", "prompt_version", "event_summary", "user_intent", "risk_level",
    "risk_explanation", "confidence", "related_incident", "recommended_action", "source_document",
    "structured_output_valid", "error_message", "raw_response",
]
JUDGE_COLUMNS = [
    "request_id", "event_id", "relevance_score", "groundedness_score", "completeness_score", "overall_quality_score",
    "hallucination_risk", "hallucination_detected", "evaluation_summary", "recommended_improvement", "judge_model",
    "eval_version", "structured_output_valid", "error_message",
]
REPLAYED_COLUMNS = [
    "request_id", "task", "event_id", "tries", "llm_model", "prompt_version", "event_summary", "user_intent", "risk_level",
    "risk_explanation", "confidence", "related_incident", "recommended_action", "source_document",
    "structured_output_valid", "error_message", "raw_response", "enrichment_ts",
]
# DuckDB statement of reply_latency_and_retry_profile over the model_replies table.
REPLY_LATENCY_PROFILE_SQL = """
SELECT task, model,
       count(*) AS requests,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (WHERE status_code IS NULL) AS no_reply,
       count(*) FILTER (WHERE status_code = 200) AS ok_replies,
       avg((epoch_us(responded_at) - epoch_us(requested_at)) / 1000.0)
           FILTER (WHERE status_code = 200 AND responded_at IS NOT NULL) AS avg_latency_ms,
       max((epoch_us(responded_at) - epoch_us(requested_at)) / 1000.0)
           FILTER (WHERE status_code = 200 AND responded_at IS NOT NULL) AS max_latency_ms
FROM model_replies
GROUP BY task, model
"""

# White space as Python's str.strip() and the library's strip remove it: Unicode
# White_Space plus U+001C..U+001F (U+FEFF excluded), as an RE2 character class.
_WS = r"[\t\n\x0b\f\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# DuckDB statement of strip_reply_fences over the model_replies table.
STRIP_REPLY_FENCES_SQL = f"""
WITH c0 AS (
    SELECT request_id, task, regexp_replace(raw_response, '^{_WS}+|{_WS}+$', '', 'g') AS c
    FROM model_replies WHERE status_code = 200 AND raw_response IS NOT NULL
), c1 AS (
    SELECT request_id, task,
           CASE WHEN starts_with(c, '```json') THEN regexp_replace(substr(c, 8), '^{_WS}+|{_WS}+$', '', 'g') ELSE c END AS c
    FROM c0
), c2 AS (
    SELECT request_id, task,
           CASE WHEN starts_with(c, '```') THEN regexp_replace(substr(c, 4), '^{_WS}+|{_WS}+$', '', 'g') ELSE c END AS c
    FROM c1
)
SELECT request_id, task,
       CASE WHEN ends_with(c, '```') THEN regexp_replace(substr(c, 1, length(c) - 3), '^{_WS}+|{_WS}+$', '', 'g')
            ELSE c END AS cleaned
FROM c2
"""

_KEEP = ["request_id", "event_id", "model", "prompt_version", "raw_response", "responded_at"]


def answered(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Replies of one task that came back with status 200."""
    return inputs.model_replies(spark, data_dir).where((F.col("task") == task) & (F.col("status_code") == 200))


def insight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated explanation replies, with ``responded_at`` kept for storage."""
    v = rp.validate_replies(answered(spark, data_dir, "insight"), rp.INSIGHT, keep=_KEEP)
    return v.withColumnRenamed("model", "llm_model")


def rag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    v = rp.validate_replies(answered(spark, data_dir, "rag_insight"), rp.RAG_INSIGHT, keep=_KEEP)
    return v.withColumnRenamed("model", "llm_model")


def judge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    v = rp.validate_replies(answered(spark, data_dir, "judgement"), rp.JUDGEMENT, keep=[*_KEEP, "requested_at"])
    return v.select(
        "*", F.when(F.col("structured_output_valid"), rp.overall_quality(v)).alias("overall_quality_score")
    ).withColumnRenamed("model", "judge_model").withColumnRenamed("prompt_version", "eval_version")


# -- registered queries -----------------------------------------------------------------
def strip_reply_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.model_replies(spark, data_dir).where(
        (F.col("status_code") == 200) & F.col("raw_response").isNotNull()
    )
    return rp.strip_fences(rows, "raw_response", "cleaned", ["request_id", "task"])


def validate_insight_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insight_rows(spark, data_dir).select(*INSIGHT_COLUMNS)


def validate_rag_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag_rows(spark, data_dir).select(*RAG_COLUMNS)


def validate_judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_rows(spark, data_dir).select(*JUDGE_COLUMNS)


def reply_validity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.validity_rate(insight_rows(spark, data_dir))


def recheck_output_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = insight_rows(spark, data_dir)
    return rows.select("request_id", rp.recheck_validity(rows).alias("valid_recheck"))


def enrichment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.enrichment_metrics(insight_rows(spark, data_dir))


def enrichment_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.enrichment_metrics(insight_rows(spark, data_dir), by=["llm_model", "prompt_version"])


def log_enrichment_metrics(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "enrichment-eval",
    run_timestamp: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc),
    store: TableStore | None = None,
) -> DataFrame:
    """Append this run's metrics per model and prompt version to
    ``ai_enrichment_eval_metrics`` and its parameters to ``run_tracking``."""
    store = store or new_run_store(spark, "eval")
    started = time.perf_counter()
    metrics = rp.enrichment_metrics(insight_rows(spark, data_dir), by=["llm_model", "prompt_version"])
    metrics = materialize(metrics)
    elapsed = time.perf_counter() - started
    rows = metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_timestamp).alias("run_timestamp"),
        "*",
        F.lit(float(elapsed)).alias("total_runtime_seconds"),
        F.lit("validity recomputed from stored fields; unknown counts as invalid").alias("notes"),
    )
    store.append(rows, "ai_enrichment_eval_metrics")
    tracking = spark.createDataFrame(
        [(run_id, run_timestamp, "evaluation", "group_by", "llm_model,prompt_version", float(elapsed))],
        "run_id string, run_timestamp timestamp, kind string, param string, value string, runtime_seconds double",
    )
    store.append(tracking, "run_tracking")
    return store.read(spark, "ai_enrichment_eval_metrics").where(F.col("run_id") == run_id)


def reply_latency_and_retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.latency_profile(inputs.model_replies(spark, data_dir))


def judge_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.judge_summary(judge_rows(spark, data_dir).where(F.col("structured_output_valid")))


def rank_outputs_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = judge_rows(spark, data_dir).where(F.col("structured_output_valid")).select(
        "request_id", "event_id", "overall_quality_score", "hallucination_risk", "hallucination_detected"
    )
    ranked = global_rank(valid, [F.col("overall_quality_score").desc(), F.col("request_id")])
    return ranked.select("rank", "request_id", "event_id", "overall_quality_score", "hallucination_risk", "hallucination_detected")


def judge_candidates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    valid = rag_rows(spark, data_dir).where(F.col("structured_output_valid")).select(
        "request_id", "event_id", "risk_level", "related_incident", "source_document",
        F.col("responded_at").alias("enrichment_ts"),
    )
    order = [F.col("enrichment_ts").desc_nulls_last(), F.col("request_id")]
    return attach_rank(valid.orderBy(*order).limit(k), order)


def replay_model_replies(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    insight: rp.Contract = rp.INSIGHT,
    grounded: rp.Contract = rp.RAG_INSIGHT,
) -> DataFrame:
    """Rebuild ``gold_events_enriched`` and ``gold_events_enriched_rag`` from the reply log
    alone, validated against the given contracts. Both tables are replaced, so a rerun adds
    nothing. Returns the rows of both; fields that a contract lacks are null."""
    store = store or new_run_store(spark, "replayed")
    log = inputs.model_replies(spark, data_dir).where(F.col("task").isin("insight", "rag_insight"))
    requests = materialize(rp.answered_requests(log), "answered-requests")
    keep = ["request_id", "task", "event_id", "tries", "model", "prompt_version", "raw_response", "responded_at"]
    both = []
    for task, contract, table in (("insight", insight, "gold_events_enriched"), ("rag_insight", grounded, "gold_events_enriched_rag")):
        rows = rp.validate_replies(requests.where(F.col("task") == task), contract, keep=keep)
        store.overwrite(rows.withColumnsRenamed({"model": "llm_model", "responded_at": "enrichment_ts"}), table)
        both.append(store.read(spark, table))
    return both[0].unionByName(both[1], allowMissingColumns=True).select(*REPLAYED_COLUMNS)
