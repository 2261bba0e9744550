"""Model-backed jobs: explain the worst anomalies, explain flagged events with retrieved
context, judge the grounded explanations, answer operations questions, and the
scheduled end-to-end run from raw messages to business impact.

Each job takes the scored events (or the tables it needs) and a client factory; see
:mod:`tidewatch.operators.enrichment`. Replies are written to their table before any
downstream step reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import enrichment as en
from tidewatch.operators import replies as rp
from tidewatch.operators import retrieval as rt
from tidewatch.operators import review as rv
from tidewatch.operators import scoring
from tidewatch.session import materialize
from tidewatch.sources.tables import TableStore

ENRICHED_COLUMNS = [
    "request_id", "event_id", "event_type", "timestamp", "value", "anomaly_score", "anomaly_flag", "event_summary", "user_intent",
    "risk_level", "risk_explanation", "confidence", "structured_output_valid", "error_message", "raw_response",
    "llm_model", "prompt_version", "enrichment_ts",
]
RAG_EXTRA = ["related_incident", "recommended_action", "source_document", "rag_context"]


STORED_INSIGHT_COLUMNS = [
    "request_id", "event_id", "event_type", "timestamp", "value", "anomaly_score", "anomaly_flag", "event_summary",
    "user_intent", "risk_level", "risk_explanation", "confidence", "structured_output_valid", "error_message",
    "raw_response", "llm_model", "prompt_version", "enrichment_ts",
]
STORED_RAG_COLUMNS = [
    "request_id", "event_id", "event_type", "timestamp", "value", "anomaly_score", "anomaly_flag", "risk_level",
    "confidence", "related_incident", "recommended_action", "source_document", "rag_context", "structured_output_valid",
    "error_message", "llm_model", "prompt_version", "enrichment_ts",
]
JUDGED_TEXTS = ["event_summary", "risk_explanation"]  # kept beside them for the judge
JUDGED_COLUMNS = [
    "request_id", "event_id", "explanation_id", "source_document", "related_incident", "risk_level", "rag_context",
    "relevance_score", "groundedness_score", "completeness_score", "overall_quality_score", "hallucination_risk",
    "hallucination_detected", "evaluation_summary", "recommended_improvement", "judge_model", "eval_version",
    "evaluation_ts", "structured_output_valid", "error_message",
]


def attach_replies(validated: DataFrame, scored: DataFrame) -> DataFrame:
    """Logged replies joined on event id to their scored events; replies whose event
    was not scored drop out. ``enrichment_ts`` is the reply time."""
    events = scored.select("event_id", "event_type", "timestamp", "value", "anomaly_score", "anomaly_flag")
    return validated.join(events, "event_id").withColumn("enrichment_ts", F.col("responded_at"))


def store_enriched_replies(validated: DataFrame, scored: DataFrame, store: TableStore) -> DataFrame:
    """Append logged explanation replies, valid or not, to ``gold_events_enriched``."""
    store.append(attach_replies(validated, scored).select(*STORED_INSIGHT_COLUMNS), "gold_events_enriched")
    return store.read(validated.sparkSession, "gold_events_enriched").select(*STORED_INSIGHT_COLUMNS)


def store_rag_replies(validated: DataFrame, scored: DataFrame, chunks: DataFrame, store: TableStore) -> DataFrame:
    """Append logged grounded replies to ``gold_events_enriched_rag``, with the context that
    their event's terms retrieve (``''`` when no chunk matches) and its documents' names in
    ``context_documents``."""
    with_terms = materialize(rt.retrieval_terms(attach_replies(validated, scored)), "replied-events")
    found = rt.retrieve_context(with_terms, chunks).withColumnsRenamed({"context": "rag_context", "documents": "context_documents"})
    store.append(found.select(*STORED_RAG_COLUMNS, *JUDGED_TEXTS, "context_documents"), "gold_events_enriched_rag")
    return store.read(validated.sparkSession, "gold_events_enriched_rag").select(*STORED_RAG_COLUMNS)


def store_judged_explanations(judged: DataFrame, store: TableStore) -> DataFrame:
    """Replace ``ai_quality_eval_metrics`` with every logged judgement, valid or not, and the
    stored grounded explanation that it rated. No model is called."""
    spark = judged.sparkSession
    stored = store.read(spark, "gold_events_enriched_rag").where(F.col("structured_output_valid"))
    explained = stored.select(
        F.col("request_id").alias("explanation_id"), "source_document", "related_incident", "risk_level", "rag_context"
    )
    rated = rp.judged_explanations(judged, stored).join(explained, "explanation_id", "left")
    store.overwrite(rated.withColumn("evaluation_ts", F.col("responded_at")).select(*JUDGED_COLUMNS), "ai_quality_eval_metrics")
    return store.read(spark, "ai_quality_eval_metrics").select(*JUDGED_COLUMNS)


def audit_cited_sources(documents: DataFrame, store: TableStore) -> DataFrame:
    """For each valid grounded explanation of the store, how many knowledge documents its
    citation names, and how many of those that the model was given."""
    stored = store.read(documents.sparkSession, "gold_events_enriched_rag").where(F.col("structured_output_valid"))
    return rt.cited_documents(stored.select("request_id", "event_id", "source_document", "context_documents"), documents).drop("context_documents")


def _explain(rows: DataFrame, client_factory, model: str, template, contract, as_of, partitions) -> DataFrame:
    prompts = en.render_prompts(rows, template)
    answered = en.complete_prompts(prompts, client_factory, partitions=partitions)
    keep = [c for c in answered.columns if c not in ("system_prompt", "user_prompt")]
    validated = en.merge_request_error(rp.validate_replies(answered, contract, keep=keep))
    return en.stamp_model(validated, model, as_of)


def enrich_top_anomalies(
    scored: DataFrame,
    store: TableStore,
    client_factory: en.ClientFactory,
    model: str,
    k: int | None = 5,
    as_of: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Explain the ``k`` lowest-scored flagged events (all flagged when ``k`` is None)
    and append the validated replies to ``gold_events_enriched``."""
    spark = scored.sparkSession
    rows = scoring.top_anomalies(scored, k).drop("rank") if k is not None else scoring.flagged(scored)
    out = _explain(rows, client_factory, model, en.INSIGHT_PROMPT, rp.INSIGHT, as_of, partitions)
    store.append(out.select(*ENRICHED_COLUMNS), "gold_events_enriched")
    return store.read(spark, "gold_events_enriched")


def rag_enrich_anomalies(
    scored: DataFrame,
    chunks: DataFrame,
    store: TableStore,
    client_factory: en.ClientFactory,
    model: str,
    min_value: float = 60.0,
    as_of: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Explain flagged events of value at least ``min_value`` with the context
    retrieved for their terms; append to ``gold_events_enriched_rag``."""
    spark = scored.sparkSession
    candidates = rt.retrieval_terms(scoring.select_anomalies(scored, min_value))
    with_context = rt.retrieve_context(candidates, chunks).withColumnRenamed("context", "rag_context")
    out = _explain(with_context, client_factory, model, en.RAG_PROMPT, rp.RAG_INSIGHT, as_of, partitions)
    store.append(out.select(*ENRICHED_COLUMNS, *RAG_EXTRA), "gold_events_enriched_rag")
    return store.read(spark, "gold_events_enriched_rag")


def judge_rag_outputs(
    spark: SparkSession,
    store: TableStore,
    client_factory: en.ClientFactory,
    judge_model: str,
    k: int | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Judge the stored valid grounded explanations, or only the ``k`` newest, and replace
    ``ai_quality_eval_metrics``."""
    rag = store.read(spark, "gold_events_enriched_rag").where(F.col("structured_output_valid"))
    order = [F.col("enrichment_ts").desc_nulls_last(), F.col("event_id")]
    picked = (rag if k is None else rag.orderBy(*order).limit(k)).withColumnRenamed("request_id", "explanation_id")
    answered = en.complete_prompts(en.render_prompts(picked, en.JUDGE_PROMPT), client_factory)
    keep = ["explanation_id", "event_id", "source_document", "related_incident", "risk_level", "raw_response", "request_error"]
    judged = en.merge_request_error(rp.validate_replies(answered.select(*keep), rp.JUDGEMENT, keep=keep))
    out = judged.select(
        "explanation_id", "event_id", "source_document", "related_incident", "risk_level",
        "relevance_score", "groundedness_score", "completeness_score",
        F.when(F.col("structured_output_valid"), rp.overall_quality(judged)).alias("overall_quality_score"),
        "hallucination_risk", "hallucination_detected", "evaluation_summary", "recommended_improvement",
        F.lit(judge_model).alias("judge_model"), F.lit(en.JUDGE_PROMPT.name).alias("eval_version"),
        (F.lit(as_of) if as_of is not None else F.current_timestamp()).alias("evaluation_ts"),
        "structured_output_valid", "error_message",
    )
    store.overwrite(out, "ai_quality_eval_metrics")
    return store.read(spark, "ai_quality_eval_metrics")


def ops_assistant_briefing(
    impact: DataFrame, questions: DataFrame, client_factory: en.ClientFactory, model: str, max_rows: int = 50
) -> DataFrame:
    """Answer each assistant question from the briefing context of the top impact rows."""
    context, included, omitted = rv.briefing_context(impact, max_rows)
    asks = questions.where(F.col("surface") == "assistant").select(
        "question_id", "question_text", F.lit(context).alias("context")
    )
    answered = en.complete_prompts(en.render_prompts(asks, en.BRIEFING_PROMPT), client_factory)
    return answered.select(
        "question_id", "question_text", F.col("raw_response").alias("answer"),
        F.col("request_error").alias("error_message"), F.lit(model).alias("llm_model"),
        F.lit(en.BRIEFING_PROMPT.name).alias("prompt_version"),
        F.lit(included).cast("int").alias("rows_included"), F.lit(omitted).cast("long").alias("rows_omitted"),
        "responded_at",
    )
