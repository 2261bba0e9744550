"""Explanations, grounded explanations, judgements and briefings from a chat model.

The model is supplied by the user as a *client factory*: a picklable callable that
returns a client ``(system_prompt, user_prompt) -> reply text`` and raises on failure.
Each Python worker builds one client and calls it for the rows of its partition, with
bounded retries; every row keeps one reply or one error code. Model calls are side
effects, so callers persist the replies (a table write) before anything else reads
them, and Spark's re-execution of a stage never calls the model twice for a stored
reply. Concurrency is bounded by the number of partitions handed to the model.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.session import ship_package

ClientFactory = Callable[[], Callable[[str, str], str]]


@dataclass(frozen=True)
class PromptTemplate:
    """A system message and a user message whose ``{column}`` fields are filled from
    the row (null fields render as empty text)."""

    name: str
    system: str
    user: str


INSIGHT_PROMPT = PromptTemplate(
    name="insight-v4",
    system=(
        "You review anomalous web events for an operations team. Answer with a single JSON object and "
        "nothing else. Keys: event_summary (string), user_intent (string), risk_level (one of low, medium, "
        "high), risk_explanation (string), confidence (number from 0 to 1)."
    ),
    user=(
        "Event id: {event_id}\nEvent type: {event_type}\nEvent time: {timestamp}\nValue: {value}\n"
        "Anomaly score: {anomaly_score}\nAnomaly flag: {anomaly_flag}\nExplain what happened and how risky it is."
    ),
)

RAG_PROMPT = PromptTemplate(
    name="rag-context-v2",
    system=(
        "You review anomalous web events using the operations documents provided. Answer with a single JSON "
        "object and nothing else. Keys: event_summary, user_intent, risk_level (one of low, medium, high), "
        "risk_explanation, confidence (number from 0 to 1), related_incident, recommended_action, "
        "source_document (the Source name of the document you relied on)."
    ),
    user=(
        "Event id: {event_id}\nEvent type: {event_type}\nEvent time: {timestamp}\nValue: {value}\n"
        "Anomaly score: {anomaly_score}\n\nRetrieved operations context:\n{rag_context}"
    ),
)

JUDGE_PROMPT = PromptTemplate(
    name="judge-v1",
    system=(
        "You grade explanations of anomalous events. Answer with a single JSON object and nothing else. Keys: "
        "relevance_score, groundedness_score, completeness_score (integers 1 to 5), hallucination_risk (one of "
        "low, medium, high), hallucination_detected (true or false), evaluation_summary, recommended_improvement."
    ),
    user=(
        "Event id: {event_id}\nRisk level given: {risk_level}\nSummary: {event_summary}\nRisk explanation: "
        "{risk_explanation}\nRelated incident: {related_incident}\nRecommended action: {recommended_action}\n"
        "Source document: {source_document}\n\nContext the explanation was given:\n{rag_context}"
    ),
)

BRIEFING_PROMPT = PromptTemplate(
    name="ops-v1",
    system=(
        "You are an operations assistant. Answer the analyst's question only from the impact records given; "
        "say so when they do not contain the answer. Reply in Markdown."
    ),
    user="Impact records:\n{context}\n\nQuestion: {question_text}",
)


def _fill(template: str) -> Column:
    """Concatenate the literal text and the ``{column}`` fields of a template."""
    import re

    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{([A-Za-z_][A-Za-z0-9_]*)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.coalesce(F.col(m.group(1)).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_prompts(df: DataFrame, template: PromptTemplate) -> DataFrame:
    """Add ``system_prompt``, ``user_prompt``, ``prompt_version`` and ``request_id``
    (a hash of the prompts, so a request is identified by what it asks)."""
    rendered = df.withColumns(
        {
            "system_prompt": F.lit(template.system),
            "user_prompt": _fill(template.user),
            "prompt_version": F.lit(template.name),
        }
    )
    return rendered.withColumn("request_id", F.xxhash64("prompt_version", "system_prompt", "user_prompt"))


REPLY_FIELDS = [
    T.StructField("raw_response", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("request_error", T.StringType()),
    T.StructField("responded_at", T.TimestampType()),
]


def complete_prompts(
    prompts: DataFrame,
    client_factory: ClientFactory,
    max_attempts: int = 3,
    backoff_seconds: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """One reply per row from the executors.

    Adds ``raw_response`` (null when every attempt failed), ``attempts``,
    ``request_error`` (null on success, else ``request_failed: <error type>``) and
    ``responded_at``; reply columns already present are replaced. ``partitions``
    bounds how many tasks call the model at once.
    """
    ship_package(prompts.sparkSession)
    prompts = prompts.drop(*[f.name for f in REPLY_FIELDS])
    schema = T.StructType(prompts.schema.fields + REPLY_FIELDS)
    source = prompts.repartition(partitions) if partitions else prompts

    def call(batches):
        client = client_factory()
        for pdf in batches:
            replies, attempts, errors, times = [], [], [], []
            for system, user in zip(pdf["system_prompt"], pdf["user_prompt"]):
                reply, error, n = None, None, 0
                while n < max_attempts:
                    n += 1
                    try:
                        reply = client(system or "", user or "")
                        error = None
                        break
                    except Exception as exc:
                        error = "request_failed: " + type(exc).__name__
                        if n < max_attempts:
                            time.sleep(backoff_seconds * 2 ** (n - 1))
                replies.append(reply)
                attempts.append(n)
                errors.append(error)
                times.append(pd.Timestamp.now(tz="UTC") if reply is not None else None)
            pdf = pdf.copy()
            pdf["raw_response"] = replies
            pdf["attempts"] = pd.array(attempts, dtype="Int32")
            pdf["request_error"] = errors
            pdf["responded_at"] = pd.to_datetime(pd.Series(times, dtype="object"), utc=True)
            yield pdf

    return source.mapInPandas(call, schema)


def stamp_model(df: DataFrame, model: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Record the model name and the enrichment time (``as_of``, else the reply time)."""
    ts = F.lit(as_of) if as_of is not None else F.col("responded_at")
    return df.withColumn("llm_model", F.lit(model)).withColumn("enrichment_ts", ts)


def merge_request_error(validated: DataFrame) -> DataFrame:
    """A failed request is an invalid row whose error is the request error."""
    return validated.withColumn(
        "error_message", F.coalesce(F.col("request_error"), F.col("error_message"))
    ).withColumn(
        "structured_output_valid", F.col("structured_output_valid") & F.col("request_error").isNull()
    )
