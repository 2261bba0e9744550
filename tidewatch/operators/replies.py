"""Validation of chat-model replies against structured contracts, and reply metrics.

A reply is cleaned of white space and Markdown code fences, then must be exactly one
JSON object (nothing before or after, double quotes only) whose fields satisfy the
contract. Every reply stays a row: valid rows carry the parsed fields, invalid rows
carry nulls, ``structured_output_valid = false`` and a stable error code. Parsing uses
Spark's variant type, so validation runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.jsonfields import is_json_object, json_type, strict_json_document
from tidewatch.functions.parsing import parse_numeric_text
from tidewatch.functions.text import strip_unicode
from tidewatch.operators.running import running

RISK_LEVELS = ("low", "medium", "high")
_NUMERIC_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")
_WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


@dataclass(frozen=True)
class Contract:
    """Fields a reply must hold: plain strings, enumerations, numbers in a range,
    integers in a range and booleans."""

    strings: tuple[str, ...] = ()
    enums: dict = field(default_factory=dict)
    unit_numbers: tuple[str, ...] = ()
    ratings: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    rating_range: tuple[int, int] = (1, 5)

    def names(self) -> list[str]:
        return [*self.strings, *self.enums, *self.unit_numbers, *self.ratings, *self.booleans]


INSIGHT = Contract(
    strings=("event_summary", "user_intent", "risk_explanation"),
    enums={"risk_level": RISK_LEVELS},
    unit_numbers=("confidence",),
)
RAG_INSIGHT = Contract(
    strings=("event_summary", "user_intent", "risk_explanation", "related_incident", "recommended_action", "source_document"),
    enums={"risk_level": RISK_LEVELS},
    unit_numbers=("confidence",),
)
JUDGEMENT = Contract(
    strings=("evaluation_summary", "recommended_improvement"),
    enums={"hallucination_risk": RISK_LEVELS},
    ratings=("relevance_score", "groundedness_score", "completeness_score"),
    booleans=("hallucination_detected",),
)


def strip_fences(df: DataFrame, raw: str, out: str, keep: list[str]) -> DataFrame:
    """``out`` = ``raw`` with white space stripped; then, in turn, a leading lower-case
    ```json fence, a leading ``` fence and a trailing ``` fence removed, stripping
    again after each. Each step is its own projection, so no step is re-evaluated."""
    step = df.select(*keep, strip_unicode(F.col(raw)).alias(out))
    c = F.col(out)
    step = step.select(*keep, F.when(c.startswith("```json"), strip_unicode(F.substring(c, 8, 1 << 30))).otherwise(c).alias(out))
    step = step.select(*keep, F.when(c.startswith("```"), strip_unicode(F.substring(c, 4, 1 << 30))).otherwise(c).alias(out))
    return step.select(
        *keep, F.when(c.endswith("```"), strip_unicode(F.regexp_replace(c, "```\\z", ""))).otherwise(c).alias(out)
    )


def _is_numeric_type(t: Column) -> Column:
    cond = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        cond = cond | t.startswith(p)
    return cond


def _path(name: str) -> str:
    return "$[0]." + name


def _field_checks(doc: Column, contract: Contract) -> dict[str, tuple[Column, Column]]:
    """Per field: (parsed value, is valid)."""
    out: dict[str, tuple[Column, Column]] = {}
    for name in contract.strings:
        t = json_type(doc, _path(name))
        out[name] = (F.try_variant_get(doc, _path(name), "string"), F.coalesce(t == "STRING", F.lit(False)))
    for name, allowed in contract.enums.items():
        t = json_type(doc, _path(name))
        v = F.try_variant_get(doc, _path(name), "string")
        out[name] = (v, F.coalesce((t == "STRING") & v.isin(*allowed), F.lit(False)))
    for name in contract.unit_numbers:
        t = json_type(doc, _path(name))
        text = F.try_variant_get(doc, _path(name), "string")
        num = (
            F.when(_is_numeric_type(t), F.try_variant_get(doc, _path(name), "double"))
            .when(t == "STRING", parse_numeric_text(text))
        )
        ok = F.coalesce(num.between(0.0, 1.0), F.lit(False))
        out[name] = (num, ok)
    lo, hi = contract.rating_range
    for name in contract.ratings:
        t = json_type(doc, _path(name))
        as_double = F.try_variant_get(doc, _path(name), "double")
        text = F.try_variant_get(doc, _path(name), "string")
        whole = (
            F.when(_is_numeric_type(t) & (F.floor(as_double) == as_double), as_double)
            .when((t == "STRING") & text.rlike(_WHOLE_TEXT), F.trim(text).cast("double"))
        )
        ok = F.coalesce(whole.between(float(lo), float(hi)), F.lit(False))
        out[name] = (whole.cast("int"), ok)
    for name in contract.booleans:
        t = json_type(doc, _path(name))
        text = F.lower(F.try_variant_get(doc, _path(name), "string"))
        value = (
            F.when(t == "BOOLEAN", F.try_variant_get(doc, _path(name), "boolean"))
            .when((t == "STRING") & (text == "true"), F.lit(True))
            .when((t == "STRING") & (text == "false"), F.lit(False))
        )
        out[name] = (value, value.isNotNull())
    return out


def validate_replies(replies: DataFrame, contract: Contract, raw: str = "raw_response", keep: list[str] | None = None) -> DataFrame:
    """One row per reply: ``keep`` columns, the contract's fields (null unless valid),
    ``structured_output_valid`` and ``error_message`` (null when valid).

    Error codes: ``empty_reply``, ``invalid_json`` (not exactly one JSON value),
    ``not_an_object``, ``invalid_fields: a, b`` (missing, null or out of contract).
    """
    keep = list(keep if keep is not None else replies.columns)
    cleaned = strip_fences(replies, raw, "_clean", keep)
    cleaned = cleaned.select(*keep, F.coalesce(F.col("_clean"), F.lit("")).alias("_clean"))
    parsed = cleaned.select(*keep, "_clean", strict_json_document(F.col("_clean")).alias("_doc"))
    doc = F.col("_doc")
    checks = _field_checks(doc, contract)
    names = contract.names()
    bad_list = F.array_compact(F.array(*[F.when(~ok, F.lit(n)) for n, (_, ok) in checks.items()]))
    staged = parsed.select(
        *keep,
        F.col("_clean"),
        doc.isNotNull().alias("_json_ok"),
        is_json_object(doc).alias("_obj_ok"),
        bad_list.alias("_bad"),
        *[v.alias("_v_" + n) for n, (v, _) in checks.items()],
    )
    valid = F.col("_json_ok") & F.col("_obj_ok") & (F.size("_bad") == 0)
    error = (
        F.when(F.col("_clean") == "", F.lit("empty_reply"))
        .when(~F.col("_json_ok"), F.lit("invalid_json"))
        .when(~F.col("_obj_ok"), F.lit("not_an_object"))
        .when(F.size("_bad") > 0, F.concat(F.lit("invalid_fields: "), F.array_join("_bad", ", ")))
    )
    fields = [F.when(valid, F.col("_v_" + n)).alias(n) for n in names]
    # Leave through a one-row generator so filters on validity do not get pushed
    # beneath the parse and re-evaluate it per predicate.
    result = F.struct(*fields, valid.alias("structured_output_valid"), error.alias("error_message"))
    return staged.select(*keep, F.inline(F.array(result)))


def recheck_validity(rows: DataFrame) -> Column:
    """Three-valued AND of: the three texts not null, risk level in the enumeration,
    confidence within [0, 1]. Unknown stays null."""
    return (
        F.col("event_summary").isNotNull()
        & F.col("user_intent").isNotNull()
        & F.col("risk_explanation").isNotNull()
        & F.col("risk_level").isin(*RISK_LEVELS)
        & F.col("confidence").between(0.0, 1.0)
    )


def validity_rate(validated: DataFrame) -> DataFrame:
    """Total, valid (stored flag) and percent valid to 2 places; null on no rows."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("structured_output_valid")).alias("valid_outputs")
    ).select(
        "total_rows",
        "valid_outputs",
        F.round(F.try_divide(F.col("valid_outputs") * 100.0, F.col("total_rows")), 2).alias("validity_pct"),
    )


def enrichment_metrics(validated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts of valid and invalid outputs by the recomputed flag (null counts as
    invalid) and confidence statistics; every null result becomes 0."""
    by = list(by or [])
    rows = validated.withColumn("_valid", recheck_validity(validated))
    grouped = rows.groupBy(*by) if by else rows
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_valid")).alias("valid_outputs"),
        F.avg("confidence").alias("avg_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )
    return agg.select(
        *by,
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("valid_outputs", F.lit(0)).cast("long").alias("valid_outputs"),
        (F.col("total_rows") - F.col("valid_outputs")).cast("long").alias("invalid_outputs"),
        F.coalesce(F.try_divide(F.col("valid_outputs") * 100.0, F.col("total_rows")), F.lit(0.0)).alias(
            "structured_output_validity_pct"
        ),
        F.coalesce("avg_confidence", F.lit(0.0)).alias("avg_confidence"),
        F.coalesce("min_confidence", F.lit(0.0)).alias("min_confidence"),
        F.coalesce("max_confidence", F.lit(0.0)).alias("max_confidence"),
    )


def latency_profile(replies: DataFrame) -> DataFrame:
    """Per task and model: requests, retries, failures, missing replies, successes and
    reply latency in milliseconds."""
    ok = F.col("status_code") == 200
    latency = (F.unix_micros("responded_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    timed = F.when(ok & F.col("responded_at").isNotNull(), latency)
    return replies.groupBy("task", "model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
        F.count_if(F.col("status_code").isNull()).alias("no_reply"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("ok_replies"),
        F.avg(timed).alias("avg_latency_ms"),
        F.max(timed).alias("max_latency_ms"),
    )


def judge_summary(judged: DataFrame) -> DataFrame:
    """Number judged, four mean ratings rounded to 2 places, hallucinations flagged."""
    return judged.agg(
        F.count(F.lit(1)).alias("total_judged"),
        F.round(F.avg("relevance_score"), 2).alias("avg_relevance"),
        F.round(F.avg("groundedness_score"), 2).alias("avg_groundedness"),
        F.round(F.avg("completeness_score"), 2).alias("avg_completeness"),
        F.round(F.avg("overall_quality_score"), 2).alias("avg_overall"),
        F.count_if(F.col("hallucination_detected")).alias("hallucinations"),
    )


def overall_quality(judged: DataFrame) -> Column:
    """Mean of the three ratings, rounded half away from zero to 2 places."""
    total = F.col("relevance_score") + F.col("groundedness_score") + F.col("completeness_score")
    return F.round(total.cast("decimal(10,0)") / F.lit(3), 2).cast("double")


def answered_requests(log: DataFrame) -> DataFrame:
    """One row per request of the reply log that ever succeeded: its last try with status 200,
    and ``tries``, the number of all its tries.

    Every try has its own ``request_id``. Tries of equal task, event, model and prompt version
    belong to one request from a first attempt until the next first attempt; tries before any
    first attempt form a request of their own.
    """
    keys = ["task", "event_id", "model", "prompt_version"]
    order = ["requested_at", "attempt", "request_id"]
    numbered = running(
        log, keys, "requested_at", [F.col(c) for c in order], (F.col("attempt") == 1).cast("long"), "_request",
        F.sum, lambda before, within: F.coalesce(before, F.lit(0)) + within,
    )
    succeeded = F.when(F.col("status_code") == 200, F.struct(*order, "raw_response", "responded_at"))
    requests = numbered.groupBy(*keys, "_request").agg(F.count(F.lit(1)).alias("tries"), F.max(succeeded).alias("_last"))
    return requests.where(F.col("_last").isNotNull()).select(*keys, "tries", "_last.*")


def judged_explanations(judged: DataFrame, explanations: DataFrame) -> DataFrame:
    """``judged`` with ``explanation_id``: of the explanations of the same event, the one with
    the latest ``enrichment_ts`` not after the judgement's ``requested_at`` (ties: the smallest
    ``request_id``). Null where there is none, or no event id."""
    given = explanations.where(F.col("enrichment_ts").isNotNull()).select(
        "event_id", F.col("enrichment_ts").alias("at"), F.lit(None).cast("long").alias("judgement"),
        F.struct(F.col("enrichment_ts").alias("at"), (-F.col("request_id")).alias("smallest")).alias("given"),
    )
    asked = judged.select("event_id", F.col("requested_at").alias("at"), F.col("request_id").alias("judgement"))
    events = given.unionByName(asked, allowMissingColumns=True).where(F.col("event_id").isNotNull() & F.col("at").isNotNull())
    latest = running(
        events, ["event_id"], "at", [F.col("at"), F.col("judgement").asc_nulls_first()], F.col("given"), "latest", F.max, F.greatest
    )
    found = latest.where(F.col("judgement").isNotNull()).select(
        F.col("judgement").alias("request_id"), (-F.col("latest.smallest")).alias("explanation_id")
    )
    return judged.join(found, "request_id", "left")
