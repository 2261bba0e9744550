"""Parsing of event timestamps and numeric text, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import WHITESPACE_CLASS

# ISO-like event time: date, 'T' or a space, time, optional 1-6 fraction digits,
# optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

_NUMERAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SPECIAL = r"(?i:nan|-?infinity)"
NUMERIC_TEXT_PATTERN = (
    "(?U)^" + WHITESPACE_CLASS + "*(" + _NUMERAL + "|" + _SPECIAL + ")" + WHITESPACE_CLASS + r"*\z"
)


def parse_event_time(text: Column) -> Column:
    """Instant of an event-time string; no zone means UTC. Other strings give null.

    One regular expression checks the shape; the ISO form is then assembled with
    substring operations (a space becomes 'T', a missing zone becomes 'Z'), and Spark's
    cast validates the calendar and applies the offset, whatever the session zone.
    """
    date_part = F.substring(text, 1, 10)
    rest = F.substring(text, 12, 64)
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    iso = F.concat(date_part, F.lit("T"), rest, F.when(~zoned, F.lit("Z")).otherwise(F.lit("")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp"))


def parse_numeric_text(text: Column) -> Column:
    """Double value of a decimal numeral (sign, fraction and exponent optional) with
    surrounding white space ignored, or of NaN, Infinity or -Infinity in any case. Else
    null, also for a signed NaN or ``+Infinity``."""
    core = F.regexp_extract(text, NUMERIC_TEXT_PATTERN, 1)
    low = F.lower(core)
    return (
        F.when(core == "", F.lit(None).cast("double"))
        .when(low.endswith("nan"), F.lit(float("nan")))
        .when(low.endswith("infinity"), F.when(low.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(core.try_cast("double"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_index(ts: Column) -> Column:
    """Whole hours since the epoch, in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
