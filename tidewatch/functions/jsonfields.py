"""Strict JSON decoding with Spark's variant type.

``from_json`` and ``get_json_object`` are lenient (single quotes, trailing text) and
re-print numbers (``73.10`` becomes ``73.1``). Here a text is accepted only when it is
exactly one JSON value: it is wrapped as ``[<text>,<hash of text>]`` and parsed with
``try_parse_json``; anything after the value breaks the wrapper or moves the hash out
of second place. Number fields keep the digits as written, recovered from the source
text and checked against the parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import regex_literal

_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_KEY_OR_STRING = r'("(?:[^"\\]|\\.)*+"\s*+:)|"(?:[^"\\]|\\.)*+"'
_INNERMOST = r"[\[{][^\[\]{}]*+[\]}]"
_DEPTH = 8  # levels of nesting that are looked past for a number's digits
_NUMERIC_TYPES = ("DECIMAL", "DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")


def strict_json_document(text: Column) -> Column:
    """Variant of a one-element array holding the document, or null unless ``text`` is
    exactly one JSON value (white space around it allowed)."""
    digest = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]"))
    parsed = F.try_parse_json(wrapped)
    tail_ok = F.try_variant_get(parsed, "$[1]", "bigint") == digest
    return F.when(tail_ok, parsed)


def json_type(doc: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BOOLEAN``, ``DECIMAL(4,2)``,
    ``OBJECT<...>``, ``VOID`` for JSON null), null when absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_json_object(doc: Column, path: str = "$[0]") -> Column:
    return F.coalesce(json_type(doc, path).startswith("OBJECT"), F.lit(False))


def _is_numeric(type_name: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_TYPES:
        cond = cond | type_name.startswith(prefix)
    return cond


def json_text_field(doc: Column, source: Column, key: str) -> Column:
    """A top-level field of the document in ``doc`` as text.

    Strings give their decoded content; numbers and booleans give their JSON text as
    written in ``source``; JSON null or absence gives null. Where the key occurs again in
    nested values, those are taken out of the text before the digits are read.
    """
    path = "$[0]." + key if key.isidentifier() else "$[0]['" + key + "']"
    parsed_text = F.try_variant_get(doc, path, "string")
    type_name = json_type(doc, path)
    pattern = '"' + regex_literal(key) + r'"\s*:\s*' + _JSON_NUMBER
    top = F.regexp_replace(F.regexp_replace(source, _KEY_OR_STRING, "$1"), r"^\s*\{|\}\s*$", "")
    for _ in range(_DEPTH):
        top = F.regexp_replace(top, _INNERMOST, "0")
    repeated = F.regexp_count(source, F.lit(pattern)) > 1
    written = F.regexp_extract(F.when(repeated, top).otherwise(source), pattern, 1)
    same_number = written.try_cast("double") == F.try_variant_get(doc, path, "double")
    return (
        F.when(type_name == "VOID", F.lit(None).cast("string"))
        .when(_is_numeric(type_name) & same_number, written)
        .otherwise(parsed_text)
    )
