"""Knowledge documents and their chunks.

Chunking is a per-row fold written with Spark's higher-order functions (``split``,
``transform``, ``filter``, ``aggregate``, ``posexplode``), so it runs in the JVM with
no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import strip_unicode

DOC_PATH = r"^kb/(incidents|playbooks)/([^/]+)$"
SECTION_SEPARATOR = "\n\n"


def read_documents(files: DataFrame) -> DataFrame:
    """One row per Markdown file directly under ``kb/incidents`` or ``kb/playbooks``:
    ``source_doc`` (file name), ``doc_type`` (incident or playbook), ``text``."""
    folder = F.regexp_extract("path", DOC_PATH, 1)
    name = F.regexp_extract("path", DOC_PATH, 2)
    return files.where(F.col("path").rlike(DOC_PATH) & F.lower(name).endswith(".md")).select(
        name.alias("source_doc"),
        F.when(folder == "incidents", "incident").otherwise("playbook").alias("doc_type"),
        F.col("content").alias("text"),
    )


def _pack_sections(text: Column, max_chars: int) -> Column:
    """Chunks of one text: sections split on a blank line, stripped, empties dropped,
    then packed greedily while ``len(chunk) + len(section) <= max_chars``. A section
    that does not fit closes the current chunk, even an empty one; long sections are
    never split."""
    sections = F.filter(
        F.transform(F.split(text, SECTION_SEPARATOR, -1), lambda s: strip_unicode(s)), lambda s: F.length(s) > 0
    )
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("cur"))

    def step(acc, s):
        fits = F.length(acc["cur"]) + F.length(s) <= F.lit(max_chars)
        joined = F.when(F.length(acc["cur"]) == 0, s).otherwise(F.concat(acc["cur"], F.lit(SECTION_SEPARATOR), s))
        return F.when(fits, F.struct(acc["done"].alias("done"), joined.alias("cur"))).otherwise(
            F.struct(F.concat(acc["done"], F.array(acc["cur"])).alias("done"), s.alias("cur"))
        )

    def finish(acc):
        return F.when(F.length(acc["cur"]) > 0, F.concat(acc["done"], F.array(acc["cur"]))).otherwise(acc["done"])

    return F.aggregate(sections, start, step, finish)


def chunk_documents(docs: DataFrame, max_chars: int = 900) -> DataFrame:
    """One row per chunk: ``chunk_id`` (file name without ``.md`` + ``_`` + index),
    ``source_doc``, ``doc_type``, 0-based ``chunk_index``, ``chunk_text``,
    ``created_at`` (the run time)."""
    exploded = docs.select(
        "source_doc", "doc_type", F.posexplode(_pack_sections(F.col("text"), max_chars)).alias("chunk_index", "chunk_text")
    )
    return exploded.select(
        F.concat(F.replace(F.col("source_doc"), F.lit(".md"), F.lit("")), F.lit("_"), F.col("chunk_index").cast("string")).alias(
            "chunk_id"
        ),
        "source_doc",
        "doc_type",
        F.col("chunk_index").cast("long").alias("chunk_index"),
        "chunk_text",
        F.current_timestamp().alias("created_at"),
    )
