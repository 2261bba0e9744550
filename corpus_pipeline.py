"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; every stage but the
last returns the columns of ``docs``. The stages are written one after the other, so each
one starts from a table and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.decontaminate import without_benchmark
from tidewatch.llm.language import keep_known_languages
from tidewatch.llm.neardup import one_of_each_group
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.personal import redact_documents
from tidewatch.session import materialize

STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", redact_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each on the table that the one before it wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
