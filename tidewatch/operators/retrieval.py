"""Keyword retrieval of incident context for anomalous events.

Terms come from each event's type, flag and value. Retrieval runs once per distinct
term set, not once per event, and is then joined back. A chunk matches a term set when
its lower-cased text contains any of the set's terms: each chunk is tested against the
small list of distinct terms (a Column expression per term), the hits are exploded to
``(chunk, term)`` rows and equi-joined to ``(term_set, term)``, so no chunk is ever
paired with a term set it does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import strip_unicode

HIGH_VALUE_TERMS = ["high", "suspicious", "fraud", "repeated"]
CHUNK_KEYS = ["doc_type", "source_doc", "chunk_index"]


def retrieval_terms(scored: DataFrame, threshold: float = 60.0, high_terms: list[str] = HIGH_VALUE_TERMS) -> DataFrame:
    """``terms`` = [lower-cased type] + ['anomaly' if flagged] + high-value terms if
    ``value >= threshold``; ``term_set`` joins them with single spaces."""
    terms = F.concat(
        F.array(F.lower(F.col("event_type"))),
        F.when(F.col("anomaly_flag") == -1, F.array(F.lit("anomaly"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("value") >= F.lit(threshold), F.array(*[F.lit(t) for t in high_terms])).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return scored.withColumn("terms", terms).withColumn("term_set", F.array_join("terms", " "))


def term_sets(terms: DataFrame) -> DataFrame:
    """Distinct ``(term_set, terms)`` pairs."""
    return terms.select("term_set", "terms").dropDuplicates(["term_set"])


def keyword_matches(sets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every ``(term_set, chunk)`` where the chunk's lower-cased text contains a term.

    The distinct terms are collected to build one ``contains`` test per term; their
    number is bounded by the event types and the fixed high-value words.
    """
    pairs = sets.select("term_set", F.explode("terms").alias("term")).distinct()
    vocabulary = sorted({r["term"] for r in pairs.select("term").distinct().collect()})
    spark = chunks.sparkSession
    if not vocabulary:
        return spark.createDataFrame([], "term_set string, chunk_id string, doc_type string, source_doc string, chunk_index bigint")
    low = F.lower(F.col("chunk_text"))
    hits = F.filter(
        F.array(*[F.when(low.contains(F.lit(t)), F.lit(t)) for t in vocabulary]), lambda x: x.isNotNull()
    )
    chunk_terms = chunks.select("chunk_id", *CHUNK_KEYS, F.explode(hits).alias("term"))
    joined = chunk_terms.join(F.broadcast(pairs), "term")
    return joined.select("term_set", "chunk_id", *CHUNK_KEYS).dropDuplicates(["term_set", *CHUNK_KEYS])


def first_chunk_per_doc(matches: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each document's earliest matching chunk per term set (not its best)."""
    first = matches.groupBy("term_set", "doc_type", "source_doc").agg(F.min("chunk_index").alias("chunk_index"))
    return first.join(chunks.select(*CHUNK_KEYS, "chunk_id", "chunk_text"), CHUNK_KEYS).select(
        "term_set", "doc_type", "source_doc", "chunk_index", "chunk_id", "chunk_text"
    )


def _blocks(rows: DataFrame, group: list[str], limit: int) -> DataFrame:
    """Per group, up to ``limit`` rows by (source_doc, doc_type, chunk_index) joined into
    'Source: <doc>' blocks. The rank filter is a constant limit, which Spark applies as
    a partial group limit before the shuffle."""
    order = Window.partitionBy(*group).orderBy("source_doc", "doc_type", "chunk_index")
    top = rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= limit)
    block = F.concat(F.lit("Source: "), F.col("source_doc"), F.lit("\n"), F.col("chunk_text"))
    gathered = top.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_rn", block.alias("b"), "source_doc"))).alias("bs"))
    return gathered.select(
        *group,
        F.array_join(F.transform("bs", lambda x: x["b"]), "\n\n").alias("context"),
        F.size("bs").cast("int").alias("chunks_used"),
        F.transform("bs", lambda x: x["source_doc"]).alias("documents"),
    )


def assemble_context(first_chunks: DataFrame, sets: DataFrame, limit: int = 3) -> DataFrame:
    """Context text per term set from at most ``limit`` documents, and their names in
    ``documents``; '' when none."""
    found = _blocks(first_chunks, ["term_set"], limit)
    return sets.select("term_set").distinct().join(found, "term_set", "left").select(
        "term_set",
        F.coalesce("context", F.lit("")).alias("context"),
        F.coalesce("chunks_used", F.lit(0)).cast("int").alias("chunks_used"),
        F.coalesce("documents", F.array().cast("array<string>")).alias("documents"),
    )


def fixed_term_context(chunks: DataFrame, term: str = "click", limit: int = 3) -> DataFrame:
    """The first ``limit`` chunks (by source_doc, doc_type, chunk_index) whose
    lower-cased text contains ``term``, as one context; no per-document limit.

    A bounded top-``limit`` followed by a global aggregation: exactly one row, with
    the empty context when nothing matches.
    """
    order = ["source_doc", "doc_type", "chunk_index"]
    hits = chunks.where(F.lower(F.col("chunk_text")).contains(F.lit(term)))
    top = hits.orderBy(*order).limit(limit).select(
        *order, F.concat(F.lit("Source: "), F.col("source_doc"), F.lit("\n"), F.col("chunk_text")).alias("b")
    )
    gathered = top.agg(F.sort_array(F.collect_list(F.struct(*order, "b"))).alias("bs"))
    return gathered.select(
        F.lit(term).alias("term"),
        F.array_join(F.transform("bs", lambda x: x["b"]), "\n\n").alias("context"),
        F.size("bs").cast("int").alias("chunks_used"),
    )


def retrieve_context(terms: DataFrame, chunks: DataFrame, limit: int = 3) -> DataFrame:
    """For each event (rows of :func:`retrieval_terms`), the context retrieved for its
    term set. Retrieval runs per distinct term set, whose number is bounded by
    the event types, so the contexts are broadcast back to the events."""
    sets = term_sets(terms)
    matches = keyword_matches(sets, chunks)
    contexts = assemble_context(first_chunk_per_doc(matches, chunks), sets, limit)
    return terms.join(F.broadcast(contexts), "term_set", "left")


def cited_documents(replies: DataFrame, documents: DataFrame) -> DataFrame:
    """``replies`` with ``documents_named``, the number of ``documents`` whose ``source_doc``
    contains the reply's ``source_document``, and ``retrieved_named``, the same among the
    names in the reply's ``context_documents``.

    Letter case and white space around the citation do not matter; an empty or null one names
    nothing. Each name gives its distinct parts of the lengths that citations have, and these
    are counted before they meet the citations, so no reply is paired with a document.
    """
    cited = replies.withColumn("_cited", strip_unicode(F.lower("source_document")))
    names = documents.select(F.lower("source_doc").alias("name"))
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    length = F.length("_cited")
    lengths = sorted(r[0] for r in cited.where(length.between(1, longest)).select(length).distinct().collect())
    wanted = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    places = F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))
    parts = F.flatten(F.transform(wanted, lambda n: F.transform(
        F.filter(places, lambda i: i + n <= F.length("name") + 1), lambda i: F.col("name").substr(i, n)
    )))
    counts = names.select(F.explode(F.array_distinct(parts)).alias("_cited")).groupBy("_cited").agg(F.count(F.lit(1)).alias("_named"))
    retrieved = F.size(F.filter("context_documents", lambda d: F.lower(d).contains(F.col("_cited"))))
    return cited.join(counts, "_cited", "left").select(
        *replies.columns,
        F.coalesce("_named", F.lit(0)).alias("documents_named"),
        F.when(length > 0, retrieved).otherwise(0).cast("long").alias("retrieved_named"),
    )
