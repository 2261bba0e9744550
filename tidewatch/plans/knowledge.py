"""Knowledge-base jobs: read the document folders, chunk them, build term-weight and
embedding indexes, and search them for analyst questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import knowledge as kn
from tidewatch.operators import retrieval as rt
from tidewatch.operators import vectors as vx
from tidewatch.session import materialize, new_run_store
from tidewatch.sources import inputs

DEFAULT_QUESTION = "suspicious high value clicks that may be fraud"
# DuckDB statement of read_knowledge_documents over the knowledge_files table.
KNOWLEDGE_DOCUMENTS_SQL = """
SELECT regexp_extract(path, '^kb/(incidents|playbooks)/([^/]+)$', 2) AS source_doc,
       CASE regexp_extract(path, '^kb/(incidents|playbooks)/([^/]+)$', 1)
            WHEN 'incidents' THEN 'incident' ELSE 'playbook' END AS doc_type,
       content AS text
FROM knowledge_files
WHERE regexp_matches(path, '^kb/(incidents|playbooks)/[^/]+$')
  AND lower(regexp_extract(path, '[^/]+$')) LIKE '%.md'
"""

# DuckDB statement of embedding_knn_self_join: exact cosine neighbours over all pairs.
EMBEDDING_KNN_SQL = """
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_count(embedding) = len(embedding)
), n AS (
    SELECT vec_id, e, d, sqrt(list_dot_product(e, e)) AS nrm FROM v
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id,
           CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
                ELSE list_dot_product(a.e, b.e) / (a.nrm * b.nrm) END AS cosine
    FROM n a JOIN n b ON a.d = b.d AND a.vec_id <> b.vec_id
)
SELECT vec_id, rank, neighbor_id, cosine
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 12) DESC, neighbor_id) AS INTEGER) AS rank
      FROM pairs)
WHERE rank <= 10
"""

CHUNK_COLUMNS = ["chunk_id", "source_doc", "doc_type", "chunk_index", "chunk_text", "created_at"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return kn.read_documents(inputs.knowledge_files(spark, data_dir))


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return kn.chunk_documents(documents(spark, data_dir))


def search_questions(spark: SparkSession, data_dir: str, default_k: int = 5) -> DataFrame:
    """Analyst search questions with text, each with its wanted result count."""
    q = inputs.operator_questions(spark, data_dir)
    return q.where((F.col("surface") == "search") & F.col("question_text").isNotNull()).select(
        "question_id",
        "question_text",
        F.when(F.col("top_k") > 0, F.col("top_k")).otherwise(F.lit(default_k)).cast("int").alias("k"),
    )


def fitted_index(chunks: DataFrame) -> tuple[vx.TfIdfIndex, DataFrame]:
    tokenized = vx.tokenize(chunks)
    index = vx.TfIdfIndex().fit(tokenized)
    return index, index.vectors(tokenized)


# -- registered queries -----------------------------------------------------------------
def read_knowledge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir)


def build_knowledge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_store(spark, "chunks")
    store.overwrite(chunk_rows(spark, data_dir), "knowledge_chunks")
    return store.read(spark, "knowledge_chunks").select(*CHUNK_COLUMNS)


def tokenize_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return vx.tokenize(chunk_rows(spark, data_dir)).select("chunk_id", "doc_type", "source_doc", "chunk_index", "tokens")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = vx.TfIdfIndex().term_counts(vx.tokenize(chunk_rows(spark, data_dir)))
    return vx.bucket_counts(tf, ["doc_type", "source_doc", "chunk_index"])


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = fitted_index(chunk_rows(spark, data_dir))
    return index.weights()


def tfidf_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_store(spark, "tfidf")
    _, vecs = fitted_index(chunk_rows(spark, data_dir))
    cols = ["chunk_id", "doc_type", "source_doc", "chunk_index", "chunk_text", "normalized_features"]
    store.overwrite(vecs.select(*cols), "knowledge_chunks_vectorized")
    return store.read(spark, "knowledge_chunks_vectorized").select(*cols)


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = materialize(chunk_rows(spark, data_dir))
    index, vecs = fitted_index(chunks)
    queries = index.vectors(vx.tokenize(search_questions(spark, data_dir), "question_text"), "qvec")
    found = vx.top_k_search(
        vecs, queries, "normalized_features", "qvec", "question_id", "k",
        keep=["chunk_id", "doc_type", "source_doc", "chunk_index"], tie_keys=vx.CHUNK_KEYS, measure="dot",
    )
    return found.select("question_id", "rank", "chunk_id", "doc_type", "source_doc", "chunk_index", "score")


def tfidf_index_and_search(spark: SparkSession, data_dir: str, query_text: str = DEFAULT_QUESTION) -> DataFrame:
    """Store the term-weight index, then rank every chunk against one question."""
    store = new_run_store(spark, "tfidf-search")
    chunks = materialize(chunk_rows(spark, data_dir))
    index, vecs = fitted_index(chunks)
    cols = ["chunk_id", "doc_type", "source_doc", "chunk_index", "chunk_text", "normalized_features"]
    store.overwrite(vecs.select(*cols), "knowledge_chunks_vectorized")
    stored = store.read(spark, "knowledge_chunks_vectorized")
    qdf = spark.createDataFrame([(query_text,)], "question_text string")
    qvec = index.vectors(vx.tokenize(qdf, "question_text"), "qvec").first()["qvec"]
    q = F.array(*[F.lit(float(v)) for v in qvec])
    score = F.aggregate(F.zip_with("normalized_features", q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    scored = stored.select("chunk_id", "doc_type", "source_doc", "chunk_index", "chunk_text", score.alias("score"))
    ranked = vx.global_rank(scored, [F.round("score", vx.RANK_DIGITS).desc(), *[F.col(c) for c in vx.CHUNK_KEYS]])
    out = ranked.select(F.lit(query_text).alias("query_text"), "rank", "chunk_id", "doc_type", "source_doc", "chunk_text", "score")
    store.overwrite(out, "tfidf_search_results")
    return store.read(spark, "tfidf_search_results")


def _cosine_to(vec_col: str, q: list[float]):
    qn = sum(v * v for v in q) ** 0.5
    a = F.col(vec_col).cast("array<double>")
    dot = F.aggregate(F.zip_with(a, F.array(*[F.lit(float(v)) for v in q]), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))
    return F.when((na == 0) | F.lit(qn == 0), F.lit(0.0)).otherwise(dot / (na * F.lit(qn if qn else 1.0)))


def embed_chunks_and_search(spark: SparkSession, data_dir: str, query_text: str = DEFAULT_QUESTION) -> DataFrame:
    """Embed every chunk offline, store the embeddings, and rank every chunk against
    one question by cosine similarity."""
    store = new_run_store(spark, "embeddings")
    chunks = chunk_rows(spark, data_dir)
    embedded = vx.embed_texts(chunks, vx.md5_bucket_embedding, native=True, text="chunk_text").select(
        "chunk_id", "source_doc", "doc_type", "chunk_index", "chunk_text", "embedding"
    )
    store.overwrite(embedded, "knowledge_chunk_embeddings")
    stored = store.read(spark, "knowledge_chunk_embeddings")
    qvec = spark.createDataFrame([(query_text,)], "t string").select(vx.md5_bucket_embedding(F.col("t")).alias("v")).first()["v"]
    scored = stored.select(
        "chunk_id", "source_doc", "doc_type", "chunk_index", "chunk_text", _cosine_to("embedding", qvec).alias("cosine_similarity")
    )
    ranked = vx.global_rank(scored, [F.round("cosine_similarity", vx.RANK_DIGITS).desc(), *[F.col(c) for c in vx.CHUNK_KEYS]])
    out = ranked.select(
        F.lit(query_text).alias("query_text"), "rank", "chunk_id", "source_doc", "doc_type", "chunk_text", "cosine_similarity"
    )
    store.overwrite(out, "semantic_search_embedding_results")
    return store.read(spark, "semantic_search_embedding_results")


def embedding_cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = materialize(vx.embed_texts(chunk_rows(spark, data_dir), vx.md5_bucket_embedding, native=True, text="chunk_text"))
    queries = vx.embed_texts(search_questions(spark, data_dir), vx.md5_bucket_embedding, native=True, text="question_text", out="qvec")
    found = vx.top_k_search(
        chunks, queries, "embedding", "qvec", "question_id", "k",
        keep=["chunk_id", "doc_type", "source_doc", "chunk_index"], tie_keys=vx.CHUNK_KEYS, measure="cosine",
        score_name="cosine_similarity",
    )
    return found.select("question_id", "rank", "chunk_id", "doc_type", "source_doc", "chunk_index", "cosine_similarity")


def embedding_knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs = inputs.embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    return vx.knn_self_join(vecs, 10)


def fixed_term_context(spark: SparkSession, data_dir: str, term: str = "click") -> DataFrame:
    return rt.fixed_term_context(chunk_rows(spark, data_dir), term)
