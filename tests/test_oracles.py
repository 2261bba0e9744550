"""The queries stated in DuckDB SQL agree with the Spark jobs."""

import duckdb
import pytest

from tidewatch.plans import knowledge, replies

CASES = [
    (replies.REPLY_LATENCY_PROFILE_SQL, replies.reply_latency_and_retry_profile, ["model_replies"]),
    (replies.STRIP_REPLY_FENCES_SQL, replies.strip_reply_fences, ["model_replies"]),
    (knowledge.KNOWLEDGE_DOCUMENTS_SQL, knowledge.read_knowledge_documents, ["knowledge_files"]),
    (knowledge.EMBEDDING_KNN_SQL, knowledge.embedding_knn_self_join, ["embeddings"]),
]


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("sql,job,tables", CASES)
def test_sql_statement_agrees(spark, data_root, sf, sql, job, tables):
    path = f"{data_root}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, path).collect()]
    assert _norm(got) == _norm(want)
