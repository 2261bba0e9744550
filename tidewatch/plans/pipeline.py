"""The scheduled end-to-end job: raw messages to business impact.

Steps, each reading what the previous one wrote: land new messages in Bronze and
rebuild Silver (with a freshness row), fit and register a forest on Silver's features
and score them into Gold, chunk the knowledge documents, explain flagged high-value
events with retrieved context, queue the valid medium and high risk explanations for
review, apply the review policy and estimate business impact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import enrichment as en
from tidewatch.operators import events as ev
from tidewatch.operators import review as rv
from tidewatch.plans import anomaly, enrich, knowledge
from tidewatch.plans.ingest import read_silver, run_hourly_ingest
from tidewatch.sources.tables import TableStore


def run_messages_to_impact(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    client_factory: en.ClientFactory,
    model: str,
    as_of: dt.datetime,
    reviewer: str = "ops_reviewer",
) -> DataFrame:
    run_hourly_ingest(spark, data_dir, store, as_of)
    gold = anomaly.train_and_score_to_gold(spark, ev.event_features(read_silver(spark, store)), store)
    store.overwrite(knowledge.chunk_rows(spark, data_dir), "knowledge_chunks")
    chunks = store.read(spark, "knowledge_chunks")
    explained = enrich.rag_enrich_anomalies(gold, chunks, store, client_factory, model, as_of=as_of)
    queue = rv.build_review_queue(explained, as_of)
    store.overwrite(queue, "human_review_queue")
    store.rewrite(spark, "human_review_queue", lambda q: rv.apply_review_policy(q, reviewer, as_of))
    impact = rv.business_impact(store.read(spark, "human_review_queue"), as_of)
    store.overwrite(impact, "business_impact_metrics")
    return store.read(spark, "business_impact_metrics")
