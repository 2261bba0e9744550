"""Anomaly jobs: fit and register forests, score events into Gold, refit on recent or
daily slices, and score the Silver stream with a fixed forest version."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.parsing import utc_date
from tidewatch.operators import events as ev
from tidewatch.operators import forest as fo
from tidewatch.operators import reports, scoring
from tidewatch.operators.stats import exact_quantiles, grouped_values_at_ranks
from tidewatch.plans.ingest import DEFAULT_AS_OF, feature_rows, silver_rows
from tidewatch.session import materialize, new_run_store, ship_package
from tidewatch.sources import inputs, registry
from tidewatch.sources.tables import TableStore

MODEL_NAME = "event_isolation_forest"
SCORED_COLUMNS = ["event_id", "event_type", "timestamp", "value", "timestamp_unix", "anomaly_score", "anomaly_flag"]


def train_and_register(
    spark: SparkSession, features: DataFrame, store: TableStore, settings: fo.ForestSettings = fo.ForestSettings()
) -> int:
    forest = fo.fit_forest(features.select("event_id", "value", "timestamp_unix"), settings, materialize_input=False)
    return registry.register_forest(spark, store, MODEL_NAME, forest)


def publish_gold(spark: SparkSession, scored: DataFrame, store: TableStore) -> DataFrame:
    """Replace ``gold_anomaly_predictions`` and write the top-20 and flag-distribution
    reports beside it."""
    store.overwrite(scored, "gold_anomaly_predictions")
    gold = store.read(spark, "gold_anomaly_predictions")
    store.overwrite(scoring.top_anomalies(gold, 20), "report_top_anomalies")
    store.overwrite(reports.flag_distribution(gold), "report_flag_distribution")
    return gold


def train_and_score_to_gold(spark: SparkSession, features: DataFrame, store: TableStore) -> DataFrame:
    """Fit and register a forest on all rows and publish their scores. The fit has sent every
    row through the forest already; the registered version's offset is all that is missing."""
    forest = fo.fit_forest(features.select(*SCORED_COLUMNS[:5]), materialize_input=False)
    version = registry.register_forest(spark, store, MODEL_NAME, forest)
    offset = registry.load_forest(spark, store, MODEL_NAME, version).offset
    return publish_gold(spark, fo.above_offset(forest.training_scores, offset), store)


# -- registered queries -----------------------------------------------------------------
def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_store(spark, "forest")
    version = train_and_register(spark, materialize(feature_rows(spark, data_dir), "features"), store)
    return registry.read_nodes(spark, store, MODEL_NAME, version)


def batch_score_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_store(spark, "gold")
    return train_and_score_to_gold(spark, materialize(feature_rows(spark, data_dir), "features"), store).select(*SCORED_COLUMNS)


def score_recent_window(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_id: str = "recent-window",
    store: TableStore | None = None,
) -> DataFrame:
    """Refit on the last day before ``as_of`` (or the fallback slice), score that slice,
    label it, append it to ``gold_events_scored`` and log the run."""
    store = store or new_run_store(spark, "recent")
    silver = materialize(silver_rows(spark, data_dir), "silver")
    slice_rows = materialize(ev.event_features(ev.recent_or_fallback(silver, as_of)))
    forest = fo.fit_forest(slice_rows.select("event_id", "value", "timestamp_unix"), materialize_input=False)
    scored = fo.score(slice_rows, forest)
    labelled = scoring.with_true_label(scored, inputs.event_labels(spark, data_dir))
    out = scoring.stamp_inference(labelled, run_id, as_of).select(
        "event_id",
        "event_type",
        "timestamp",
        "value",
        F.col("features").alias("features_array"),
        "anomaly_score",
        F.col("anomaly_flag").cast("int").alias("anomaly_flag"),
        scoring.predicted_label().alias("predicted_label"),
        "true_label",
        "inference_ts",
        "run_id",
    )
    store.append(out, "gold_events_scored", partition_by=["event_type"])
    history = store.read(spark, "gold_events_scored").where(F.col("run_id") == run_id)
    counts = history.agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(F.col("anomaly_flag") == -1).alias("flagged_rows")
    )
    s = forest.settings
    log = counts.select(
        F.lit(run_id).alias("run_id"),
        F.lit(as_of).alias("as_of"),
        F.lit(s.trees).alias("trees"),
        F.lit(forest.sample_size).alias("sample_size"),
        F.lit(s.contamination).alias("contamination"),
        F.lit(s.seed).alias("seed"),
        F.lit(forest.training_rows).alias("training_rows"),
        F.lit(forest.offset).alias("offset"),
        "scored_rows",
        "flagged_rows",
    )
    store.append(log, "run_log")
    return history.select(
        "event_id", "event_type", "timestamp", "value", "features_array", "anomaly_score", "anomaly_flag",
        "predicted_label", "true_label", "inference_ts", "run_id",
    )


@dataclass
class DailyForests:
    """A forest per UTC day: the node rows of all, with ``run_date``, and each day's rows."""

    nodes: DataFrame
    sizes: dict[dt.date, int]
    settings: fo.ForestSettings

    def sample_size(self, day: dt.date) -> int:
        return min(self.settings.max_samples, self.sizes[day])

    def previous(self) -> dict[dt.date, dt.date]:
        """For every day but the first, the latest earlier day that has a forest."""
        days = sorted(self.sizes)
        return dict(zip(days[1:], days))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_rows(spark, data_dir).select(
        utc_date(F.col("timestamp")).alias("run_date"), "event_id", "value", "timestamp_unix"
    )
    return materialize(feats, "daily-features")


def fit_daily_forests(feats: DataFrame, settings: fo.ForestSettings = fo.ForestSettings()) -> DailyForests:
    """Fit one forest on each day's rows, all days in one job.

    Samples are each day's rows with the smallest seeded hashes, found after a hash
    pre-filter so only about twice the sample size per day is ranked. Trees of every day
    grow in parallel.
    """
    spark = feats.sparkSession
    sizes = {r["run_date"]: r["n"] for r in feats.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValueError("cannot fit an isolation forest on no rows")
    day_m = {d: min(settings.max_samples, n) for d, n in sizes.items()}
    params = spark.createDataFrame(
        [(d, n, day_m[d], min(settings.trees * day_m[d], n)) for d, n in sizes.items()], "run_date date, n long, m int, take long"
    )
    keyed = feats.select(
        "run_date",
        F.xxhash64(F.lit(settings.seed), "event_id", "value", "timestamp_unix").alias("h"),
        "value",
        "timestamp_unix",
    )
    picked = fo.smallest_hash_rows(keyed, params.select("run_date", "n", "take"), ["run_date"], ["value", "timestamp_unix"])
    slots = params.select(
        "run_date", "m", "take", F.explode(F.sequence(F.lit(0), F.col("m") * settings.trees - 1)).alias("slot")
    ).select(
        "run_date",
        (F.col("slot") / F.col("m")).cast("int").alias("tree_id"),
        (F.col("slot") % F.col("take")).alias("pos"),
    )
    samples = slots.join(picked.select("run_date", "pos", "value", "timestamp_unix"), ["run_date", "pos"]).select(
        "run_date", "tree_id", "pos", F.col("value").alias("f0"), F.col("timestamp_unix").cast("double").alias("f1")
    )
    limits = {d: fo.depth_limit(m) for d, m in day_m.items()}
    node_schema = T.StructType([T.StructField("run_date", T.DateType())] + fo.NODE_SCHEMA.fields)
    build = fo._tree_builder(settings.seed, lambda row: limits[row["run_date"]], ["run_date"])
    ship_package(spark)
    blocks = samples.withColumn("_block", (F.col("tree_id") / fo.TREES_PER_GROUP).cast("int"))
    nodes = materialize(blocks.groupBy("run_date", "_block").applyInPandas(build, node_schema), "daily-nodes")
    return DailyForests(nodes, sizes, settings)


def raw_daily_scores(feats: DataFrame, forests: DailyForests, rows_per_group: int = 500_000) -> DataFrame:
    """Each row's ``raw`` score under its own day's forest and ``previous_raw`` under the
    forest of the day before with rows (null on the first day), in one pass.

    Rows meet the forests in groups of one day; a large day is split into several groups by
    a hash salt, so no task holds a whole day."""
    spark, trees, previous = feats.sparkSession, forests.settings.trees, forests.previous()
    salts = {d: max(1, math.ceil(n / rows_per_group)) for d, n in forests.sizes.items()}
    uses = [(d, d, False, salts[d]) for d in salts] + [(before, d, True, salts[d]) for d, before in previous.items()]
    uses = spark.createDataFrame(uses, "run_date date, scored_date date, previous boolean, salts int")
    copies = forests.nodes.join(F.broadcast(uses), "run_date").select(
        "scored_date", "previous", *[f.name for f in fo.NODE_SCHEMA], F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    )
    days = spark.createDataFrame(list(salts.items()), "run_date date, salts int")
    salted = feats.join(F.broadcast(days), "run_date").withColumn("salt", F.pmod(F.xxhash64("event_id"), F.col("salts")).cast("int"))
    sample_sizes = {(d, False): forests.sample_size(d) for d in salts} | {(d, True): forests.sample_size(p) for d, p in previous.items()}
    columns = ["run_date", "event_id", "value", "timestamp_unix"]

    def score_day(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        out = rows[columns].assign(raw=np.nan, previous_raw=np.nan)
        if len(rows):
            x = np.column_stack([rows["value"].to_numpy("float64"), rows["timestamp_unix"].to_numpy("float64")])
            for before, own in nodes.groupby("previous"):
                m = sample_sizes[rows["run_date"].iloc[0], bool(before)]
                out["previous_raw" if before else "raw"] = fo.raw_of_paths(fo._PackedForest(own, trees), x, m)
        return out

    schema = "run_date date, event_id string, value double, timestamp_unix long, raw double, previous_raw double"
    scored = salted.groupBy("run_date", "salt").cogroup(copies.groupBy("scored_date", "salt")).applyInPandas(score_day, schema)
    return materialize(scored.withColumn("previous_raw", F.nanvl("previous_raw", F.lit(None).cast("double"))), "daily-raw")


def daily_refit_backfill(
    spark: SparkSession, data_dir: str, settings: fo.ForestSettings = fo.ForestSettings(), rows_per_group: int = 500_000
) -> DataFrame:
    """Refit on each UTC day's events and score that day, all days in one job."""
    store = new_run_store(spark, "daily")
    feats = daily_features(spark, data_dir)
    forests = fit_daily_forests(feats, settings)
    raw = raw_daily_scores(feats, forests, rows_per_group)
    offsets = day_quantiles(raw, "raw", forests.sizes, [settings.contamination])
    offsets = spark.createDataFrame([(day, values[0]) for day, values in offsets.items()], "run_date date, offset double")
    scored = raw.join(F.broadcast(offsets), "run_date").withColumn("anomaly_score", F.col("raw") - F.col("offset"))
    out = scored.select(
        "run_date", "event_id", "value", "timestamp_unix", "anomaly_score",
        F.when(F.col("anomaly_score") < 0, -1).otherwise(1).cast("int").alias("anomaly_flag"),
    )
    store.overwrite(out, "gold_daily_refit")
    return store.read(spark, "gold_daily_refit").select(
        "run_date", "event_id", "value", "timestamp_unix", "anomaly_score", "anomaly_flag"
    )


def forest_score_drift(spark: SparkSession, data_dir: str, settings: fo.ForestSettings = fo.ForestSettings()) -> DataFrame:
    """Per day, how its events look to its own forest and to the one before: the share
    flagged and three quantiles of the anomaly score. A widening gap says that the model
    ages faster than it is refitted."""
    feats = daily_features(spark, data_dir)
    forests = fit_daily_forests(feats, settings)
    raw, previous, levels = raw_daily_scores(feats, forests), forests.previous(), [0.05, 0.5, 0.95]
    own = day_quantiles(raw, "raw", forests.sizes, [settings.contamination, *levels])
    later = {d: n for d, n in forests.sizes.items() if d in previous}
    other = day_quantiles(raw.where(F.col("previous_raw").isNotNull()), "previous_raw", later, levels) if later else {}
    # A forest brings its own offset, wherever it is used.
    rows = []
    for day in sorted(forests.sizes):
        offset, *own_levels = own[day]
        before = own[previous[day]][0] if day in previous else None
        earlier = [q - before for q in other[day]] if day in previous else [None] * 3
        rows.append((day, previous.get(day), offset, before, *[q - offset for q in own_levels], *earlier))
    names = [f"{side}score_{p}" for side in ("", "previous_") for p in ("p05", "p50", "p95")]
    days = spark.createDataFrame(rows, "run_date date, previous_date date, offset double, before double, " + ", ".join(f"{n} double" for n in names))
    shares = raw.join(F.broadcast(days.select("run_date", "offset", "before")), "run_date").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("raw") < F.col("offset")).cast("double")).alias("flag_share"),
        F.avg((F.col("previous_raw") < F.col("before")).cast("double")).alias("previous_flag_share"),
    )
    return days.join(shares, "run_date").select("run_date", "previous_date", "rows", "flag_share", *names[:3], "previous_flag_share", *names[3:])


def day_quantiles(rows: DataFrame, column: str, sizes: dict[dt.date, int], levels: list[float]) -> dict[dt.date, list[float]]:
    """Per day, the interpolated quantiles of a column without nulls; ``sizes`` are the days' rows.

    All days are narrowed together by the grouped histogram search, which never gathers a
    day in one place and runs few passes however many days there are.
    """
    spark = rows.sparkSession
    places = {(day, q): q * (n - 1) for day, n in sizes.items() for q in levels}
    wanted = sorted({(day, rank) for (day, _), place in places.items() for rank in (math.floor(place), math.ceil(place))})
    found = grouped_values_at_ranks(rows.select("run_date", F.col(column).alias("x")), "run_date", spark.createDataFrame(wanted, "run_date date, rank long"))
    at = {(r["run_date"], r["rank"]): r["x"] for r in found.collect()}

    def value(day: dt.date, q: float) -> float:
        low, high = (at[day, rank] for rank in (math.floor(places[day, q]), math.ceil(places[day, q])))
        return low + (high - low) * (places[day, q] % 1)

    return {day: [value(day, q) for q in levels] for day in sizes}


def tune_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    max_samples: Sequence[int] = (256, 1024, 4096),
    contamination: Sequence[float] = (0.01, 0.05, 0.1, 0.2),
    store: TableStore | None = None,
) -> DataFrame:
    """How well forests of several sample sizes, flagging several shares of all events,
    meet the outcomes of investigations. Each pair of settings is one row, which is also
    appended to ``run_tracking``.

    The forests share one sample: a smaller one takes its first rows. One pass over the
    events scores them under all forests, and one more counts the flags of all settings."""
    store = store or new_run_store(spark, "tuning")
    features = materialize(feature_rows(spark, data_dir).select("event_id", "value", "timestamp_unix"), "features")
    n = features.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    scorers = {}
    for size, (samples, m) in fo.nested_samples(features, [fo.ForestSettings(max_samples=size) for size in max_samples], n).items():
        settings = fo.ForestSettings(max_samples=size)
        scorers[f"raw_{size}"] = fo.ForestScorer(spark, fo.grow_trees(samples, settings, m), m, settings.trees)
    scored = fo.raw_under_all(features.select("event_id", "value", "timestamp_unix"), scorers)
    outcomes = scoring.resolve_labels(inputs.event_labels(spark, data_dir))
    scored = materialize(scored.join(outcomes, "event_id", "left").select("label", *scorers), "tuning-scores")
    labeled, confirmed = F.col("label").isNotNull(), F.coalesce(F.col("label") == 1, F.lit(False))
    counts, pairs = [F.count_if(labeled), F.count_if(confirmed)], []
    for size in max_samples:
        for share, offset in zip(contamination, exact_quantiles(scored, f"raw_{size}", contamination)):
            flagged = F.col(f"raw_{size}") < F.lit(offset)
            pairs.append((size, share))
            counts += [F.count_if(flagged), F.count_if(flagged & labeled), F.count_if(flagged & confirmed)]
    all_labeled, all_confirmed, *found = scored.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    rows = []
    for i, (size, share) in enumerate(pairs):
        flags, flags_labeled, flags_confirmed = found[3 * i : 3 * i + 3]
        precision = flags_confirmed / flags_labeled if flags_labeled else None
        recall = flags_confirmed / all_confirmed if all_confirmed else None
        rows.append((size, float(share), n, flags, all_labeled, all_confirmed, flags_labeled, flags_confirmed, precision, recall))
    result = spark.createDataFrame(
        rows, "max_samples int, contamination double, events long, flagged long, labeled long, confirmed long, labeled_flagged long, "
        "confirmed_flagged long, precision double, recall double",
    )
    store.append(result.withColumns({"kind": F.lit("tuning"), "run_timestamp": F.current_timestamp()}), "run_tracking")
    return result


def approx_anomaly_offset(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The flagging offset from ``percentile_approx`` (rank error at most n/accuracy),
    for training sets too large to sort; with the share of rows it flags."""
    settings = fo.ForestSettings()
    features = materialize(feature_rows(spark, data_dir).select("event_id", "value", "timestamp_unix"))
    n = features.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    samples, m = fo.tree_samples(features, settings, n)
    nodes = materialize(fo.grow_trees(samples, settings, m))
    raw = materialize(fo.raw_scores(features.select("value", "timestamp_unix"), nodes, m, settings.trees))
    approx = raw.agg(F.percentile_approx("raw_score", settings.contamination, accuracy).alias("o")).first()["o"]
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(approx).alias("offset_approx"),
        (F.count_if(F.col("raw_score") < F.lit(approx)) / F.count(F.lit(1))).alias("flagged_share"),
    )


def top_forest_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most anomalous events under a forest fitted on all events."""
    store = new_run_store(spark, "top")
    gold = train_and_score_to_gold(spark, materialize(feature_rows(spark, data_dir), "features"), store)
    return scoring.top_anomalies(gold, k)


def latest_scored_versions(versions: DataFrame) -> DataFrame:
    """Per event id, the scored row of its newest version (latest time, then largest
    value with NaN first and null last, then largest type)."""
    best = F.max(F.struct("timestamp", "value", "event_type", "timestamp_unix", "anomaly_score", "anomaly_flag"))
    return versions.groupBy("event_id").agg(best.alias("b")).select(
        "event_id", "b.event_type", "b.timestamp", "b.value", "b.timestamp_unix", "b.anomaly_score", "b.anomaly_flag"
    )


def stream_score_events(spark: SparkSession, data_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Score Silver events as they arrive with one registered forest version.

    The forest is fitted on all events and registered; the stream is the sequence of
    event versions kept by the watermarked Silver stream, landed as files and read back
    as a file stream of about ``batch_bytes`` per micro-batch. Each micro-batch is scored
    with the forest loaded once for the run and written under its batch number, so a
    repeated batch replaces its own rows. The newest version of each id is taken on read;
    ids whose newest version has no usable value have no score and no row.
    """
    from tidewatch.streaming import ingest as st
    from tidewatch.plans.ingest import parsed_messages

    store = new_run_store(spark, "stream-score")
    # Decoding is the larger part of the work: the model and the stream share its result.
    events = materialize(ev.cleanse_events(parsed_messages(spark, data_dir), keep=("kafka_ts",)), "cleansed")
    features = materialize(ev.event_features(ev.latest_per_event(events)), "features")
    version = train_and_register(spark, features, store)
    forest = registry.load_forest(spark, store, MODEL_NAME, version)
    scorer = fo.ForestScorer(spark, forest.nodes, forest.sample_size, forest.settings.trees)

    arriving = st.hourly_dedup(events)
    store.overwrite(arriving, "arriving_versions")
    stream = (
        spark.readStream.schema(arriving.schema)
        .option("maxBytesPerTrigger", str(batch_bytes))
        .parquet(store.path("arriving_versions"))
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        feats = ev.event_features(batch)
        scored = fo.score(feats.select("event_id", "event_type", "timestamp", "value", "timestamp_unix"), forest, scorer)
        unusable = batch.where(F.col("value").isNull() | F.isnan("value")).select("event_id", "event_type", "timestamp", "value")
        store.overwrite(scored.unionByName(unusable, allowMissingColumns=True), f"scored_event_versions/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", store.path("_checkpoints/stream_score"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    newest = latest_scored_versions(store.read(spark, "scored_event_versions"))
    return newest.where(F.col("anomaly_score").isNotNull()).select(*SCORED_COLUMNS)
