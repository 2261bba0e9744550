import datetime as dt

from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.schemas import EVENT_MESSAGES
from tidewatch.sources.tables import TableStore
from tidewatch.streaming import ingest as st

UTC = dt.timezone.utc


def _land(spark, src, store):
    stream = st.read_message_stream(spark, src)
    q = st.land_decoded(stream, store.path("bronze"), store.path("_ck/bronze"), tap_target=store.path("tap"))
    q.awaitTermination()


def test_bronze_stream_resumes_without_loss_or_repeats(spark, data_root, scratch):
    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    src = f"{scratch}/landing"
    part1 = messages.where(F.col("kafka_partition") % 2 == 0)
    part2 = messages.where(F.col("kafka_partition") % 2 == 1)
    part1.write.parquet(f"{src}/batch=1")
    store = TableStore(f"{scratch}/tables")
    _land(spark, src, store)
    _land(spark, src, store)  # a rerun with nothing new lands nothing
    part2.write.parquet(f"{src}/batch=2")
    _land(spark, src, store)
    got = store.read(spark, "bronze").select(*ev.EVENT_FIELDS)
    want = ev.parse_events(messages).select(*ev.EVENT_FIELDS)
    assert got.count() == messages.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    tap = store.read(spark, "tap").select(*ev.EVENT_FIELDS)
    assert tap.exceptAll(want.where(F.col("value").isNotNull())).count() == 0
    assert tap.count() == want.where(F.col("value").isNotNull()).count()


def test_watermarked_dedup_stream_matches_hourly_replay(spark, scratch):
    base = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
    # Made-up messages: hour 0 sets the watermark; hour 1 repeats a pair and carries a late row.
    def msg(offset, hour, eid, minutes, value):
        ts = (base + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        body = '{"event_id": "%s", "event_type": "click", "timestamp": "%s", "value": "%s"}' % (eid, ts, value)
        return ("web-events", 0, offset, base + dt.timedelta(hours=hour, seconds=offset), None, body.encode(), None)

    hour0 = [msg(1, 0, "a", 0, "1"), msg(2, 0, "b", 50, "2"), msg(3, 0, "a", 0, "1")]
    hour1 = [msg(4, 1, "a", 0, "1"), msg(5, 1, "c", 10, "3"), msg(6, 1, "d", 48, "4"), msg(7, 1, "e", 70, "5")]
    src = f"{scratch}/topic"
    spark.createDataFrame(hour0, EVENT_MESSAGES).coalesce(1).write.parquet(f"{src}/h=0")
    stream = st.read_message_stream(spark, src, max_files_per_trigger=1)
    out = st.dedup_stream(st.cleansed_stream(stream))
    q = out.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").start(f"{scratch}/out")
    q.processAllAvailable()
    spark.createDataFrame(hour1, EVENT_MESSAGES).coalesce(1).write.parquet(f"{src}/h=1")
    q.processAllAvailable()
    q.stop()
    streamed = sorted(r.event_id for r in spark.read.parquet(f"{scratch}/out").collect())
    replay = st.hourly_replay_dedup(ev.parse_events(spark.createDataFrame(hour0 + hour1, EVENT_MESSAGES)))
    assert streamed == sorted(r.event_id for r in replay.collect()) == ["a", "b", "d", "e"]


def test_hourly_dedup_stream_equals_batch_replay(spark, data_root):
    from tidewatch.plans import ingest

    path = f"{data_root}/odd"
    streamed = ingest.dedup_event_stream(spark, path)
    replay = st.hourly_replay_dedup(ingest.parsed_messages(spark, path))
    assert streamed.count() == replay.count()
    assert streamed.exceptAll(replay).count() == 0 and replay.exceptAll(streamed).count() == 0
    silver = ingest.stream_cleanse_to_silver(spark, path)
    assert silver.exceptAll(ev.latest_per_event(replay)).count() == 0


def test_hourly_dedup_stream_ignores_batch_size(spark, data_root):
    from tidewatch.plans import ingest
    from tidewatch.streaming import hourly

    path = f"{data_root}/sf0.001"
    daily = hourly.emitted(spark, ingest.run_hourly_dedup_stream(spark, path, replay_period_hours=24))
    weekly = hourly.emitted(spark, ingest.run_hourly_dedup_stream(spark, path, replay_period_hours=168))
    assert daily.count() == weekly.count()
    assert daily.exceptAll(weekly).count() == 0


def test_hourly_job_is_independent_of_how_messages_arrive(spark, data_root, scratch):
    from tidewatch.plans import ingest

    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    landing = f"{scratch}/landing"
    store = TableStore(f"{scratch}/tables")
    as_of = dt.datetime(2026, 12, 1, tzinfo=UTC)
    messages.where(F.col("kafka_offset") % 3 == 0).write.parquet(f"{landing}/event_messages.parquet/part=1")
    first = ingest.run_hourly_ingest(spark, landing, store, as_of).count()
    messages.where(F.col("kafka_offset") % 3 != 0).write.parquet(f"{landing}/event_messages.parquet/part=2")
    ingest.run_hourly_ingest(spark, landing, store, as_of)
    ingest.run_hourly_ingest(spark, landing, store, as_of)  # nothing new: same Silver, one more monitor row
    silver = ingest.read_silver(spark, store)
    whole = ev.silver_from_bronze(ev.parse_events(messages).select(*ev.EVENT_FIELDS))
    assert 0 < first <= silver.count() == whole.count()
    assert silver.exceptAll(whole).count() == 0 and whole.exceptAll(silver).count() == 0
    assert store.read(spark, "monitor_logs").count() == 3


def test_replay_reads_a_period_from_many_files(spark, data_root, scratch):
    """No task reads or writes a whole period, and an hour is never split between batches."""
    from tidewatch.plans import ingest
    from tidewatch.streaming import hourly

    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    messages.repartition(3, "kafka_offset").write.parquet(f"{scratch}/event_messages.parquet")
    store = ingest.run_hourly_dedup_stream(spark, scratch, replay_period_hours=240)
    arrived = spark.read.option("recursiveFileLookup", "true").schema(EVENT_MESSAGES).parquet(store.path(hourly.ARRIVED))
    files = arrived.groupBy(F.regexp_extract(F.input_file_name(), "/([0-9]+)/[^/]+$", 1)).agg(F.count_distinct(F.input_file_name()).alias("n"))
    assert {r["n"] for r in files.collect()} == {3}
    assert arrived.count() == messages.count()
    emitted, replay = hourly.emitted(spark, store), st.hourly_replay_dedup(ev.parse_events(messages))
    assert emitted.count() == replay.count() and emitted.exceptAll(replay).count() == 0
