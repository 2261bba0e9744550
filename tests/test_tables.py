import pytest
from pyspark.sql import functions as F

from tidewatch.sources.tables import TableStore


def test_append_admits_new_columns(spark, scratch):
    store = TableStore(f"{scratch}/t")
    store.append(spark.createDataFrame([(1, "a")], "id int, x string"), "log", partition_by=["x"])
    store.append(spark.createDataFrame([(2, "b", 3.5)], "id int, x string, extra double"), "log", partition_by=["x"])
    rows = {r.id: r for r in store.read(spark, "log").collect()}
    assert rows[1].extra is None and rows[2].extra == 3.5


def test_rewrite_in_place_and_overwrite(spark, scratch):
    store = TableStore(f"{scratch}/t")
    store.overwrite(spark.range(5).withColumn("status", F.lit("pending")), "queue")
    store.rewrite(spark, "queue", lambda q: q.withColumn("status", F.when(F.col("id") < 2, "done").otherwise(F.col("status"))))
    store.rewrite(spark, "queue", lambda q: q.withColumn("status", F.when(F.col("id") < 2, "done").otherwise(F.col("status"))))
    got = sorted((r.id, r.status) for r in store.read(spark, "queue").collect())
    assert got == [(0, "done"), (1, "done"), (2, "pending"), (3, "pending"), (4, "pending")]
    store.overwrite(spark.range(2).withColumn("other", F.lit(1)), "queue")
    assert store.read(spark, "queue").columns == ["id", "other"]


def test_failed_rewrite_keeps_the_table(spark, scratch):
    store = TableStore(f"{scratch}/t")
    store.overwrite(spark.range(5), "queue")
    with pytest.raises(Exception):
        store.rewrite(spark, "queue", lambda q: q.select(F.raise_error(F.lit("made up for the test")).alias("id")))
    assert store.read(spark, "queue").count() == 5
