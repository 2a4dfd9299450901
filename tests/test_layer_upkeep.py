"""Streams over drifting types, start-up cost, catalog names and backfills; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.history import changed_rows
from strata.plans.recipes import SILVER_RECIPES
from strata.streaming.layer import SLOTS, BatchTable, bucket_of
from strata.streaming.silver import SilverStream, read_schema_for_run


def _play_rows(spark, rows):
    """Rows of (play, user, duration, minute of the play, minute of arrival)."""
    minute = lambda c: F.timestamp_seconds(F.lit(1_700_000_000) + F.col(c) * 60)
    return (spark.createDataFrame(rows, "stream_id long, user_id long, listen_duration int, m int, a int")
            .select("stream_id", "user_id", F.lit(1).cast("long").alias("track_id"), "listen_duration",
                    F.lit("phone").alias("device_type"), minute("m").alias("stream_timestamp"), minute("a").alias("landed_at")))


def test_stream_goes_on_when_a_type_changes(spark, scratch):
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", None, rescue=True)
    spark.createDataFrame([(1, 10), (2, None)], "id long, n int").write.parquet(f"{scratch}/landing/run_0")
    stream.run()
    later = [(3, "30", "x"), (4, "4.5", None), (5, "soon", None), (6, None, None)]
    spark.createDataFrame(later, "id long, n string, extra string").write.parquet(f"{scratch}/landing/run_1")
    stream.run()
    assert stream.run() == stream.rows_written == 6
    rows = {r["id"]: (r["n"], r["_rescued_data"], r["extra"]) for r in stream.read().collect()}
    assert rows == {1: (10, None, None), 2: (None, None, None), 3: (30, None, "x"), 4: (None, '{"n":"4.5"}', None),
                    5: (None, '{"n":"soon"}', None), 6: (None, None, None)}


def test_both_types_in_the_first_run(spark, scratch):
    spark.createDataFrame([(1, 10)], "id long, n int").write.parquet(f"{scratch}/landing/run_0")
    spark.createDataFrame([(2, "2.5")], "id long, n string").write.parquet(f"{scratch}/landing/run_1")
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", None, rescue=True)
    stream.run()
    assert {tuple(r) for r in stream.read().collect()} == {(1, 10, None), (2, None, '{"n":"2.5"}')}


def test_start_reads_one_state_file(spark, scratch, monkeypatch):
    store = BatchTable(spark, f"{scratch}/read")
    read = []
    load = BatchTable.load_state
    monkeypatch.setattr(BatchTable, "load_state", lambda self, i: read.append(i) or load(self, i))
    for run in range(4):
        spark.range(1).withColumn(f"c{run}", F.lit(1)).write.parquet(f"{scratch}/landing/run_{run}")
        read.clear()
        schema = read_schema_for_run(spark, f"{scratch}/landing", store)
        assert len(read) <= 1
    assert schema.fieldNames() == ["id", "c0", "c1", "c2", "c3"]


def test_changed_rows_lists_new_and_changed_ones(spark):
    before = spark.createDataFrame([(1, 5, None), (2, 5, "x"), (4, None, None)], "id long, n int, t string")
    after = spark.createDataFrame([(1, 5, None, None), (2, 6, "x", None), (3, None, None, None), (4, None, None, 1)],
                                  "id long, n int, t string, extra int")
    changed = {(r["id"], r["change"], r["n"]) for r in changed_rows(before, after, ["id"]).collect()}
    assert changed == {(2, "changed", 6), (3, "added", None), (4, "changed", None)}


def test_rescue_keeps_what_a_recipe_would_drop(spark, scratch):
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["listens"], "lossless", rescue=True)
    _play_rows(spark, [(1, 7, 5, 0, 0)]).write.parquet(f"{scratch}/landing/run_0")
    text = F.when(F.col("stream_id") == 2, "soon").otherwise("6")
    _play_rows(spark, [(2, 7, 5, 0, 0), (3, 7, 5, 0, 0)]).withColumn("listen_duration", text).write.parquet(f"{scratch}/landing/run_1")
    stream.run()
    assert {(r["stream_id"], r["listen_duration"], r["_rescued_data"]) for r in stream.read().collect()} == {
        (1, 5, None), (2, None, '{"listen_duration":"soon"}'), (3, 6, None)}


@pytest.mark.parametrize("policy", ["first_seen", "lossless"])
def test_a_batch_reads_only_the_slots_of_its_keys(spark, scratch, policy):
    """Two users far apart are looked up in two folders, and a key column that grows finds its rows again."""
    changes = (spark.range(2000).select(F.col("id").cast("int").alias("user_id"), F.lit("Ann").alias("user_name"),
                                        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("updated_at"))
               .withColumn("landed_at", F.col("updated_at")))
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["user_changes"], policy, folder_rows=100)
    changes.write.parquet(f"{scratch}/landing/run_0")
    stream.run()
    stored = len(stream.read().inputFiles())
    opened = []
    read = BatchTable.read_slots
    BatchTable.read_slots = lambda self, slots: opened.append(read(self, slots)) or opened[-1]
    try:
        again = changes.where("user_id in (3, 1990)").withColumn("user_id", F.col("user_id").cast("long"))
        again.unionByName(again.limit(1).withColumn("user_id", F.lit(1 << 40))).write.parquet(f"{scratch}/landing/run_1")
        stream.run()
    finally:
        BatchTable.read_slots = read
    assert stored >= 15 and len(opened) == 1 and 1 <= len(opened[0].inputFiles()) <= 3
    assert stream.read().count() == stream.read().select("user_id").distinct().count() == 2001


def test_range_buckets_are_bounded(spark):
    ids = spark.range(0, 100_000).select(((F.col("id") - 500) * 10 ** 13).alias("k"))
    found = ids.select(bucket_of(["k"], 64, 1 << 24).alias("b")).agg(F.min("b"), F.max("b")).first()
    assert 0 <= found[0] and found[1] < SLOTS
