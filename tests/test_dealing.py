"""Plays are moved between tasks as little as their results allow."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators import history, lateness
from strata.plans import recipes
from strata.plans.recipes import SILVER_RECIPES
from strata.streaming import silver
from strata.streaming.silver import FINGERPRINT, SilverStream


def plays(spark, n, key="id"):
    """Made-up plays, one every ten seconds, each landing seconds later."""
    return spark.range(n).select(
        F.expr(key).alias("stream_id"), F.col("id").alias("user_id"), F.lit("mobile").alias("device_type"),
        F.timestamp_seconds(F.col("id") * 10 + 1_700_000_000).alias("stream_timestamp"),
        F.timestamp_seconds(F.col("id") * 10 + 1_700_000_005).alias("landed_at"), F.lit(None).cast("string").alias("_rescued_data"))


def test_copies_are_found_in_any_run_with_a_short_fingerprint(spark, scratch):
    """Keys lie in five folders; some rows have no key or no event time."""
    first = (plays(spark, 1000, "if(id % 10 = 0, null, id * 100000)")
             .withColumn("stream_timestamp", F.when(F.col("user_id") % 7 > 0, F.col("stream_timestamp"))))
    later = F.col("landed_at") + F.expr("interval 1 day")
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["listens"], "lossless", folder_rows=200)
    first.unionByName(first.withColumn("landed_at", later)).write.parquet(f"{scratch}/landing/run_0")
    stream.run()
    assert sorted(map(str, stream.read().collect())) == sorted(
        map(str, first.withColumn("device_type", F.upper("device_type")).drop("_rescued_data").collect()))
    corrected = first.where("user_id < 100").withColumn("device_type", F.lit("desktop"))
    first.unionByName(corrected).withColumn("landed_at", later).write.parquet(f"{scratch}/landing/run_1")
    stream.run()
    assert stream.read().count() == 1100
    assert stream.table.read().agg(F.max(F.length(FINGERPRINT))).first()[0] <= 16


def test_few_rows_need_the_exact_moment_of_lateness(spark):
    rows = plays(spark, 50_000)
    event = F.col("stream_timestamp")
    placed = lateness._with_span_maxima(rows, event, "landed_at", None)
    cutoff = event + F.expr("interval 1 hour")
    assert placed.where((cutoff <= F.col("__upto")) & ~F.coalesce(cutoff <= F.col("__before"), F.lit(False))).count() == 0
    assert lateness.flag_late(rows, event, "landed_at").where("is_late").count() == 0


def count_rows_given_to(monkeypatch, module, name):
    """The number of rows in each call of an operator that deals rows out by key."""
    seen, plain = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df, *args, **more: seen.append(df.count()) or plain(df, *args, **more))
    return seen


def with_corrections(spark):
    """Made-up plays, of which one in fifty comes twice."""
    rows = plays(spark, 1000, "id * 100000")
    return rows.unionByName(rows.where("user_id % 50 = 0").withColumn("landed_at", F.col("landed_at") + F.expr("interval 1 second")))


@pytest.mark.parametrize("policy, operator", [("lossless", "top_per_key"), ("first_seen", "first_per_key")])
def test_silver_moves_only_plays_that_come_more_than_once(spark, scratch, monkeypatch, policy, operator):
    moved = count_rows_given_to(monkeypatch, silver, operator)
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["listens"], policy, folder_rows=200)
    with_corrections(spark).write.parquet(f"{scratch}/landing/run_0")
    stream.run()
    (plays(spark, 1500, "id * 100000").where("user_id >= 990").withColumn("landed_at", F.col("landed_at") + F.expr("interval 5 second"))
     .write.parquet(f"{scratch}/landing/run_1"))
    stream.run()
    assert sorted(r[0] for r in stream.read().select("user_id").collect()) == list(range(1500))
    assert 40 <= moved[0] < 60 and 10 <= moved[1] < 40


def test_layers_store_timestamps_in_eight_bytes(spark, scratch):
    """The landed files have twelve, as the caller's session says, and go on to do so."""
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "INT96")
        plays(spark, 10).write.parquet(f"{scratch}/landing/run_0")
        stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["listens"])
        stream.run()
        plays(spark, 20).where("stream_id >= 10").write.parquet(f"{scratch}/landing/run_1")
        stream.run()
        assert spark.conf.get(name) == "INT96"
    finally:
        spark.conf.set(name, before)
    assert stream.read().exceptAll(plays(spark, 20).withColumn("device_type", F.upper("device_type")).drop("_rescued_data")).count() == 0
    files = list(Path(f"{scratch}/silver/data").rglob("*.parquet"))
    kinds = {pq.ParquetFile(f).schema.column(i).physical_type for f in files for i in range(len(pq.ParquetFile(f).schema))}
    assert stream.read().count() == 20 and "INT96" not in kinds


def test_silver_batch_moves_only_plays_that_come_more_than_once(spark, monkeypatch):
    moved = count_rows_given_to(monkeypatch, recipes, "first_per_key")
    rows = recipes.silver_batch(with_corrections(spark), SILVER_RECIPES["listens"])
    assert sorted(r[0] for r in rows.select("user_id").collect()) == list(range(1000))
    assert 40 <= moved[0] < 60


def test_whole_rows_are_compared_only_where_their_hashes_differ(spark, monkeypatch):
    compared, plain = [], history.split_by_cells
    monkeypatch.setattr(history, "split_by_cells", lambda *args: compared.append(plain(*args)) or compared[-1])
    before = spark.range(1000).selectExpr("id", "if(id = 1, null, 7) a", "if(id = 1, 7, null) b")
    after = spark.range(1002).selectExpr("if(id = 1001, null, id) id", "if(id = 2, 8L, 7L) a", "cast(null as int) b")
    found = {(r["id"], r["change"]) for r in history.changed_rows(before, after, ["id"]).collect()}
    assert found == {(1, "changed"), (2, "changed"), (1000, "added"), (None, "added")}
    assert all(rows.count() < 10 for _, rows in compared)
