"""Ingest jobs against their reference SQL, plus restart and gap behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.sources import files
from strata.sources.cursor import CursorStore
from strata.sources.ingest import IngestSpec, ingest_table


def _source(spark, rows):
    df = spark.createDataFrame(rows, "id int, c int")
    return lambda schema, table: df


def test_cursor_steps(spark, scratch):
    """Full load, empty rerun, strict '>' on a repeated cursor value, backfill, gap."""
    store = CursorStore(spark, f"{scratch}/bronze")
    root = f"{scratch}/bronze"
    spec = IngestSpec("s", "t", "c")
    r = ingest_table(spark, _source(spark, [(1, 1), (2, 2), (3, 3), (4, None)]), spec, root, store)
    assert (r.rows_landed, r.cursor_after) == (4, "3")
    r = ingest_table(spark, _source(spark, [(1, 1), (2, 2), (3, 3), (4, None)]), spec, root, store)
    assert (r.rows_landed, r.cursor_after, r.landed_path) == (0, "3", None)
    grown = [(1, 1), (2, 2), (3, 3), (4, None), (5, 3), (6, 4)]
    r = ingest_table(spark, _source(spark, grown), spec, root, store)
    assert (r.rows_landed, r.cursor_after) == (1, "4")
    r = ingest_table(spark, _source(spark, grown), IngestSpec("s", "t", "c", "1"), root, store)
    assert (r.rows_landed, r.cursor_after) == (4, "4")
    later = grown + [(7, 5), (8, 7)]
    r = ingest_table(spark, _source(spark, later), IngestSpec("s", "t", "c", "6"), root, store)
    assert (r.rows_landed, r.cursor_after) == (1, "4")
    assert store.load("t") == "4"
    assert not files.exists(spark, f"{root}/_staging") or not files.has_data_files(spark, f"{root}/_staging")


def test_stop_before_cursor_save_relands_same_rows(spark, scratch):
    store = CursorStore(spark, f"{scratch}/bronze")
    src = _source(spark, [(1, 10), (2, 20)])
    spec = IngestSpec("s", "t", "c")
    first = ingest_table(spark, src, spec, f"{scratch}/bronze", store, save_cursor=False)
    again = ingest_table(spark, src, spec, f"{scratch}/bronze", store)
    assert first.rows_landed == again.rows_landed == 2
    assert again.cursor_after == "20" and store.load("t") == "20"
    landed = spark.read.parquet(again.landed_path)
    assert sorted(r.id for r in landed.collect()) == [1, 2]


def test_cursor_filter_reaches_scan(spark, sf_mid):
    from strata.sources.ingest import extract
    df = extract(spark.read.parquet(f"{sf_mid}/listens.parquet"), "stream_timestamp", "2026-04-24 06:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stream_timestamp), GreaterThan(stream_timestamp" in plan
    assert df.where(F.col("stream_timestamp").isNull()).count() == 0
