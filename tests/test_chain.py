"""The chainable cleaner in batch and streaming mode.

The rows are made up for the tests: key ``k``, event time ``t``, value ``v``,
landed in four runs on one day.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.chain import Cleaner

RUNS = [
    [(1, "10:00", "a"), (2, "12:00", "b")],
    [(1, "13:00", "update"), (3, "09:00", "late2"), (4, "11:00", "edge"), (5, "11:30", "ok"),
     (None, "13:00", "nullkey"), (8, None, "nullts")],
    [(6, "08:00", "late3"), (7, "20:00", "new")],
    [(1, "21:00", "update2")],
]
SCHEMA = "k long, t timestamp, v string"


def _rows(run):
    day = dt.datetime(2026, 1, 1)
    out = []
    for k, hhmm, v in run:
        t = None if hhmm is None else day.replace(hour=int(hhmm[:2]), minute=int(hhmm[3:]))
        out.append((k, t, v))
    return out


def test_stream_mode_first_seen_with_watermark(spark, scratch):
    emitted = []
    for i, run in enumerate(RUNS):
        spark.createDataFrame(_rows(run), SCHEMA).write.parquet(f"{scratch}/landing/run_{i}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        cleaned = Cleaner(stream).deduplicate(["k"], "t").change_case(["v"]).drop_columns(["nope"]).get_df()
        query = (cleaned.writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
    emitted = sorted(r.v for r in spark.read.parquet(f"{scratch}/out").collect())
    assert emitted == sorted(["A", "B", "OK", "NULLKEY", "NULLTS", "NEW"])


def test_stream_mode_text_event_time_keeps_original_text(spark, scratch):
    rows = [(1, "2026-01-01 12:00:00", "a"), (2, "not a time", "b")]
    late = [(3, "2026-01-01 09:00:00", "late"), (4, "2026-01-01 12:30:00", "ok")]
    schema = "k long, t string, v string"
    for i, run in enumerate([rows, late]):
        spark.createDataFrame(run, schema).write.parquet(f"{scratch}/landing/run_{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        cleaned = Cleaner(stream).deduplicate(["k"], "t").get_df()
        (cleaned.writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())
    out = {r.k: r.t for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert out == {1: "2026-01-01 12:00:00", 2: "not a time", 4: "2026-01-01 12:30:00"}


def test_stream_mode_needs_an_order_column(spark, scratch):
    spark.createDataFrame(_rows(RUNS[0]), SCHEMA).write.parquet(f"{scratch}/landing/run_0")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing/run_0")
    with pytest.raises(ValueError):
        Cleaner(stream).deduplicate(["k"])
    with pytest.raises(ValueError):
        Cleaner(stream).deduplicate(["k"], "missing")


def test_batch_mode_latest_and_any(spark):
    df = spark.createDataFrame([r for run in RUNS for r in _rows(run)], SCHEMA)
    latest = {r.k: r.v for r in Cleaner(df).deduplicate(["k"], "t").get_df().collect()}
    assert latest[1] == "update2" and latest[8] == "nullts"
    assert Cleaner(df).deduplicate(["k"]).get_df().count() == 9
    upper = Cleaner(df).change_case().get_df().where("k = 5").first()
    assert upper.v == "OK"
