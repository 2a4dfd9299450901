"""Silver streams across restarts, schema growth, lossless mode, folder discovery.

Besides the odd-row tables, the small rows built here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.recipes import SILVER_RECIPES
from strata.plans.reference_sql import reference_sql
from strata.streaming.silver import SilverStream, landed_folders, stream_all
from tests.compare import assert_same, duck


def _land_in_runs(spark, df, folder, after_each, cuts=(0.2, 0.5, 0.8)):
    qs = df.select(F.unix_micros("landed_at").alias("u")).approxQuantile("u", list(cuts), 0.001)
    edges = [None, *sorted({int(q) for q in qs}), None]
    u = F.unix_micros("landed_at")
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(u > edges[i])
        if edges[i + 1] is not None:
            part = part.where(u <= edges[i + 1])
        part.write.parquet(f"{folder}/run_{i}")
        after_each()


def test_lossless_across_runs_drops_only_replays(spark, data_root, scratch):
    folder = str(data_root / "odd")
    listens = spark.read.parquet(f"{folder}/listens.parquet")
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["listens"], "lossless")
    _land_in_runs(spark, listens, f"{scratch}/landing", stream.run)
    cols = ["stream_id", "user_id", "track_id", "listen_duration", "device_type", "stream_timestamp", "landed_at"]
    assert_same(stream.read().select(*cols), duck(folder), reference_sql("silver_plays_lossless"), "lossless")


def test_new_column_widens_table(spark, scratch):
    first = spark.createDataFrame([(1, "a-b", "x", 100, "2026-01-01 00:00:00", "2026-01-01 00:01:00")],
                                  "track_id long, track_name string, album_name string, duration_sec int, "
                                  "updated_at string, landed_at string")
    cast = lambda df: df.withColumns({"updated_at": F.to_timestamp("updated_at"),
                                      "landed_at": F.to_timestamp("landed_at")})
    cast(first).write.parquet(f"{scratch}/landing/run_0")
    stream = SilverStream(spark, f"{scratch}/landing", f"{scratch}/silver", SILVER_RECIPES["track_changes"])
    stream.run()
    second = spark.createDataFrame([(2, "c", "y", 400, True, "2026-01-02 00:00:00", "2026-01-02 00:01:00")],
                                   "track_id long, track_name string, album_name string, duration_sec int, "
                                   "explicit boolean, updated_at string, landed_at string")
    cast(second).write.parquet(f"{scratch}/landing/run_1")
    stream.run()
    rows = {r.track_id: r for r in stream.read().collect()}
    assert "explicit" in stream.read().columns
    assert rows[1].explicit is None and rows[1].track_name == "a b" and rows[1].album_name == "X"
    assert rows[2].explicit is True and rows[2].durationFlag == "high"


def test_all_folders_skip_cursors_and_pass_unknown_through(spark, scratch):
    users = spark.createDataFrame([(1, "ana", "2026-01-01 00:00:00")], "user_id long, user_name string, t string") \
        .withColumn("updated_at", F.to_timestamp("t")).withColumn("landed_at", F.to_timestamp("t")).drop("t")
    users.write.parquet(f"{scratch}/bronze/user_changes/run_0")
    users.write.parquet(f"{scratch}/bronze/user_changes_cdc/v1")
    spark.createDataFrame([(7, "raw")], "id int, s string").write.parquet(f"{scratch}/bronze/other/run_0")
    assert landed_folders(spark, f"{scratch}/bronze") == ["other", "user_changes"]
    counts = {r.table_name: r.rows_written for r in stream_all(spark, f"{scratch}/bronze", f"{scratch}/silver").collect()}
    assert counts == {"other": 1, "user_changes": 1}
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/silver/user_changes/data").first().user_name == "ANA"
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/silver/other/data").first().s == "raw"


def test_native_dedup_forms_bound_state(spark, scratch):
    import datetime as dt
    from strata.streaming.dedup import dedup_within_watermark, read_sink
    t = dt.datetime(2026, 1, 1, 10)
    run1 = [(1, t, "a"), (1, t, "copy"), (2, t + dt.timedelta(hours=2), "b")]
    run2 = [(1, t + dt.timedelta(minutes=5), "fix"), (3, None, "nulltime"), (4, t + dt.timedelta(hours=3), "c"),
            (5, t, "late")]
    schema = "k long, ts timestamp, v string"
    for mode in ("within_watermark", "key_and_time"):
        land, out = f"{scratch}/{mode}/landing", f"{scratch}/{mode}/out"
        spark.createDataFrame(run1, schema).write.parquet(f"{land}/run_0")
        dedup_within_watermark(spark, land, out, ["k"], "ts", mode=mode)
        spark.createDataFrame(run2, schema).write.parquet(f"{land}/run_1")
        dedup_within_watermark(spark, land, out, ["k"], "ts", mode=mode)
        rows = read_sink(spark, out).collect()
        by_key = {}
        for r in rows:
            by_key.setdefault(r.k, []).append(r.v)
        # Key 1: one of the two equal-time copies; its correction arrives after the
        # watermark (2 h - 1 h) passed its time, so it is dropped as late.
        assert len(by_key[1]) == 1 and by_key[1][0] in ("a", "copy")
        assert by_key[2] == ["b"] and by_key[4] == ["c"]
        assert by_key[3] == ["nulltime"]  # once, though it came in both runs
        # Key 5 is new but at or before the watermark (11:00): late, dropped.
        assert 5 not in by_key


def test_staging_stream_drops_and_counts_rule_failures(spark, scratch):
    import datetime as dt
    from strata.streaming.staging import RuleStream
    rows = [(1, "A", dt.datetime(2026, 1, 1)), (None, "B", dt.datetime(2026, 1, 1))]
    spark.createDataFrame(rows, "user_id long, user_name string, updated_at timestamp") \
        .write.parquet(f"{scratch}/silver/run_0")
    staging = RuleStream(spark, f"{scratch}/silver", f"{scratch}/staging", {"rule1": "user_id is not NULL"})
    staging.run()
    staging.run()
    assert [r.user_id for r in staging.read().collect()] == [1]
    assert staging.batch_counts() == [{"batch_id": 0, "rows_seen": 2, "failed_rule1": 1}]


def test_opt_in_repartition_gives_the_same_silver_rows(spark, data_root):
    from dataclasses import replace
    from strata.plans.recipes import silver_batch
    users = spark.read.parquet(f"{data_root / 'odd'}/user_changes.parquet")
    plain = silver_batch(users, SILVER_RECIPES["user_changes"])
    shuffled = silver_batch(users, replace(SILVER_RECIPES["user_changes"], repartition_by_key=True))
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def test_sharded_control_files_find_latest_below(spark, scratch):
    from strata.streaming import layer
    table = layer.BatchTable(spark, f"{scratch}/t")
    for i in (3, 9_999, 10_000, 25_001):
        table.save_state(i, {"i": i})
    assert table.latest_state(25_002) == {"i": 25_001}
    assert table.latest_state(25_001) == {"i": 10_000}
    assert table.latest_state(10_000) == {"i": 9_999}
    assert table.latest_state(3) is None
    assert layer.all_sharded_ids(spark, f"{scratch}/t/_state") == [3, 9_999, 10_000, 25_001]


def test_all_folders_surface_a_failure_after_the_others_finish(spark, scratch):
    import pytest
    good = spark.createDataFrame([(1, "ana", "2026-01-01 00:00:00")], "user_id long, user_name string, t string") \
        .withColumn("updated_at", F.to_timestamp("t")).withColumn("landed_at", F.to_timestamp("t")).drop("t")
    good.write.parquet(f"{scratch}/bronze/user_changes/run_0")
    # A track feed without its key column: its recipe cannot run.
    spark.createDataFrame([("x",)], "track_name string").write.parquet(f"{scratch}/bronze/track_changes/run_0")
    with pytest.raises(RuntimeError, match="track_changes"):
        stream_all(spark, f"{scratch}/bronze", f"{scratch}/silver")
    users = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/silver/user_changes/data")
    assert users.first().user_name == "ANA"


def test_fingerprint_tells_microseconds_apart_and_ignores_new_null_columns(spark):
    from strata.streaming.silver import fingerprint
    one = spark.sql("select 1 as k, timestamp'2026-01-01 00:00:00.000001' as t")
    two = spark.sql("select 1 as k, timestamp'2026-01-01 00:00:00.000002' as t")
    wider = one.selectExpr("*", "cast(null as string) as added")
    prints = [df.select(fingerprint(df, [])).first()[0] for df in (one, two, wider)]
    assert prints[0] != prints[1] and prints[0] == prints[2]


def test_conform_rescues_fractions_and_times(spark):
    from strata.operators.conform import conform
    from pyspark.sql.types import StructType
    df = spark.sql("select 3.7D as a, timestamp'2026-01-01 10:00:00' as b, '1.239' as c, 4.0D as d, '12' as e")
    out = conform(df, StructType.fromDDL("a int, b date, c decimal(10,1), d int, e int, _rescued_data string")).first()
    assert (out.a, out.b, out.c, out.d, out.e) == (None, None, None, 4, 12)
    assert all(x in out._rescued_data for x in ('"3.7"', "10:00:00", '"1.239"'))


def test_cursor_versions_do_not_depend_on_run_names(spark, scratch):
    from strata.sources.cursor import CursorStore
    store = CursorStore(spark, scratch)
    for text in ("2026-01-01", "2026-01-02", "2026-01-03"):
        store.save("t", text, "nightly")
        assert store.load("t") == text
