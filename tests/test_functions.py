"""Column helpers and small operators on tables built in the test.

All rows here (names, ids, durations) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.functions.buckets import duration_flag
from strata.functions.case import case_all_strings, case_by_map, change_case
from strata.functions.event_time import with_event_time
from strata.functions.text import replace_hyphens
from strata.functions.units import miles_to_km
from strata.operators.dedup import any_per_key, drop_columns, latest_per_key
from strata.operators.quality import expect_all_or_drop, rule_counts

import pytest


def test_case_map_skips_missing_and_reads_any_upper(spark):
    df = spark.createDataFrame([("x", "Y", "z")], "a string, b string, c string")
    out = case_by_map(df, {"a": "UPPER", "b": "title", "missing": "upper"}).first()
    assert (out.a, out.b, out.c) == ("X", "y", "z")


def test_upper_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("straße é ł", 1, None)], "s string, n int, t string")
    out = case_all_strings(df).first()
    assert out.s == "STRASSE É Ł" and out.n == 1 and out.t is None
    assert case_all_strings(case_all_strings(df)).first() == out


def test_change_case_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(ValueError):
        change_case(df, ["nope"])
    assert change_case(df, []).first().a == "x"


def test_duration_flag_edges(spark):
    df = spark.createDataFrame([(149,), (150,), (299,), (300,), (None,)], "d int")
    assert [r.f for r in df.select(duration_flag("d").alias("f")).collect()] == \
        ["low", "medium", "medium", "high", "high"]


def test_hyphens_become_spaces_one_by_one(spark):
    df = spark.createDataFrame([("a-b--c",), ("a‐b",), (None,)], "t string")
    assert [r.t for r in df.select(replace_hyphens("t").alias("t")).collect()] == ["a b  c", "a‐b", None]


def test_event_time_from_text_keeps_original(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("x",), ("2026-04-30",)], "c string")
    rows = with_event_time(df, "c").collect()
    assert rows[0].event_time == dt.datetime(2024, 1, 1, 10, 0) and rows[0].c == "2024-01-01 10:00:00"
    assert rows[1].event_time is None and rows[2].event_time is None


def test_event_time_from_epoch_millis_round_trip(spark):
    df = spark.createDataFrame([(1704067200123,), (None,)], "ms long")
    out = with_event_time(df, "ms").select("ms", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("t"),
                                           F.unix_millis("event_time").alias("back")).collect()
    assert out[0].t == "2024-01-01 00:00:00.123" and out[0].back == 1704067200123
    assert out[1].t is None


def test_event_time_rejects_missing_and_unsupported(spark):
    df = spark.createDataFrame([(1.5,)], "d double")
    with pytest.raises(ValueError):
        with_event_time(df, "")
    with pytest.raises(ValueError):
        with_event_time(df, "nope")
    with pytest.raises(TypeError):
        with_event_time(df, "d")


def test_miles_to_km(spark):
    df = spark.createDataFrame([(0,), (10,), (-1,), (None,)], "m int")
    out = [r.k for r in df.select(miles_to_km("m").alias("k")).collect()]
    assert out[0] == 0.0 and out[3] is None
    assert abs(out[1] - 16.0934) < 1e-5 and abs(out[2] + 1.60934) < 1e-6
    assert dict(df.select(miles_to_km("m").alias("k")).dtypes)["k"] == "float"


def test_latest_per_key_keeps_user_row_num_and_null_group(spark):
    rows = [(1, 5, "a", 1), (1, 7, "b", 2), (None, None, "c", 3), (None, 2, "d", 4), (2, None, "e", 5)]
    df = spark.createDataFrame(rows, "k int, t int, v string, row_num int")
    out = {r.k: (r.v, r.row_num) for r in latest_per_key(df, ["k"], "t").collect()}
    assert out == {1: ("b", 2), None: ("d", 4), 2: ("e", 5)}


def test_latest_per_key_tiebreaks_deterministically(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 2, None), (1, 5, 2, "b")]
    df = spark.createDataFrame(rows, "k int, t int, landed int, v string")
    assert latest_per_key(df, ["k"], "t", ["landed"]).first().v == "b"


def test_any_per_key_one_whole_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k int, v string")
    out = any_per_key(df, ["k"]).collect()
    assert sorted((r.k is None, r.k) for r in out) == [(False, 1), (True, None)]
    assert {(r.k, r.v) for r in out} <= {(1, "a"), (1, "b"), (None, "c"), (None, "d")}


def test_drop_columns_ignores_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, _rescued_data int")
    assert drop_columns(df, ["_rescued_data", "nope"]).columns == ["a"]


def test_rules_drop_and_count(spark):
    df = spark.createDataFrame([(1,), (None,)], "user_id long")
    obs = Observation("rules")
    kept = expect_all_or_drop(df, {"rule1": "user_id is not NULL"}, obs)
    assert [r.user_id for r in kept.collect()] == [1]
    assert obs.get["failed_rule1"] == 1 and obs.get["rows_seen"] == 2
    counts = rule_counts(df, {"rule1": "user_id is not NULL", "positive": "user_id > 0"}).collect()
    assert [(r.rule_name, r.failed_rows, r.passed_rows) for r in counts] == [("rule1", 1, 1), ("positive", 1, 1)]
