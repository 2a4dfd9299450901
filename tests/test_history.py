"""Type 1 and type 2 history: the step sequence, random splits, brute force.

The change feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.history import _range_of, _sampled_bounds, reject_nulls, scd1, scd2

SCHEMA = "k int, v string, seq int, landed_at timestamp"
T0 = dt.datetime(2026, 1, 1)

# (batch number, value, sequence); the batches arrive in this order.
STEPS = [
    [("A", 1), ("A", 3)],
    [("B", 2)],
    [("B", 2)],
    [(None, 4)],
    [("C", None)],
]
EXPECTED_SCD2 = [
    [("A", 1, None)],
    [("A", 1, 2), ("B", 2, 3), ("A", 3, None)],
    [("A", 1, 2), ("B", 2, 3), ("A", 3, None)],
    [("A", 1, 2), ("B", 2, 3), ("A", 3, 4), (None, 4, None)],
    [("A", 1, 2), ("B", 2, 3), ("A", 3, 4), (None, 4, None)],
]
EXPECTED_SCD1 = [("A", 3), ("A", 3), ("A", 3), (None, 4), (None, 4)]


def _rows(batch_no, batch):
    return [(1, v, s, T0 + dt.timedelta(hours=batch_no, minutes=i)) for i, (v, s) in enumerate(batch)]


def _identity(df: DataFrame) -> DataFrame:
    return df


def _history(df):
    return sorted(((r.v, r.valid_from, r.valid_to) for r in df.collect()), key=lambda x: x[1])


def test_step_sequence_batch(spark):
    seen = []
    for n, batch in enumerate(STEPS):
        seen += _rows(n, batch)
        feed = reject_nulls(spark.createDataFrame(seen, SCHEMA), ["k", "seq"])
        assert _history(scd2(feed, ["k"], "seq")) == EXPECTED_SCD2[n]
        latest = scd1(feed, ["k"], "seq").first()
        assert (latest.v, latest.seq) == EXPECTED_SCD1[n]


def brute_scd2(rows):
    """Versions per key from plain Python, for generated change feeds."""
    out = []
    by_key = {}
    for k, v, seq, landed in rows:
        if k is None or seq is None:
            continue
        by_key.setdefault(k, {})
        cur = by_key[k].get(seq)
        cand = (landed, v is not None, v or "")
        if cur is None or cand > cur[0]:
            by_key[k][seq] = (cand, v)
    for k, changes in by_key.items():
        versions = []
        for seq in sorted(changes):
            v = changes[seq][1]
            if not versions or versions[-1][1] != v:
                versions.append([seq, v, seq])
            else:
                versions[-1][2] = seq
        for i, (start, v, last) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, v, last, start, end))
    return sorted(out, key=repr)


def test_split_history_equals_single_pass_with_a_hot_key(spark):
    """One key holds most changes; the balanced plan equals the by-key plan and brute force."""
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        k = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, 4, None])
        rows.append((k, rnd.choice(["A", "B", "C", None]), rnd.randint(0, 300),
                     T0 + dt.timedelta(minutes=rnd.randint(0, 500))))
    feed = reject_nulls(spark.createDataFrame(rows, SCHEMA), ["k", "seq"])
    key = lambda df: sorted(((r.k, r.v, r.seq, r.valid_from, r.valid_to) for r in df.collect()), key=repr)
    split = key(scd2(feed, ["k"], "seq", split=True, granules=7))
    assert split == key(scd2(feed, ["k"], "seq", split=False))
    assert split == brute_scd2(rows)
    untracked = scd2(feed.withColumn("u", F.col("seq") % 3), ["k"], "seq", untracked=["u"], granules=5)
    single = scd2(feed.withColumn("u", F.col("seq") % 3), ["k"], "seq", untracked=["u"], split=False)
    assert sorted(map(tuple, untracked.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_auto_plan_detects_a_hot_key(spark):
    from strata.operators.history import hot_key_share
    rows = [(1 if i % 3 else 2, "A", i, T0) for i in range(90)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert abs(hot_key_share(df, ["k"]) - 60 / 90) < 1e-9
    even = spark.createDataFrame([(i, "A", 1, T0) for i in range(50)], SCHEMA)
    assert hot_key_share(even, ["k"]) == 1 / 50
    auto = scd2(df, ["k"], "seq")
    assert sorted(map(tuple, auto.collect())) == sorted(map(tuple, scd2(df, ["k"], "seq", split=False).collect()))


def test_type2_intervals_never_overlap(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 6), rnd.choice(["A", "B", "C"]), rnd.randint(1, 40), T0) for _ in range(200)]
    hist = scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "seq").collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.k, []).append((r.valid_from, r.valid_to))
    for k, spans in by_key.items():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) == 1
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from and a_from < a_to


@pytest.mark.parametrize("kind", ["string", "binary", "decimal(20,3)", "double", "boolean"])
def test_hot_key_is_split_for_any_sequence(spark, kind):
    """A made-up feed in which one key has most changes, in order of a text, a decimal and so on."""
    rnd = random.Random(8)
    rows = [(1 if rnd.random() < 0.8 else 2, rnd.choice("AB"), rnd.randint(0, 400), T0 + dt.timedelta(minutes=i % 50)) for i in range(1500)]
    sequence = {"string": "format_string('2026-%04d', seq)", "binary": "cast(format_string('%04d', seq) as binary)",
                "boolean": "seq > 200"}.get(kind, f"cast(seq / 8 as {kind})")
    feed = spark.createDataFrame(rows, "k int, v string, seq int, landed_at timestamp").withColumn("seq", F.expr(sequence))
    plain = lambda df: [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in df.collect()]
    want = brute_scd2(plain(feed))
    for split in (True, "auto"):
        out = scd2(feed, ["k"], "seq", split=split, granules=9).select("k", "v", "seq", "valid_from", "valid_to")
        assert sorted(plain(out), key=repr) == want
    if kind == "string":
        ranges = feed.where("k = 1").groupBy(_range_of("seq", _sampled_bounds(feed, "seq", 9))).count().collect()
        assert len(ranges) == 9 and max(r["count"] for r in ranges) < 400
