"""The late-row rule against a brute-force evaluation on generated rows.

The rows are generated for the tests from a fixed seed; they are not real plays.
"""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.lateness import drop_late, flag_late

BASE = dt.datetime(2026, 3, 1)


def brute(rows, lateness_s=3600, prior=None):
    out = []
    for k, ev, arr in rows:
        earlier = [e for _, e, a in rows if a < arr and e is not None]
        if prior is not None:
            earlier.append(prior)
        late = ev is not None and earlier and ev <= max(earlier) - dt.timedelta(seconds=lateness_s)
        out.append((k, bool(late)))
    return sorted(out)


def make_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        arr = BASE + dt.timedelta(minutes=rnd.randint(0, 300))
        ev = None if rnd.random() < 0.1 else arr - dt.timedelta(minutes=rnd.randint(0, 200))
        rows.append((i, ev, arr))
    return rows


def test_matches_brute_force_many_ranges(spark):
    for seed in range(4):
        rows = make_rows(seed, 120)
        df = spark.createDataFrame(rows, "k int, ev timestamp, arr timestamp")
        for ranges in (1, 3, 16):
            got = sorted((r.k, r.late) for r in flag_late(df, "ev", "arr", "1 hour", "late", ranges=ranges).collect())
            assert got == brute(rows), (seed, ranges)


def test_same_instant_rows_do_not_see_each_other(spark):
    t = BASE
    rows = [(1, t + dt.timedelta(hours=5), t), (2, t, t), (3, t, t + dt.timedelta(seconds=1)), (4, None, t)]
    df = spark.createDataFrame(rows, "k int, ev timestamp, arr timestamp")
    assert sorted(r.k for r in drop_late(df, "ev", "arr").collect()) == [1, 2, 4]


def test_exactly_at_the_limit_is_late_and_prior_counts(spark):
    t = BASE
    rows = [(1, t + dt.timedelta(hours=2), t), (2, t + dt.timedelta(hours=1), t + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "k int, ev timestamp, arr timestamp")
    assert [r.k for r in drop_late(df, "ev", "arr").collect()] == [1]
    prior_us = int((t + dt.timedelta(hours=10) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert drop_late(df, "ev", "arr", prior_max_us=prior_us).count() == 0


def test_missing_time_column_is_an_error(spark):
    import pytest
    df = spark.createDataFrame([(1, BASE)], "k int, arr timestamp")
    with pytest.raises(ValueError):
        drop_late(df, "nope", "arr")
