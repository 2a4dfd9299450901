"""The as-of join against a brute-force evaluation.

The facts and versions are generated for the test from a fixed seed; one key
holds most facts, one history has a gap between versions.
"""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.asof import as_of_join

T0 = dt.datetime(2026, 3, 1)


def _brute(facts, versions):
    out = []
    for fid, key, t in facts:
        match = None
        if key is not None and t is not None:
            for k, name, start, end in versions:
                if k == key and start <= t and (end is None or t < end):
                    match = name
        out.append((fid, match))
    return sorted(out, key=repr)


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(11)
    versions = []
    for k in range(1, 6):
        starts = sorted(rnd.sample(range(0, 500), 4))
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            if k == 2 and i == 1 and end is not None:
                end = s + 3  # a gap before the next version
            versions.append((k, f"v{k}_{i}", T0 + dt.timedelta(minutes=s),
                             None if end is None else T0 + dt.timedelta(minutes=end)))
    facts = []
    for i in range(300):
        key = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, 4, 5, 9, None])
        t = None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=rnd.randint(-20, 520))
        facts.append((i, key, t))
    fdf = spark.createDataFrame(facts, "fid long, k long, t timestamp")
    vdf = spark.createDataFrame(versions, "k long, name string, valid_from timestamp, valid_to timestamp")
    expected = _brute(facts, versions)
    for granules in (1, 4, 13):
        got = as_of_join(fdf, vdf, "k", "k", "t", ["name"], prefix="dim_", granules=granules)
        assert got.columns == ["fid", "k", "t", "dim_name"]
        assert sorted(((r.fid, r.dim_name) for r in got.collect()), key=repr) == expected, granules


def test_lookup_plans_agree(spark):
    rnd = random.Random(3)
    versions = [(k, f"v{k}_{i}", T0 + dt.timedelta(minutes=10 * i), T0 + dt.timedelta(minutes=10 * i + 10))
                for k in range(1, 4) for i in range(6)]
    facts = [(i, rnd.choice([1, 2, 3, 7, None]), T0 + dt.timedelta(minutes=rnd.randint(-5, 70))) for i in range(120)]
    fdf = spark.createDataFrame(facts, "fid long, k long, t timestamp")
    vdf = spark.createDataFrame(versions, "k long, name string, valid_from timestamp, valid_to timestamp")
    from strata.operators.asof import as_of_lookup
    key = lambda df: sorted(((r.fid, r.dim_name) for r in df.collect()), key=repr)
    few = as_of_lookup(fdf, vdf, "k", "k", "t", ["name"], prefix="dim_", max_candidates=64)
    many = as_of_lookup(fdf, vdf, "k", "k", "t", ["name"], prefix="dim_", max_candidates=2)
    assert key(few) == key(many) == _brute(facts, versions)
