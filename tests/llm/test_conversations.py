"""Repair of conversations; all turns here are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from strata.llm import conversations as C


def plain_repair(turns, longest=1):
    """The least (cost, edits) over every way to edit a few turns, with what it leaves."""
    best = None

    def go(i, cost, edits, left, inserts):
        nonlocal best
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in left)):
            best = min(best, (cost, edits, left)) if best else (cost, edits, left)
        if inserts:
            for role in ("user", "assistant"):
                go(i, cost + 5, edits + "I", [*left, (role, "")], inserts - 1)
        if i < len(turns):
            _, fault, _, role, text = turns[i]
            go(i + 1, cost + 2, edits + "D", left, inserts)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                go(i + 1, cost + more, edits + "K", [*left, (role, text)], inserts)
                for to in ("user", "assistant"):
                    go(i + 1, cost + more + 1, edits + "R", [*left, (to, text)], inserts)

    go(0, 0, "", [], longest)
    return best


def turns_of(roles, faults):
    return [(r[:1], f, i, r, f"t{i}") for i, (r, f) in enumerate(zip(roles, faults))]


def repaired(turns, block):
    repair, out = C.Repair(), []
    parts = [turns[i:i + block] for i in range(0, len(turns), block)]
    for part in parts:
        out += repair.add(part, part is parts[-1])
    return repair.summary(), out


@pytest.mark.parametrize("block", [1, 2, 100])
def test_equals_every_way_to_edit(block):
    rng = np.random.default_rng(3)
    cases = [[*p] for n in range(1, 4) for p in itertools.product(("system", "user", "assistant"), repeat=n)]
    cases += [rng.choice(["system", "user", "assistant", "tool"], rng.integers(3, 5)).tolist() for _ in range(40)]
    for roles in cases:
        faults = [None if rng.random() < 0.6 else str(rng.choice(C.FAULTS)) for _ in roles]
        turns = turns_of(roles, faults)
        cost, audit, left = plain_repair(turns)
        found, out = repaired(turns, block)
        assert (found["cost"], found["audit"]) == (cost, audit), (roles, faults)
        assert [(r, t) for place, _, r, t, _ in out if place] == left
        assert found["sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_long_conversations_are_put_out_as_they_are_read():
    rng = np.random.default_rng(4)
    roles = rng.choice(["user", "assistant"], 3000).tolist()
    turns = turns_of(roles, [None if rng.random() < 0.8 else str(rng.choice(C.FAULTS)) for _ in roles])
    repair, waiting = C.Repair(), []
    for low in range(0, 2900, 100):
        list(repair.add(turns[low:low + 100]))
        waiting.append(max(len(blocks) for _, _, blocks in repair.open.values()))
    list(repair.add(turns[2900:], last=True))
    whole, _ = repaired(turns, 3000)
    assert max(waiting) <= 2 and repair.summary() == whole


def test_faults_counts_and_odd_rows(spark):
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 5, "assistant", "and then"),
            (1, 6, "assistant", "Yes.  \n"), (2, 3, None, None), (2, 9, "user", "\t"), (None, 1, "user", "Alone!"),
            (3, 1, "user", "One."), (3, 1, "assistant", "Two." * 100_000)]
    turns = spark.createDataFrame(rows, "conv long, summary int, place string, edit string")
    out = C.repaired(turns, "conv", "summary", "place", "edit")
    found = {r["conv"]: r["summary"].asDict() for r in out.where("summary is not null").collect()}
    assert found[1] | {"sha256": ""} == {"gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 4,
                                         "audit": "KKDDK", "sha256": ""}
    assert found[2] == {"gaps": 5, "blank": 2, "duplicate": 0, "truncated": 0, "illegal": 1, "cost": 4, "audit": "DD",
                        "sha256": hashlib.sha256(b"").hexdigest()}
    assert found[None]["audit"] == "D" and found[3]["audit"] == "RR"
    places = out.where("conv = 3 and edit is not null").orderBy("place").collect()
    assert [r["role"] for r in places] == ["user", "assistant"] and len(places[0]["text"]) == 400_000
    assert C.repaired(turns.where("false"), "conv", "summary", "place", "edit").count() == 0
