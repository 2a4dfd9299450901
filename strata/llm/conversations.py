"""Repair the structure of chat conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn, where no turn is blank, repeats an earlier one or breaks off before its
end.  Turns may be kept, given another role, deleted, and empty turns may be inserted:

    keep (K) 0    rerole to user or assistant (R) 1    delete (D) 2    insert an empty turn (I) 5

Blank and repeated turns must be deleted; a turn that breaks off costs 5 more if it stays.

The cheapest edits are found by depth-first branch and bound on an explicit stack.  A
prefix of edits is given up if its cost and a lower bound for the turns that are left
exceed the best full solution so far (the incumbent), or if another prefix has reached
the same turn and state at less cost, or at equal cost with a smaller list of edits.

Conversations are read as a sorted stream and searched in blocks of turns, with the best
prefix for each state carried on.  Turns are put out as soon as all prefixes agree on them,
so a task never holds a whole conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = (BLANK, DUPLICATE, TRUNCATED)

# What a repaired conversation holds so far, and what a turn by its role's initial leads to.
START, SYSTEM, ASKED, ANSWERED = range(4)
LEADS_TO = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
WANTED = {START: "user", SYSTEM: "user", ASKED: "assistant", ANSWERED: "user"}
COMPLETE = (START, ANSWERED)
LEGAL_PAIRS = ("su", "ua", "au")
# From any state, what follows another state can be had at no more than this additional cost.
DETOUR = 10


def _steps(state: int, turn: tuple | None) -> list[tuple]:
    """Edits possible before ``turn``, or at the end: ``(cost, edit, turns taken, state after)``."""
    wanted = LEADS_TO[state, WANTED[state][0]]
    steps = [(5, "I", 0, wanted)]
    if turn is not None:
        initial, fault = turn[:2]
        steps.append((2, "D", 1, state))
        if fault not in (BLANK, DUPLICATE):
            broken = 5 if fault else 0
            steps.append((broken + 1, "R", 1, wanted))
            if (state, initial) in LEADS_TO:
                steps.append((broken, "K", 1, LEADS_TO[state, initial]))
    return steps


def _bounds(turns: list[tuple], ends: tuple) -> list[list[float]]:
    """For each i and state, a cost that edits of ``turns[i:]`` cannot go below if they are to end in ``ends``."""
    after, bounds = None, []
    for turn in [None, *reversed(turns)]:
        now = [0.0 if turn is None and s in ends else float("inf") for s in range(4)]
        for _ in range(3):  # inserts go round the states
            for s in range(4):
                now[s] = min([now[s], *(cost + (after if taken else now)[to] for cost, _, taken, to in _steps(s, turn))])
        after = now
        bounds.append(now)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple], prefixes: dict[int, tuple[int, str]], ends: tuple) -> tuple[int, int, str, int] | None:
    """Best ``(state, cost, edits, state before)`` that leads through ``turns`` to a state in ``ends``.

    ``prefixes`` gives cost and edits with which each state was reached before.  None if there is no way.
    """
    bounds = _bounds(turns, ends)
    stack = [(cost, edits, 0, state, state) for state, (cost, edits) in prefixes.items()]
    stack.sort(key=lambda p: (p[0] + bounds[0][p[3]], p[1]), reverse=True)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    incumbent = best = None
    while stack:
        cost, edits, i, state, origin = stack.pop()
        if cost + bounds[i][state] > (incumbent[0] if incumbent else 1e18):
            continue
        if (i, state) in reached and reached[i, state] <= (cost, edits):
            continue
        reached[i, state] = cost, edits
        if i == len(turns) and state in ends and (incumbent is None or (cost, edits) < incumbent):
            incumbent, best = (cost, edits), (state, cost, edits, origin)
        steps = _steps(state, turns[i] if i < len(turns) else None)
        steps.sort(key=lambda s: (s[0] + bounds[i + s[2]][s[3]], s[1]), reverse=True)  # the most promising is tried first
        stack += [(cost + more, edits + edit, i + taken, to, origin) for more, edit, taken, to in steps
                  if bounds[i + taken][to] < 1e18]
    return best


class Repair:
    """One conversation, fed in blocks of turns ``(initial, fault, turn, role, text)``."""

    def __init__(self):
        # For each state: cost, edits not yet put out, and the blocks that these belong to.
        self.open: dict[int, tuple[int, str, list]] = {START: (0, "", [])}
        self.state, self.place, self.audit, self.hash = START, 0, [], hashlib.sha256()
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.turns, self.first, self.latest, self.before = 0, None, None, None

    def add(self, turns: list[tuple], last: bool = False) -> Iterator[tuple]:
        """Take the next turns; yields repaired turns ``(place, edit, role, text, fault)`` as they are settled."""
        self._count(turns)
        prefixes = {s: (cost, edits) for s, (cost, edits, _) in self.open.items()}
        found = [cheapest_edits(turns, prefixes, ends) for ends in ([COMPLETE] if last else [(s,) for s in range(4)])]
        found = [f for f in found if f and f[1] <= min(g[1] for g in found if g) + DETOUR]
        now = {}
        for state, cost, edits, origin in found:
            _, before, blocks = self.open[origin]
            now[state] = cost, edits, [*blocks, (turns, edits[len(before):])]
        self.open = now
        while self.open:
            heads = [blocks[0] if blocks else None for _, _, blocks in self.open.values()]
            if heads[0] is None or any(h is not heads[0] for h in heads):
                break
            yield from self._settle(*heads[0])
            size = len(heads[0][1])
            self.open = {s: (cost, edits[size:], blocks[1:]) for s, (cost, edits, blocks) in self.open.items()}

    def _count(self, turns: list[tuple]) -> None:
        for initial, fault, turn, *_ in turns:
            if fault:
                self.counts[fault] += 1
            if self.before is not None and self.before + initial not in LEGAL_PAIRS:
                self.counts["illegal"] += 1
            self.before = initial
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.turns, self.latest = self.turns + 1, turn

    def _settle(self, turns: list[tuple], edits: str) -> Iterator[tuple]:
        rest = iter(turns)
        self.audit.append(edits)
        for edit in edits:
            _, fault, _, role, text = next(rest) if edit != "I" else (None, None, None, None, "")
            if edit in "RI":
                role = WANTED[self.state]
            if edit != "D":
                self.hash.update(("\n" * (self.place > 0) + f"{role}:{text}").encode())
                self.state = LEADS_TO[self.state, role[0]]
                self.place += 1
            yield None if edit == "D" else self.place, edit, role, text, fault

    def summary(self) -> dict:
        """What the repair has found and done, once the last turns are in."""
        (cost, _, _), = self.open.values()
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.turns
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.audit), "sha256": self.hash.hexdigest()}


SUMMARY = ("struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,sha256:string>")


def with_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``(conversation, turn, role, text, fault)`` with the first fault of each turn, or null."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    end = F.rtrim("text", F.lit(WHITE))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    return rows.withColumn("fault", F.when(end == "", BLANK).when(again, DUPLICATE)
                           .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED))


def repaired(turns: DataFrame, conversation: str, turn: str, role: str, text: str, block: int = 512) -> DataFrame:
    """All turns of all conversations after the cheapest repair.

    One row for each turn that stays or is inserted, with its ``place`` from 1 on, and for
    each deleted one, with a null place: ``(<conversation>, place, edit, role, text, fault,
    summary)``.  One more row a conversation, with a null edit, has the ``summary``: missing
    turn numbers (``gaps``), turns by fault, neighbours whose roles do not follow each other
    (``illegal``), the cost, all edits in order (``audit``) and the SHA-256 of the repaired
    ``role:text`` lines.

    Turns are taken by number, those without one first, and by role and text if a number
    repeats.  A null role or text counts as one space.  Among equally cheap repairs the
    one whose edits come first in ASCII order is chosen.
    """
    id_type = turns.schema[conversation].dataType
    arrow_id = to_arrow_type(id_type)
    schema = f"conversation {id_type.simpleString()}, place long, edit string, role string, text string, fault string, summary {SUMMARY}"
    types = [arrow_id, pa.int64(), *[pa.string()] * 4,
             pa.struct([(n, pa.int64()) for n in ("gaps", *FAULTS, "illegal", "cost")] + [("audit", pa.string()), ("sha256", pa.string())])]
    names = ["conversation", "place", "edit", "role", "text", "fault", "summary"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conversation", "turn", "role", "text", "fault")))

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(rows(batches), key=lambda r: r[0]):
            repair, waiting = Repair(), []
            for _, number, role, text, fault in group:
                if len(waiting) == block:
                    yield from ((key, *out, None) for out in repair.add(waiting))
                    waiting = []
                waiting.append((role[:1], fault, number, role, text))
            yield from ((key, *out, None) for out in repair.add(waiting, last=True))
            yield key, None, None, None, None, None, repair.summary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in repairs(batches):
            out.append(row)
            size += len(row[4] or "") + 100
            if size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return (with_faults(turns, conversation, turn, role, text).repartition("conversation")
            .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, schema).withColumnRenamed("conversation", conversation))
