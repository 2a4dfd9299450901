"""Mix text sources to target weights in a fair, repeating order of blocks.

Each source is cut into blocks of equal text length.  Block ``j`` of a source
with weight ``w`` may not be placed before slot ``j / w`` and must be placed by
slot ``(j + 1) / w``.  Always placing the released block with the earliest
deadline meets all of them, so that in any prefix each source is less than one
block away from its weight.  Weights are fractions of a fixed period, which makes
the order repeat: one period is planned, and every block finds its slot from it.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import fresh_name


def shares(weights: dict[str | None, float], period: int) -> dict[str | None, int]:
    """Slots of each source in a period, at least one each: the largest remainders round up."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources need a period of at least as many slots")
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    spare, total = period - len(weights), sum(map(Fraction, weights.values()))
    exact = {s: max(Fraction(0), Fraction(w) * period / total - 1) for s, w in weights.items()}
    exact = {s: x * spare / (sum(exact.values()) or 1) for s, x in exact.items()}
    slots = {s: 1 + int(x) for s, x in exact.items()}
    order = sorted(weights, key=lambda s: (int(exact[s]) - exact[s], s is None, s or ""))
    for i in range(period - sum(slots.values())):
        slots[order[i % len(order)]] += 1
    return slots


def schedule(slots: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """One period as ``(source, block, slot)``, by earliest deadline among the released blocks."""
    period, names = sum(slots.values()), list(slots)
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    out = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // slots[names[i]]), i, block))
        _, i, block = heapq.heappop(ready)
        out.append((names[i], block, now))
        if block + 1 < slots[names[i]]:
            heapq.heappush(waiting, ((block + 1) * period // slots[names[i]], i, block + 1))
    return out


def mixed(docs: DataFrame, source_col: str, id_col: str, size: Column,
          weights: dict[str | None, float] | None = None, flatten: float = 0.5,
          block_size: int = 100_000, period: int = 10_000, rows_per_bucket: int = 2_000) -> DataFrame:
    """Every row of ``docs``, ordered so that sources appear by their target weights.

    ``size`` is a row's length (null and zero count as 1).  Without ``weights``
    each source weighs its total size to the power ``flatten``.  The period grows
    with the number of sources, so that each has a slot.  Rows of a source
    come in a random but repeatable order.  A row belongs to the block in which it
    begins, so a row longer than a block leaves the next slots to it.  Null is a
    source of its own.  Sources without a weight raise an error.

    Added columns: ``mix_slot`` orders the blocks, ``mix_place`` the rows in a
    block.  ``on_target`` is true before the first source runs out; later rows
    keep the same order without it, so no row is lost or repeated.
    """
    spark = docs.sparkSession
    name = lambda wanted: fresh_name(wanted, docs.columns)
    src, length, key, bucket = name("_source"), name("_length"), name("_key"), name("_bucket")
    rows = docs.withColumns({
        src: F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        length: F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long"),
        key: F.xxhash64(F.col(id_col), F.col(source_col), size)})
    totals = {r[src]: (r["n"], r["total"]) for r in
              rows.groupBy(src).agg(F.count("*").alias("n"), F.sum(length).alias("total")).collect()}
    added = [name("mix_slot"), name("mix_place"), name("on_target")]
    if not totals:
        return docs.withColumns(dict(zip(added, (F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(True)))))
    named = {s: (s[1:] if s else None) for s in totals}
    if weights is not None and (missing := [n for n in named.values() if n not in weights]):
        raise ValueError(f"no weight for {missing[:5]}")
    period = max(period, 2 * len(totals))
    target = {s: weights[n] if weights is not None else float(totals[s][1]) ** flatten for s, n in sorted(named.items())}
    per_period = shares(target, period)
    plan = schedule(per_period)
    slot_of = {(s, block): slot for s, block, slot in plan}
    blocks = {s: -(-total // block_size) for s, (_, total) in totals.items()}
    dry = min(blocks[s] // n * period + slot_of[s, blocks[s] % n] for s, n in per_period.items())

    small = F.broadcast if period <= 100_000 else lambda frame: frame
    facts = [(s, n, -(-totals[s][0] // rows_per_bucket)) for s, n in per_period.items()]
    share = small(spark.createDataFrame(facts, f"`{src}` string, `{name('_n')}` long, `{name('_buckets')}` long"))
    rows = rows.join(share, src).withColumn(bucket, F.pmod(F.col(key), F.col(name("_buckets"))))
    offsets = (rows.groupBy(src, bucket).agg(F.sum(length).alias("_sum"))
               .withColumn("_before", F.sum("_sum").over(Window.partitionBy(src).orderBy(bucket)) - F.col("_sum"))
               .select(src, bucket, F.col("_before").alias(name("_before"))))
    inside = Window.partitionBy(src, bucket).orderBy(key, F.col(id_col))
    start = F.col(name("_before")) + F.col(name("_inside"))
    slots = small(spark.createDataFrame(plan, f"`{src}` string, _turn long, _slot long")
                        .select(F.col(src).alias(name("_from")), F.struct("_turn", "_slot").alias(name("_plan"))))
    placed = (rows.withColumn(name("_inside"), F.sum(length).over(inside.rowsBetween(Window.unboundedPreceding, 0))
                              - F.col(length))
              .join(offsets, [src, bucket])
              .withColumns({name("_block"): F.floor(start / block_size), added[1]: F.pmod(start, F.lit(block_size))}))
    turn = F.pmod(F.col(name("_block")), F.col(name("_n")))
    placed = placed.join(slots, (F.col(src) == F.col(name("_from"))) & (turn == F.col(name("_plan"))["_turn"]))
    slot = F.floor(F.col(name("_block")) / F.col(name("_n"))) * period + F.col(name("_plan"))["_slot"]
    return (placed.withColumn(added[0], slot).withColumn(added[2], F.col(added[0]) < dry)
            .select(*docs.columns, *added).orderBy(added[0], added[1]))
