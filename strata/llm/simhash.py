"""Near duplicates by SimHash, with candidates pruned by the pigeonring principle.

Two fingerprints that differ in at most ``distance`` bits are linked.  Cut both
into equal segments and lay these in a ring: then some chain of neighbouring
segments keeps to its proportional share of the allowed difference at every
length.  Short chains may not differ at all, so they serve as join keys; longer
ones prune the candidates before all 64 bits are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import components, materialize
from strata.llm.text import fresh_name, words

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    A bit is 1 if it is set in over half the shingle hashes, repeats included.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    size = min(shingle, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = (ends - np.diff(ends, prepend=0)).tolist()
    ends = (ends - 1).tolist()[size - 1:]
    ones, block = np.zeros(64, np.int64), 1 << 14
    for at in range(0, len(ends), block):
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in
                           zip(starts[at:at + block], ends[at:at + block])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of each whole text in a string column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return simhash(text)


def rotated(value: Column, bits: int) -> Column:
    """A 64-bit value rotated left."""
    return value if bits == 0 else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def linked(prints: DataFrame, distance: int, segments: int = 8, crowded: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``f`` at most ``distance`` bits apart.

    ``segments`` divides 64.  A join key that more than ``crowded`` fingerprints
    share is not expanded into pairs.  There, for ``distance`` 2, each
    fingerprint is tied to the smallest one that shares a neighbour at one bit
    with it: two fingerprints have a common neighbour, or are neighbours, exactly if they
    differ in at most 2 bits.  So the links connect the same fingerprints, and
    every link is a true one.
    """
    if 64 % segments or distance not in (0, 1, 2):
        raise ValueError("segments must divide 64 and distance be 0, 1 or 2")
    width = 64 // segments
    budget = [distance * length // segments for length in range(1, segments + 1)]
    exact = budget.count(0)
    key_bits = min(width * exact, 63)
    turned = prints.select("f", F.explode(F.array(*(
        F.struct(F.lit(s).alias("start"), rotated(F.col("f"), s * width).alias("ring"))
        for s in range(segments)))).alias("x")).select("f", "x.*")
    turned = turned.withColumn("key", F.shiftrightunsigned("ring", 64 - key_bits))
    sizes = turned.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    grouped = materialize(turned.join(sizes, ["start", "key"]))

    few = grouped.where(F.col("n") <= crowded).select("start", "key", "f", "ring")
    other = few.select("start", "key", F.col("f").alias("g"), F.col("ring").alias("ring_g"))
    differ = F.col("ring").bitwiseXOR(F.col("ring_g"))
    chain = [F.bit_count(F.shiftrightunsigned(differ, 64 - width * length)) <= budget[length - 1]
             for length in range(exact + 1, segments)]
    pairs = (few.join(other, ["start", "key"]).where(F.col("f") < F.col("g"))
             .where(reduce(Column.__and__, [*chain, F.bit_count(differ) <= distance]))
             .select(F.col("f").alias("a"), F.col("g").alias("b")))

    flips = [0] + [1 << b for b in range(63)] + [-(1 << 63)]
    near = (grouped.where(F.col("n") > crowded).select("f").distinct()
            .select("f", F.explode(F.array(*(F.col("f").bitwiseXOR(F.lit(x)) for x in flips[:1 if distance == 0 else 65])))
                    .alias("neighbour")))
    if distance == 1:  # only a fingerprint itself and its neighbours
        near = near.join(near.where("f = neighbour").select("neighbour"), "neighbour", "left_semi")
        stars = near.where("f <> neighbour").select(F.col("f").alias("a"), F.col("neighbour").alias("b"))
    else:
        hubs = near.groupBy("neighbour").agg(F.min("f").alias("b"), F.max("f").alias("top")).where("b < top")
        stars = near.join(hubs, "neighbour").where("f <> b").select(F.col("f").alias("a"), "b")
    return pairs.unionByName(stars)


def roots(groups: DataFrame, distance: int) -> DataFrame:
    """``groups`` of distinct fingerprints ``f`` with the smallest fingerprint ``root`` that each reaches."""
    reached = components(linked(groups.select("f"), distance))
    return materialize(groups.join(reached.withColumnRenamed("member", "f"), "f", "left")
                       .withColumn("root", F.coalesce("root", "f")))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """Each row's fingerprint and the smallest id among all that its links reach.

    Returns ``(<id_col>, fingerprint, component_id)``, one row per input row;
    fingerprints are 16 hex digits.  Null and empty texts have fingerprint zero
    and link like any other.  ``component_id`` is null only if all ids in the
    group are.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("f")))
    placed = roots(prints.groupBy("f").agg(F.min("id").alias("first")), distance)
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "root").select("f", "component_id")
    return prints.join(named, "f").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """One row of each group of near duplicates, with all columns: the one with the smallest id.

    Of rows with the same smallest id, or of rows without an id, one stays.
    """
    f, row = fresh_name("_print", docs.columns), fresh_name("_row", docs.columns)
    rows = materialize(docs.withColumn(f, fingerprints(F.col(text_col), shingle))
                       .withColumn(row, F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(row).alias("row")))
    placed = roots(rows.groupBy(F.col(f).alias("f")).agg(first.alias("first")), distance)
    kept = placed.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
