"""Document fingerprints by I-Match over several random subsets of a lexicon.

Very frequent terms say little about a document and very rare ones change with
every edit, so the lexicon keeps the terms of a band of inverse document frequency.
The document's terms in each random subset of the lexicon are sorted and hashed.
An edit changes only the subsets that it touches, so alike documents still share
most hashes.  Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (one in so many terms, how many such subsets): dense ones serve short documents, sparse ones long documents
SUBSETS = ((48, 48), (384, 12))


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case words; none for null."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(found: DataFrame, terms_col: str, low: float = 0.01, high: float = 0.05) -> Column:
    """A constant array of the terms that occur in a share ``low`` to ``high`` of all rows.

    With ``d`` terms a row on average, at most ``d / low`` terms qualify, however
    many rows there are.
    """
    total = found.count()
    counted = found.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    chosen = counted.where(F.col("n").between(low * total, high * total)).select("term").toArrow()["term"]
    return F.lit(np.sort(chosen.to_numpy())).cast("array<long>")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(found: Column, known: Column) -> Column:
    """Array with a hash for each subset; null where the document has no term of the subset.

    A document without any term of the lexicon is taken by all its terms.
    """
    subsets = [F.struct(F.lit(one_in).alias("one_in"), F.lit(i).alias("i")) for one_in, n in SUBSETS for i in range(n)]

    def hashed(kept: Column) -> Column:
        mine = lambda s: F.filter(kept, lambda t: F.pmod(F.shiftrightunsigned(t, 7), s["one_in"]) == s["i"])
        return F.transform(F.array(*subsets), lambda s: bound(mine(s), lambda m: F.when(F.size(m) > 0, F.hash(m))))

    return bound(found, lambda every: bound(
        F.array_intersect(every, known), lambda inside: bound(
            F.sort_array(F.when(F.size(inside) > 0, inside).otherwise(every)), hashed)))


def as_text(prints: Column) -> Column:
    """Fingerprint as text: eight hex digits for each subset, dots for one without terms."""
    return F.array_join(F.transform(prints, lambda h: F.when(h.isNull(), "........").otherwise(
        F.lower(F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets with terms in either document whose hashes agree; 1 if neither has any."""
    def share(pairs: Column) -> Column:
        used = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
        return F.when(used == 0, 1.0).otherwise(F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / used)

    return bound(F.arrays_zip(a.alias("a"), b.alias("b")), share)


def with_next(rows: DataFrame, id_col: str, carried: list[str], name: str, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add a struct column ``name``: the ``carried`` columns of the row with the next smaller integer id.

    The row with the smallest id gets those of the one with the largest.  Null ids
    come last.  Rows are dealt into buckets by quantiles of the id and even steps
    between them, and each bucket also gets the first row of the next one, so no
    task sorts all rows.  The list of these first rows is small enough to be sent
    to every task: one in about ``rows_per_bucket``.
    """
    total, low, cuts = rows.agg(F.count("*"), F.min(id_col),
                                F.percentile_approx(id_col, [i / 64 for i in range(65)])).first()
    cuts = sorted({*(cuts or [0])})
    low = min(cuts[0], low if low is not None else 0)
    steps = max(1, math.ceil(total / rows_per_bucket / max(1, len(cuts) - 1)))
    order = F.coalesce(F.col(id_col), F.lit(low - 1))
    edges = F.array(*map(F.lit, [*cuts, cuts[-1] + 1]))
    cell = F.greatest(F.size(F.filter(edges, lambda e: e <= order)), F.lit(1))
    start, end = F.element_at(edges, cell), F.element_at(edges, F.least(cell + 1, F.lit(len(cuts) + 1)))
    step = F.least(F.greatest(F.floor((order - start) / F.greatest(end - start, F.lit(1)) * steps), F.lit(0)),
                   F.lit(steps - 1))
    dealt = rows.withColumns({"_order": order, "_bucket": (cell * steps + step).cast("long")})
    heads = dealt.groupBy("_bucket").agg(F.max("_order").alias("_head"))
    down = Window.orderBy(F.desc("_bucket"))
    heads = heads.select("_head", F.coalesce(F.lag("_bucket").over(down), F.min("_bucket").over(
        Window.partitionBy())).alias("_to"))
    inside = Window.partitionBy("_bucket").orderBy("_extra", F.desc("_order"), F.xxhash64(*carried))
    return (dealt.join(F.broadcast(heads), F.col("_order") == F.col("_head"), "left")
            .withColumn("_place", F.explode(F.array_compact(F.array(
                F.struct(F.col("_bucket").alias("b"), F.lit(False).alias("extra")),
                F.when(F.col("_to").isNotNull(), F.struct(F.col("_to").alias("b"), F.lit(True).alias("extra")))))))
            .withColumns({"_bucket": F.col("_place.b"), "_extra": F.col("_place.extra")})
            .withColumn(name, F.lead(F.struct(*carried)).over(inside)).where(~F.col("_extra"))
            .select(*rows.columns, name))


def fingerprints_with_edits(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprint of every whole text, and how it stands up to an edit.

    In the edited text the last third is replaced by as much of the beginning of the
    next document, by descending id.  ``near_edited`` and ``near_next`` compare the
    document's fingerprint with those of its edited text and of the next document.
    Null texts are empty ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    known = lexicon(rows.select(terms(F.col("text")).alias("terms")), "terms")
    rows = rows.withColumn("prints", fingerprint(terms(F.col("text")), known))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.col("next.text"), F.lit(1), third))
    out = (with_next(rows, "id", ["text", "prints"], "next")
           .select("id", n.cast("long").alias("n_chars"), "prints", edited.alias("edited"),
                   F.col("next.prints").alias("next_prints"))
           .withColumn("edited_prints", fingerprint(terms(F.col("edited")), known)))
    return out.select(F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                      as_text(F.col("prints")).alias("fingerprint"),
                      as_text(F.col("edited_prints")).alias("edited_fingerprint"),
                      likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
                      likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))
