"""Find benchmark items inside long documents by size-partitioned MinHash.

An item is found in a text if the text holds at least a given share of the item's
distinct word shingles.  A short item is only a small part of a long text, so
signatures of whole texts would not be alike.  Items are therefore put into size
classes, and a text is compared in overlapping windows that fit each class.  A
window and an item that share one of many minimum hashes are a candidate pair, and
the exact containment of the item in the whole text decides.

Items with fewer words than a shingle are a single run of words, which is looked up
among all runs of as many words in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import materialize
from strata.llm.text import GramTable, fresh_name

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 13


def words(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words, in order."""
    found = WORD.findall(text.lower()) if text else []
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the runs of ``size`` words, in order; none if there are fewer words."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


class ItemIndex:
    """Minimum hashes of a bounded block of items, by size class."""

    def __init__(self, ids: list, items: list[np.ndarray], sizes: list[int], shingle: int, threshold: float, hashes: int):
        """``items`` are the distinct runs of each item, of as many words as ``sizes`` says."""
        self.ids, self.items, self.shingle, self.threshold = ids, items, shingle, threshold
        self.short: dict[int, dict[int, list[int]]] = {}
        self.factors = np.random.default_rng(11).integers(0, 1 << 31, hashes, np.uint32) * np.uint32(2) + np.uint32(1)
        of_class: dict[int, list[int]] = {}
        for i, (item, size) in enumerate(zip(items, sizes)):
            if size < shingle:
                self.short.setdefault(size, {}).setdefault(int(item[0]), []).append(i)
                continue
            of_class.setdefault(max(3, (len(item) - 1).bit_length()), []).append(i)
        self.classes = []
        for power, members in sorted(of_class.items()):
            least = np.stack([self.permuted(items[i]).min(axis=0) for i in members]).astype(np.uint64)
            values, at = np.unique(least.ravel(), return_inverse=True)
            owners = np.repeat(np.array(members), hashes)
            order = np.argsort(at, kind="stable")
            first = np.searchsorted(at[order], np.arange(len(values) + 1))
            bits = max(16, min(26, int(8 * len(values)).bit_length()))
            maybe = np.zeros(1 << bits, bool)
            maybe[values & np.uint64((1 << bits) - 1)] = True
            self.classes.append((power, maybe, GramTable(values), owners[order], first))

    def permuted(self, hashes: np.ndarray) -> np.ndarray:
        """One row a shingle, one column a permutation of its upper 32 bits."""
        return (hashes >> np.uint64(32)).astype(np.uint32)[:, None] * self.factors

    def candidates(self, text: np.ndarray) -> set[int]:
        """Items that share a minimum hash with some window of the text."""
        out: set[int] = set()
        if not self.classes:
            return out
        reach = 1 << self.classes[-1][0]
        step = max(PIECE, 4 * reach)
        for low in range(0, max(1, len(text) - reach), step):  # pieces overlap by a window's half
            hashed, done = self.permuted(text[low:low + step + reach]), 0
            for power, maybe, table, owners, first in self.classes:
                for _ in range(power - done):
                    if len(hashed) % 2:
                        hashed = np.concatenate([hashed, hashed[-1:]])
                    hashed = np.minimum(hashed[::2], hashed[1::2])
                done = power
                windows = np.minimum(hashed[:-1], hashed[1:]) if len(hashed) > 1 else hashed
                hits = windows[maybe[windows & np.uint32(len(maybe) - 1)]].astype(np.uint64)
                for place in np.unique(table.find(hits)) if len(hits) else ():
                    if place >= 0:
                        out.update(owners[first[place]:first[place + 1]].tolist())
        return out

    def matches(self, hashes: np.ndarray) -> list[tuple]:
        """``(item, containment)`` of each item that a text of these words holds, by exact count."""
        out = [(self.ids[i], 1.0) for size, items in self.short.items() for run in items.keys() & set(runs(hashes, size).tolist())
               for i in items[run]]
        text = runs(hashes, self.shingle)
        found = sorted(self.candidates(text)) if len(text) else []
        if not found:
            return out
        distinct = np.unique(text)
        for i in found:
            item = self.items[i]
            at = np.minimum(np.searchsorted(distinct, item), len(distinct) - 1)
            share = float((distinct[at] == item).mean())
            if share >= self.threshold:
                out.append((self.ids[i], share))
        return out


def item_blocks(items: DataFrame, id_col: str, text_col: str, shingle: int, threshold: float, hashes: int,
                block_shingles: int = 1_000_000) -> Iterator[ItemIndex]:
    """Indexes that together hold every item that has a word, each of about ``block_shingles`` shingles."""
    id_type = items.schema[id_col].dataType.simpleString()

    @F.pandas_udf("size int, shingles array<long>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        found = [words(t) for t in texts]
        sizes = [min(shingle, len(w)) for w in found]
        return pd.DataFrame({"size": sizes, "shingles": [np.unique(runs(w, max(1, n))).view(np.int64) for w, n in zip(found, sizes)]})

    ready = materialize(items.select(F.col(id_col).cast(id_type).alias("item"), hashed(text_col).alias("_h"))
                        .select("item", "_h.*").where("size > 0").distinct())
    total = ready.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // block_shingles)
    for block in range(blocks):
        rows = ready.where(F.pmod(F.xxhash64("item", "shingles"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r["item"] for r in rows],
                        [np.array(r["shingles"], np.int64).view(np.uint64) for r in rows],
                        [r["size"] for r in rows], shingle, threshold, hashes)


def found_items(docs: DataFrame, text_col: str, index: ItemIndex, item_type: str) -> Column:
    """Array of ``(item_id, containment)`` for each whole text; empty for null texts."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(f"array<struct<item_id:{item_type},containment:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"item_id": i, "containment": c}
                                    for i, c in shared.value.matches(words(t))])

    return search(F.col(text_col))


def leaks(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str,
          shingle: int = 5, threshold: float = 0.8, hashes: int = 64) -> DataFrame:
    """One row ``(<id_col>, item_id, containment)`` for each item that a text holds.

    Items without a word are never found.  An item of fewer words than a shingle is
    found where all its words follow each other.
    """
    kind = items.schema[item_id].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
                                                f"item_id {kind}, containment double")
    for index in item_blocks(items, item_id, item_text, shingle, threshold, hashes):
        found = docs.select(F.col(id_col), F.explode(found_items(docs, text_col, index, kind)).alias("_f"))
        out = out.unionByName(found.select(id_col, "_f.item_id", "_f.containment"))
    return out


def without_leaks(docs: DataFrame, text_col: str, items: DataFrame, item_id: str, item_text: str,
                  shingle: int = 5, threshold: float = 0.8, hashes: int = 64) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, with all their columns."""
    kind = items.schema[item_id].dataType.simpleString()
    mark = fresh_name("_found", docs.columns)
    for number, index in enumerate(item_blocks(items, item_id, item_text, shingle, threshold, hashes)):
        if number:  # one index at a time in the workers' memory
            docs = materialize(docs)
        docs = docs.withColumn(mark, found_items(docs, text_col, index, kind)).where(F.size(mark) == 0).drop(mark)
    return docs
