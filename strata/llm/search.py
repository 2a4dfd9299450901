"""Ranked lexical search of a set of items in all documents, term at a time.

Texts are read once into a forward index that holds, of each document, only the terms
that some item asks for.  Each task then ranks its own documents, item by item: it takes
the item's terms from the rarest on and adds their parts to one accumulator a document.
Once all terms still to come could not lift a new document to the k-th best score so far,
no accumulator is created any more, and those that exist are completed exactly.  The best
documents of all tasks are ranked at the end.

Items are dealt into blocks of bounded size, one search each, so any number may be asked.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case.
With N documents that hold a term, L terms in them all, and n terms in the document, a
term that occurs tf times there and is in df documents adds
``w * ((10^9 * tf) div (1000 * tf + 8 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
and ``m = 10 + (90 * n * N) div L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.components import materialize

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for null."""
    return text.translate(LETTERS).split() if text else []


class ItemBlock:
    """Items by their distinct terms, which are numbered from 0."""

    def __init__(self, rows: list):
        self.number: dict[bytes, int] = {}
        by_item: dict = {}
        for row in rows:
            by_item.setdefault(row["item"], set()).add(self.number.setdefault(bytes(row["term"]), len(self.number)))
        self.ids, self.terms = list(by_item), [sorted(t) for t in by_item.values()]


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[ItemBlock]:
    """Blocks that together hold every item with a term, each of about ``block_terms`` item terms."""
    split = F.udf(lambda text: list(set(terms(text))), "array<binary>")
    pairs = materialize(items.select(F.col(id_col).alias("item"), F.explode(split(F.col(text_col).cast("binary"))).alias("term"))
                        .distinct())
    blocks = -(-pairs.count() // block_terms)
    for block in range(blocks):
        yield ItemBlock(pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect())


def forward_index(docs: DataFrame, id_col: str, text_col: str, number: dict[bytes, int]) -> DataFrame:
    """``(doc, n, terms, counts)`` of each document with a term; ``terms`` names only those in ``number``."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, sizes, found, counts = [], [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                seen = Counter(words)
                shared_terms = seen.keys() & known.keys()
                lengths.append(len(words))
                sizes.append(len(shared_terms))
                found += [known[t] for t in shared_terms]
                counts += [seen[t] for t in shared_terms]
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc", "n", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(index, f"doc {kind}, n long, terms array<int>, counts array<long>").where("n > 0"))


class Ranking:
    """The best documents of each item among those of one task."""

    def __init__(self, items: list[list[int]], df: np.ndarray, documents: int, total: int, k: int):
        self.documents, self.total, self.k = documents, total, k
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        self.items = [sorted((t for t in item if df[t]), key=lambda t: (df[t], t)) for item in items]
        self.best: list[list[tuple]] = [[] for _ in items]

    def add(self, ids: list, lengths: np.ndarray, sizes: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
        """Rank one batch of documents; ``found`` and ``counts`` list their terms one document after the other."""
        norm = np.array([10 + 90 * n * self.documents // self.total for n in lengths.tolist()], np.int64)
        rows = np.repeat(np.arange(len(ids)), sizes)
        part = 1_000_000_000 * counts // (1000 * counts + 8 * norm[rows])
        order = np.argsort(found, kind="stable")
        rows, part = rows[order], part[order] * self.weight[found[order]]
        ends = np.searchsorted(found[order], np.arange(len(self.weight) + 1))
        score = np.zeros(len(ids), np.int64)
        for item, asked in enumerate(self.items):
            postings = [(rows[ends[t]:ends[t + 1]], part[ends[t]:ends[t + 1]]) for t in asked if ends[t] < ends[t + 1]]
            if postings:
                members = self.accumulate(score, postings, self.least(item))
                self.keep(item, members, score, ids)
                score[members] = 0

    def least(self, item: int) -> int:
        """The score that a document must reach to be among the best so far."""
        return -self.best[item][-1][0] if len(self.best[item]) == self.k else 0

    def accumulate(self, score: np.ndarray, postings: list[tuple], least: int) -> np.ndarray:
        """Add the parts of all terms, rarest first; returns the documents with an accumulator."""
        rest = sum(int(part.max()) for _, part in postings)
        members, creating = np.zeros(0, np.int64), True
        for at, part in postings:
            if creating and rest < least:  # what is left cannot lift a new document among the best
                creating = False
            old = score[at] > 0
            if creating:
                members = np.concatenate([members, at[~old & (part > 0)]])
                score[at] += part
                if len(members) >= self.k:
                    partial = score[members]
                    least = max(least, int(np.partition(partial, len(partial) - self.k)[len(partial) - self.k]))
            else:
                score[at[old]] += part[old]
            rest -= int(part.max())
        return members

    def keep(self, item: int, members: np.ndarray, score: np.ndarray, ids: list) -> None:
        reached = score[members]
        least = self.least(item)
        if len(members) > self.k:
            least = max(least, int(np.partition(reached, len(reached) - self.k)[len(reached) - self.k]))
        new = [(-int(score[m]), ids[m] is None, ids[m]) for m in members[reached >= least]]
        self.best[item] = sorted(self.best[item] + new)[:self.k]


def ranked(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str,
           k: int = 10, block_terms: int = 200_000) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``(item_id, rank, doc_id, score)``.

    Only scores above 0 count; equal scores go by ascending document id, null last.  An
    item in several rows asks for the terms of all of them, once each, and a null id is
    an item like others.  Null and empty texts have no terms.  Each row of ``docs`` is a
    document of its own, so a repeated one may be ranked twice.
    """
    doc_type, item_type = docs.schema[id_col].dataType, items.schema[item_id].dataType
    schema = f"item_id {item_type.simpleString()}, doc_id {doc_type.simpleString()}, score long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_id, item_text, block_terms):
        index = materialize(forward_index(docs, id_col, text_col, block.number))
        documents, total = index.agg(F.count("*"), F.sum("n")).first()
        df = np.zeros(len(block.number), np.int64)
        for term, n in index.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row a term of the block
            df[term] = n
        out = out.unionByName(_best_of_tasks(index, block, df, documents, total or 1, k, schema, item_type, doc_type))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _best_of_tasks(index: DataFrame, block: ItemBlock, df: np.ndarray, documents: int, total: int, k: int,
                   schema: str, item_type, doc_type) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((block.ids, block.terms, df))
    kinds = [to_arrow_type(item_type), to_arrow_type(doc_type), pa.int64()]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, frequency = shared.value
        ranking = Ranking(items, frequency, documents, total, k)
        for batch in batches:
            found, counts = batch["terms"], batch["counts"]
            ranking.add(batch["doc"].to_pylist(), batch["n"].to_numpy(), np.diff(found.offsets.to_numpy()),
                        found.flatten().to_numpy(), counts.flatten().to_numpy())
        rows = [(ids[i], doc, -score) for i, best in enumerate(ranking.best) for score, _, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds[c]) for c in range(3)],
                                         ["item_id", "doc_id", "score"])

    return index.mapInArrow(rank, schema)
