"""Ranked search of items in documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k=10):
    """All scores of all documents, one by one."""
    words = [(i, Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for i, text in docs]
    words = [(i, c) for i, c in words if c]
    n_docs, total = len(words), sum(sum(c.values()) for _, c in words)
    df = Counter(t for _, c in words for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(t.translate(LOWER) for t in TERM.findall(text or ""))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, counts in words:
            m = 10 + 90 * sum(counts.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_equals_all_scores(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_ranking(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows(search.ranked(docs.repartition(5), "doc_id", "text", items, "item_id", "text")) == want


def test_many_blocks_equal_one(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    one, many = (search.ranked(docs, "doc_id", "text", items, "item_id", "text", 3, n) for n in (200_000, 100))
    assert rows(one) == rows(many)


def test_no_accumulators_are_lost(monkeypatch):
    """Random postings in small batches: rankings equal complete sums, ties by id."""
    rng = np.random.default_rng(5)
    for _ in range(30):
        texts = [rng.choice(8, rng.integers(1, 30), p=np.array([40, 20, 14, 10, 8, 5, 2, 1]) / 100).tolist() for _ in range(90)]
        df = np.array([sum(t in x for x in texts) for t in range(8)])
        items = [rng.choice(8, rng.integers(1, 6), replace=False).tolist() for _ in range(6)]
        ranking = search.Ranking(items, df, len(texts), sum(map(len, texts)), 4)
        for low in range(0, 90, 20):
            part = [Counter(x) for x in texts[low:low + 20]]
            ranking.add(list(range(low, low + len(part))), np.array([c.total() for c in part]), np.array([len(c) for c in part]),
                        np.array([t for c in part for t in c]), np.array([n for c in part for n in c.values()]))
        docs = [(i, " ".join(f"t{t}" for t in x)) for i, x in enumerate(texts)]
        want = plain_ranking(docs, [(i, " ".join(f"t{t}" for t in x)) for i, x in enumerate(items)], 4)
        got = Counter((i, r, d, -s) for i, best in enumerate(ranking.best) for r, (s, _, d) in enumerate(best, 1))
        assert got == want


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "One"), (1, "words words"), (None, "again"), (2, None), (3, "?!"), (4, "absent")],
                                  "doc_id long, text string")
    found = search.ranked(odd_docs, "doc_id", "text", items, "doc_id", "text")
    want = plain_ranking(odd_docs.select("doc_id", "text").collect(), [tuple(r) for r in items.collect()])
    assert rows(found) == want and {r["item_id"] for r in found.collect()} == {1, None}
    assert search.ranked(no_docs, "doc_id", "text", items, "doc_id", "text").count() == 0
    assert search.ranked(odd_docs, "doc_id", "text", items.where("false"), "doc_id", "text").count() == 0


@pytest.mark.parametrize("text, want", [(None, []), ("", []), ("A-b_C é.É", ["a", "b", "c", "é", "É"]), ("x y 1", ["x y", "1"])])
def test_terms(text, want):
    assert [t.decode() for t in search.terms(text.encode() if text else None)] == want
