"""Removal of passages that occur earlier."""

import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import repeats


def plain_removal(docs, length):
    """``(id, kept, runs)`` by looking every string up; docs are ``(id, text)`` with ids of their own."""
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), runs))
    return Counter(out)


def found(frame):
    return Counter((r[0], bytes(r["kept"]), len(r["removed"])) for r in frame.collect())


def edited_texts(seed, count=40):
    """Made-up texts that share passages, some with small changes, some periodic."""
    rng = random.Random(seed)
    stock = ["".join(rng.choice("abcde é") for _ in range(rng.randint(20, 200))) for _ in range(8)]
    out = []
    for i in range(count):
        text = "".join(rng.choice(stock) if rng.random() < 0.7 else rng.choice(["ab" * 40, "x" * 90, str(rng.random())])
                       for _ in range(rng.randint(0, 6)))
        if text and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        out.append((i, text))
    return out


@pytest.mark.parametrize("length, crowd, piece", [(4, 4096, 1 << 19), (30, 4096, 1 << 19), (30, 2, 256), (100, 4096, 300)])
def test_equals_plain_removal(spark, monkeypatch, length, crowd, piece):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "PIECE", piece)
    docs = edited_texts(length + crowd)
    frame = spark.createDataFrame(docs, "id long, text string").repartition(5)
    assert found(repeats.without_repeats(frame, "id", "text", length)) == plain_removal(docs, length)


def test_real_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    assert found(repeats.without_repeats(docs.repartition(4), "doc_id", "text")) == plain_removal([tuple(r) for r in docs.collect()], 100)


def test_maximal_repeats_have_all_occurrences():
    texts = [b"xabcabcy", b"zabcabcw", b"abcq"]
    got = {(size, tuple(sorted(s.tolist()))) for size, s in repeats.maximal_repeats(texts, [8, 8, 4], 3)}
    assert got == {(6, (1, 9)), (3, (1, 4, 9, 12, 16))}


def test_fragments_follow_the_content():
    """Strings of one passage are cut alike in different surroundings, but for its edges."""
    passage = np.random.default_rng(1).integers(97, 120, 3000).astype(np.uint8)
    cut = []
    for pad in (0, 777):
        data = np.concatenate([np.random.default_rng(pad).integers(65, 90, pad).astype(np.uint8), passage])
        gram, content, _, size = repeats.fragments(data, np.arange(len(data)) <= len(data) - 100, 100)
        assert size.sum() == len(data) - 99 and size.max() <= 69
        cut.append(set(zip(gram.tolist(), content.tolist())))
    assert len(cut[0] & cut[1]) >= len(cut[0]) - 3


def test_odd_rows(spark, odd_docs, no_docs):
    rows = {(r["doc_id"], r["n_bytes"], len(r["kept"])) for r in repeats.without_repeats(odd_docs, "doc_id", "text").collect()}
    lengths = {len((r["text"] or "").encode()) for r in odd_docs.collect()}
    assert {n for _, n, _ in rows} == lengths
    assert [kept for doc, n, kept in rows if n == 96 and doc in (5, 6)] == [96, 96]  # shorter than a string: nothing goes
    assert max(kept for _, n, kept in rows if n > 100_000) < 200
    assert repeats.without_repeats(odd_docs, "doc_id", "text").count() == odd_docs.count()
    assert repeats.without_repeats(no_docs, "doc_id", "text").count() == 0
