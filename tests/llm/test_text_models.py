"""Operators that learn from texts: language, toxicity, likelihood."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, language, suffix_tree, toxicity
from strata.llm.text import GramTable, gram_windows


@pytest.mark.parametrize("size", [7, 64, 1 << 19])
def test_gram_windows_equal_plain_slices(size):
    texts = [b"", b"a", b"abcabcabc" * 9, b"", b"xyz"]
    got = {i: [] for i in range(len(texts))}
    for grams, rows, starts in gram_windows(texts, 3, size):
        for row, part in zip(rows, np.split(grams, starts[1:])):
            got[row] += part.tolist()
    for i, text in enumerate(texts):
        padded = bytes(3) + text
        assert got[i] == [int.from_bytes(padded[j:j + 4], "big") for j in range(len(text))]


def test_gram_table_finds_all_keys_and_no_others():
    keys = np.arange(1, 40_000, 2, dtype=np.uint64)
    table = GramTable(keys)
    assert (keys[table.find(keys)] == keys).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_language_code_lengths_are_a_distribution():
    grams = np.array([0x0061, 0x6162, 0x6261], np.uint64)
    model = language.LanguageModel(["x"], 1, grams, np.array([[2.0], [3.0], [1.0]]))
    after_a = sum(2 ** -(model.bits([b"a" + bytes([b])]) - model.bits([b"a"]))[0, 0] for b in range(256))
    assert 0.5 < after_a <= 1 + 1e-6


def test_held_out_languages(spark, sf_mid):
    rows = jobs.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    right, n = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts_have_a_language(odd_docs, no_docs):
    model = language.train(odd_docs, "doc_id", "text", "lang")
    found = [r[0] for r in odd_docs.select(language.predicted(odd_docs, "text", model)).collect()]
    assert [f["language"] for f in found[:5]] == ["und"] * 4 + ["en"] and len(found) == odd_docs.count()
    assert no_docs.select(language.predicted(no_docs, "text", model)).count() == 0
    nothing = language.train(no_docs, "doc_id", "text", "lang")
    assert {r[0]["language"] for r in odd_docs.select(language.predicted(odd_docs, "text", nothing)).collect()} == {"und"}


def test_every_labelled_text_teaches_its_language(spark):
    """Made-up texts: each letter pair from another alphabet is in a single one of 4000 texts of a language."""
    pairs = [chr(0x3b1 + i) * 2 for i in range(16)]
    rows = [(i, pairs[i // 200] if i % 200 == 0 and i < 3200 else "lorem ipsum", "aa") for i in range(4000)]
    rows += [(i, "dolor sit amet", "bb") for i in range(4000, 8000)]
    model = language.train(spark.createDataFrame(rows, "id long, text string, lang string"), "id", "text", "lang")
    runs = np.array([int.from_bytes(p.encode(), "big") for p in pairs], np.uint64)
    assert (model.levels[3][0].find(runs) >= 0).all()


def test_factorization_machine_learns_a_pair():
    """Neither term alone is toxic, both together are."""
    present = np.array([[0, 0], [1, 0], [0, 1], [1, 1]] * 50, np.float32)
    machine = toxicity.FactorizationMachine(8, np.array([1, 2]))
    machine.fit(present, present.all(axis=1).astype(float), steps=800)
    assert ((machine.logits(present) > 0) == present.all(axis=1)).all()


@pytest.mark.parametrize("toxic_if", [lambda a, b: a != b, lambda a, b: a == b])
def test_words_that_matter_only_in_a_pair(spark, toxic_if):
    """Made-up texts of two telling words and many others; neither of the two says anything alone."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(4000):
        a, b = rng.integers(0, 2, 2).tolist()
        words = [f"w{n}" for n in rng.integers(0, 300, 12)] + ["kappa"] * a + ["sigma"] * b
        rows.append((i, " ".join(rng.permutation(words).tolist()), int(toxic_if(a, b))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs, docs.where("doc_id < 3000").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    held_out = docs.where("doc_id >= 3000").withColumn("score", toxicity.scored(docs, "text", machine))
    assert held_out.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 980


def test_held_out_toxicity(spark, sf_mid):
    rows = (jobs.document_toxicity(spark, sf_mid).where("held_out")
            .join(spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic").dropna(), "doc_id").toPandas())
    toxic = rows.toxic.astype(int) == 1
    assert len(rows) > 50 and ((rows.predicted == 1) == toxic).mean() > 0.95
    assert rows.score[toxic].mean() > 0.5 and rows.score[~toxic].mean() < 0.1


def test_toxicity_of_odd_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (4, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    for docs, known in ((odd_docs, labels), (odd_docs, labels.where("false")), (no_docs, labels)):
        machine = toxicity.train(docs, known, "doc_id", "text", "toxic")
        scores = [r[0] for r in docs.select(toxicity.scored(docs, "text", machine)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_likelihoods_equal_plain_counts_and_beat_them(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    training = docs.where("doc_id % 5 <> 1")
    out = suffix_tree.scored(docs, training, "text", ["doc_id"]).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    floor = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, text in texts.items():
        assert out.n_tokens[i] == len(text) and out.n_known[i] == sum(w in counts for w in text)
        assert out.base_score[i] == pytest.approx(sum(math.log10((counts[w] + 0.5) / floor) for w in text))
    assert out.score.sum() > out.base_score.sum()


def test_likelihoods_of_odd_texts(odd_docs, no_docs):
    out = suffix_tree.scored(odd_docs, odd_docs, "text", ["doc_id"]).collect()
    assert len(out) == odd_docs.count() and min(r["n_tokens"] for r in out) == 1
    assert all(r["score"] <= 0 for r in suffix_tree.scored(odd_docs, no_docs, "text", ["doc_id"]).collect())
