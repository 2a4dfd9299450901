"""Stages of the corpus pipeline, and benchmark items of any length; the texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import decontamination, mixing


@pytest.fixture(scope="module")
def docs(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/documents.parquet").cache()


def added(docs, texts):
    """``docs`` with these texts under ids from a million on."""
    rows = [(1_000_000 + i, t, None, "web", len(t or "")) for i, t in enumerate(texts)]
    return docs.unionByName(docs.sparkSession.createDataFrame(rows, docs.schema))


def new_ids(kept):
    return {r["doc_id"] - 1_000_000 for r in kept.where("doc_id >= 1000000").collect()}


def test_unknown_languages_go_and_known_ones_stay(spark, docs, sf_mid):
    rng = random.Random(2)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(60))
    russian = "Вчера вечером мы долго гуляли по старому городу и говорили о книгах. " * 4
    known = docs.where("lang is not null and length(text) > 200").first()["text"]
    kept = corpus_pipeline.keep_known_languages(spark, added(docs, [noise, russian, known, None, "", "12 34"]), sf_mid)
    assert new_ids(kept) == {2} and kept.columns == docs.columns
    before = docs.where("lang is not null and text rlike '[a-z]'").count()
    assert kept.where("doc_id < 1000000 and lang is not null").count() >= 0.995 * before


def test_leaks_and_copies_go(spark, docs, sf_mid):
    item = spark.read.parquet(f"{sf_mid}/benchmark.parquet").first()["text"]
    fresh = " ".join(f"word{i}" for i in range(200))
    more = added(docs.limit(50), [f"{fresh} {item} {fresh}", fresh, fresh, None])
    assert new_ids(corpus_pipeline.drop_benchmark_leaks(spark, more, sf_mid)) == {1, 2, 3}
    assert len(new_ids(corpus_pipeline.drop_near_copies(spark, more, sf_mid)) & {1, 2}) == 1


def test_every_stage_takes_an_empty_table(spark, docs, sf_mid):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), sf_mid).count() == 0


def test_items_of_any_length_are_found(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randint(0, 60)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 9)))) for i in range(60)] + [(60, "?"), (61, None)]
    texts = [(i, " ".join(word() if rng.random() < 0.9 else rng.choice(items[:60])[1] for _ in range(rng.choice([2, 30, 3000]))))
             for i in range(40)]
    want = Counter()
    for doc, text in texts:
        have = text.split()
        for item, asked in items:
            size = min(5, len((asked or "").replace("?", "").split()))
            grams = lambda ws: {tuple(ws[i:i + size]) for i in range(len(ws) - size + 1)}
            if size and len(grams(asked.split()) & grams(have)) >= 0.8 * len(grams(asked.split())):
                want[doc, item] += 1
    found = decontamination.leaks(spark.createDataFrame(texts, "id long, t string"), "id", "t",
                                  spark.createDataFrame(items, "item long, t string"), "item", "t")
    assert Counter((r["id"], r["item_id"]) for r in found.collect()) == want


def test_more_sources_than_slots(spark):
    many = spark.range(300).select("id", F.concat(F.lit("s"), F.col("id") % 150).alias("source"), F.lit("text").alias("t"))
    out = mixing.mixed(many, "source", "id", F.length("t"), period=100)
    assert out.select("id").distinct().count() == out.count() == 300
