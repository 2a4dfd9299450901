"""The operators applied to the tables of a data folder, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, imatch, language, mixing, repeats, search, simhash, suffix_tree, toxicity, wrappers
from strata.llm.text import fold_of
from strata.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(fold_of("doc_id") != 0), "doc_id", "text", "lang")
    return (docs.withColumn("found", language.predicted(docs, "text", model))
            .select("doc_id", (fold_of("doc_id") == 0).alias("held_out"),
                    F.col("found.language").alias("lang_pred"), F.col("found.probability").alias("score")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold_of("doc_id") != 0)
    machine = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    return (docs.withColumn("score", toxicity.scored(docs, "text", machine))
            .select("doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near copies that it belongs to."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, "doc_id", "text", shingle=3, distance=2)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of it that is there."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), "doc_id", "text",
                                 read_table(spark, data_dir, "benchmark"), "item_id", "text")


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that holds each source to the square root of its size."""
    return mixing.mixed(read_table(spark, data_dir, "documents"), "source", "doc_id", F.length("text"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a suffix tree learnt from those outside fold 1."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", fold_of("doc_id") == 1))
    return suffix_tree.scored(docs, docs.where(~F.col("held_out")), "text", ["doc_id", "held_out"])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprint of every document and of its edited text."""
    return imatch.fingerprints_with_edits(read_table(spark, data_dir, "documents"), "doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extracted(read_table(spark, data_dir, "pages"), "page_id", "url", "html")


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked(read_table(spark, data_dir, "documents"), "doc_id", "text",
                         read_table(spark, data_dir, "benchmark"), "item_id", "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return (repeats.without_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
