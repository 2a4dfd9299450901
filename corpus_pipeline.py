"""Build a training corpus from raw documents in five stages.

Every stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and returns a DataFrame.  ``run`` writes each result as Parquet in the
folder that the cluster shares and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, mixing, simhash, toxicity
from strata.llm.components import materialize
from strata.llm.text import fresh_name, fold_of
from strata.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in.

    Those are documents without a letter, null and empty texts among them, those that two
    languages fit alike, and those that cost far more under the best language than texts of
    that length usually do.
    """
    held_out = fold_of("doc_id") == 0
    model = language.train(docs.where(~held_out), "doc_id", "text", "lang")
    most = language.usual_cost(docs.where(held_out), "doc_id", "text", "lang", model)
    found = fresh_name("_language", docs.columns)
    return (docs.withColumn(found, language.predicted(docs, "text", model))
            .where((F.col(found)["language"] != language.UNDETERMINED) & (F.col(found)["probability"] > 0.4)
                   & (F.col(found)["cost"] <= most))
            .drop(found))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as the labelled ones teach.

    Null and empty texts are scored like others; equal texts stay or go together.
    """
    machine = toxicity.train(docs, read_table(spark, data_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity.scored(docs, "text", machine) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null and empty texts are copies of each other.  Of rows that share an id, one stays.
    """
    return simhash.one_of_each(docs, "doc_id", "text", shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Null and empty texts hold none, and items without a word are in none."""
    return decontamination.without_leaks(docs, "text", read_table(spark, data_dir, "benchmark"), "item_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that each source appears by the square root of its size.

    All rows stay, equal ones included.  Null is a source of its own, and null and empty texts count as one character.
    """
    return mixing.mixed(docs, "source", "doc_id", F.length("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages, in training order."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
