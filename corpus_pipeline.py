"""Prepare a training corpus: five stages, each working on what the one before it kept.

``STAGES`` lists them in order as (name, function).  A function takes the
session, the documents and the folder of the other tables, and returns
documents; the last returns the mix.  ``run`` applies them all to the table
``documents``, storing the result of each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import decontamination, language, mixture, near_duplicates, repeats
from tradelake.session import stage
from tradelake.sources.tables import read_table

# 51 words in a row take 240 bytes or more in 99 of 100 places of English prose, and mostly more in other languages.
PASSAGE_BYTES = 240


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letter, or no language likelier than all others together."""
    model = language.train(docs)
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).where("score >= 0.5").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every class of near duplicates, once."""
    kept = near_duplicates.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 240 bytes and more, about all of over 50 words, that occur more than once; documents of which nothing is left go.

    A character that a cut runs through is dropped with it.
    """
    cut = repeats.remove_repeats(docs, least=PASSAGE_BYTES).where("n_bytes = 0 or n_removed < n_bytes")
    valid = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, valid).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, but for short ones, which occur by chance."""
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.where(~F.exists("leaks", lambda leak: ~leak["short"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mixture.taken_words(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name}")
    return docs
