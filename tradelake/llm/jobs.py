"""Ready jobs over a folder of Parquet tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    decontamination,
    language,
    licenses,
    manifest,
    mixture,
    near_duplicates,
    nearest,
    ngram_scores,
    perplexity,
    repeats,
    secrets,
    warc,
    whitening,
)
from tradelake.session import run_folder
from tradelake.sources.tables import read_table


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted by source takes from every document."""
    return mixture.taken_words(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in WARC archives and report what reading them back gives per page."""
    archives = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        F.expr("try_cast(substring_index(record_id, ':', -1) as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.expr("try_cast(substring_index(refers_to, ':', -1) as bigint)").alias("refers_to"),
        "complete",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from the labelled documents outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = language.train(docs.where(third != 1))
    marked = docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "text")
    return language.identify(marked, model, drop_text=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every 20th vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, changed by few edits at most."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return leaks.selectExpr("doc_id", "inline(leaks)")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), drop_text=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean word score of every document under the counts of all other documents."""
    return ngram_scores.score_documents(read_table(spark, folder, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, folder, "labels")
    return perplexity.judge_quality(docs, labels.where("quality = 1 and toxic = 0"), labels.where("quality = 0 or toxic = 1"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with the number that only one or two sources hold."""
    return secrets.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("source", "findings")


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """One digest for all documents, and which of them are proven by it after every fifth was lower-cased."""
    docs = read_table(spark, folder, "documents")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.digest(*columns, F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(fifth, manifest.digest(*columns, lowered)).alias("claim"))
    return manifest.prove(rows.withColumn("claim", F.coalesce("claim", "leaf")), "source", ["doc_id"]).drop("source")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, uncorrelated and with variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
