"""The operators of this package with production settings, each over a folder
of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import decontaminate, language_model, line_runs, mixing, near_duplicates, neighbours, quality_rules, ranked_search, repeated_strings, secrets, toxicity, wrappers
from stagecraft.sources.tables import read_table


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from fitting, by a hash of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mixture_report(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    held = F.coalesce(held_out(3, 1), F.lit(False))
    machine = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), use=~held)
    return toxicity.toxicity_scores(docs, machine).select("doc_id", held.alias("held_out"), "score", "predicted")


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    return line_runs.line_report(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    return decontaminate.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    return secrets.secret_report(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), n=4, percent=85)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    held = F.coalesce(held_out(7, 2), F.lit(False))
    model, words = language_model.fit_language_model(docs.where(~held))
    return language_model.text_scores(docs, model, words).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    return wrappers.page_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    return repeated_strings.string_report(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules.quality_report(read_table(spark, root, "documents"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    return ranked_search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
