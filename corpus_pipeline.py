"""The corpus pipeline: from raw documents to a training mix.

Each stage works on what the one before kept; :func:`run` writes every stage's
documents as Parquet under ``spark.checkpoint.dir`` and reads them again, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecraft.llm import decontaminate, line_runs, mixing, near_duplicates, toxicity
from stagecraft.llm.queries import held_out
from stagecraft.session import new_work_path
from stagecraft.sources.tables import read_table, save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    machine = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), use=~held_out(3, 1))
    return toxicity.without_toxic(docs, machine)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return line_runs.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.without_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, root), new_work_path(spark, name.replace(" ", "-")))
    return docs
