"""Scattered one-value-per-line files: load with lineage, clean, reassemble.

Each fragment file holds a header line and then one value per line. Junk
tokens become NULL, NULL rows are deleted, and the remaining values are
joined back in file and record order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators.reshape import ordered_concat
from stagecraft.session import new_work_path
from stagecraft.sources.files import read_csv_records
from stagecraft.sources.tables import append_rows, declare_table, save_table

# Tokens a fragment file uses for "no value"; matched exactly, case-sensitively.
JUNK_TOKENS = ["NULL", "totally_empty"]

FRAGMENT_TABLE = "result string, filename string, file_row_number bigint, loaded_at timestamp"


def fragment_records(spark: SparkSession, stage_root: str, loaded_at: dt.datetime | None = None,
                     prefix: str = "fragments/") -> DataFrame:
    """Records of the fragment files: header and blank lines skipped, each
    remaining line one value (spaces kept), junk tokens as NULL."""
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    recs = read_csv_records(spark, stage_root, 1, prefix=prefix, skip_blank=True)
    value = F.when(~F.col("line").isin(JUNK_TOKENS), F.col("line"))
    return recs.select(value.alias("result"), F.col("file_name").alias("filename"),
                       "file_row_number", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def fragment_load(spark: SparkSession, stage_root: str, loaded_at: dt.datetime | None = None,
                  table_path: str | None = None) -> DataFrame:
    """Append fragment records to a declared table, then delete NULL rows.

    Returns the table after the delete (``result, filename, file_row_number,
    loaded_at``)."""
    path = table_path or new_work_path(spark, "fragments")
    declare_table(spark, f"{path}/loaded", FRAGMENT_TABLE)
    loaded = append_rows(fragment_records(spark, stage_root, loaded_at), f"{path}/loaded", FRAGMENT_TABLE)
    return save_table(loaded.where(F.col("result").isNotNull()), f"{path}/cleaned")


def reassemble_files(spark: SparkSession, stage_root: str) -> DataFrame:
    """One row per fragment file with a record: its non-NULL values joined
    with one space in record order ('' when every value is NULL)."""
    recs = fragment_records(spark, stage_root)
    return (ordered_concat(recs, ["filename"], "file_row_number", "result")
            .withColumnRenamed("filename", "file_name"))


def reassemble_message(spark: SparkSession, stage_root: str) -> DataFrame:
    """The whole message: every non-NULL value of every fragment file, in
    file name and record order, joined with one space, as a single row."""
    per_file = reassemble_files(spark, stage_root)
    item = F.when(F.col("text") != F.lit(""), F.struct("file_name", "text"))
    return per_file.agg(F.array_sort(F.collect_list(item)).alias("_items")).select(
        F.array_join(F.transform("_items", lambda x: x["text"]), " ").alias("col1"))
