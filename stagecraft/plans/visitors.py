"""Visitor CSV files: positional queries in place, a regex-selected typed load,
keyword reports on file names, and identity clusters across files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.dates import parse_date
from stagecraft.functions.numbers import is_integer_text
from stagecraft.operators.components import connected_components
from stagecraft.operators.history import materialize
from stagecraft.operators.matching import contains_any, like_any
from stagecraft.session import new_work_path
from stagecraft.sources.files import list_files, read_csv_records, read_lines
from stagecraft.sources.tables import append_rows, declare_table, save_table

# Data files of the visitor feed; the keyword file does not match.
DATA_FILE_REGEX = ".*guest_data.*[.]csv"
KEYWORD_FILE = "visitors/keywords.csv"

TYPED_TABLE = ("file_name string, file_row_number string, id decimal(38,0), first_name string, "
               "last_name string, catch_phrase string, timestamp date")


def positional_scan(spark: SparkSession, stage_root: str, prefix: str = "visitors/") -> DataFrame:
    """Query the files in place: ``file_name, file_row_number, f1..f5``."""
    recs = read_csv_records(spark, stage_root, 5, prefix=prefix)
    return recs.select("file_name", "file_row_number", "f1", "f2", "f3", "f4", "f5")


def _typed(recs: DataFrame) -> DataFrame:
    return recs.select(
        "file_name", F.col("file_row_number").cast("string").alias("file_row_number"),
        F.when(is_integer_text(F.col("f1")), F.col("f1").cast("decimal(38,0)")).alias("id"),
        F.col("f2").alias("first_name"), F.col("f3").alias("last_name"),
        F.col("f4").alias("catch_phrase"), parse_date(F.col("f5")).alias("timestamp"),
        ((F.col("f1").isNotNull() & ~is_integer_text(F.col("f1")))
         | (F.col("f5").isNotNull() & parse_date(F.col("f5")).isNull())).alias("_bad"))


def typed_records(spark: SparkSession, stage_root: str, path_regex: str = DATA_FILE_REGEX) -> DataFrame:
    """Typed rows of the files whose whole name matches ``path_regex``, with
    a ``_bad`` flag for an id or date that does not parse."""
    return _typed(read_csv_records(spark, stage_root, 5, path_regex=path_regex))


def typed_load(spark: SparkSession, stage_root: str, path_regex: str = DATA_FILE_REGEX,
               table_path: str | None = None) -> DataFrame:
    """Load the selected files into a declared typed table. Any bad value
    fails the whole load before anything is written."""
    rows = typed_records(spark, stage_root, path_regex)
    bad = rows.where("_bad").limit(1).count()
    if bad:
        raise ValueError("visitor load failed: a record has a bad id or date")
    path = table_path or new_work_path(spark, "visitors")
    declare_table(spark, path, TYPED_TABLE)
    return append_rows(rows.drop("_bad"), path, TYPED_TABLE)


def keywords(spark: SparkSession, stage_root: str, keyword_file: str = KEYWORD_FILE) -> DataFrame:
    """Field 1 of every line after the header of the keyword file; an empty
    field is NULL."""
    recs = read_csv_records(spark, stage_root, 1, prefix=keyword_file, glob=keyword_file.rsplit("/", 1)[-1],
                            path_regex=keyword_file.replace(".", "[.]"))
    return recs.select(F.col("f1").alias("keyword"))


def file_data_rows(spark: SparkSession, stage_root: str, prefix: str = "visitors/") -> DataFrame:
    """``filename, number_of_rows``: lines after the header of each file."""
    lines = read_lines(spark, stage_root, prefix=prefix)
    return (lines.groupBy(F.col("file_name").alias("filename"))
            .agg((F.count(F.lit(1)) - 1).cast("decimal(38,0)").alias("number_of_rows")))


def keyword_file_report(spark: SparkSession, stage_root: str, use_like: bool = False,
                        report_path: str | None = None) -> DataFrame:
    """Row counts of the files whose name contains any keyword (literal
    substring, or with ``use_like`` a LIKE pattern), saved as a report table."""
    counts = file_data_rows(spark, stage_root)
    kw = keywords(spark, stage_root)
    matched = (like_any if use_like else contains_any)(counts, "filename", kw)
    return save_table(matched, report_path or new_work_path(spark, "keyword-report"))


def identity_clusters(spark: SparkSession, stage_root: str, path_regex: str = DATA_FILE_REGEX) -> DataFrame:
    """Connected clusters of visitor ids linked by a shared id or an identical
    (first_name, last_name, catch_phrase): ``id, cluster_id, cluster_size``."""
    rows = typed_records(spark, stage_root, path_regex).where(F.col("id").isNotNull())
    nodes = rows.select(F.col("id").alias("node"))
    person = ["first_name", "last_name", "catch_phrase"]
    named = rows.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                       & F.col("catch_phrase").isNotNull())
    # link every id of a person to that person's smallest id: a star, not all pairs
    centres = named.groupBy(*person).agg(F.min("id").alias("dst"))
    edges = named.join(centres, person).select(F.col("id").alias("src"), "dst")
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")


def file_overlap(spark: SparkSession, stage_root: str, path_regex: str = DATA_FILE_REGEX) -> DataFrame:
    """Pairs of files that share records, such as retries and backfills:
    ``file_a, file_b, shared, contents_a, contents_b``.

    Records are compared without their ids, as a repeated visitor may have a new
    one; each counts once in a file, and those without any other value are left
    out. Records held by the same files are counted together before pairs of files
    are formed, so a repeated file costs as much as one record.
    """
    content = ["first_name", "last_name", "catch_phrase", "timestamp"]
    held = (typed_records(spark, stage_root, path_regex).dropna("all", subset=content)
            .groupBy(*content).agg(F.sort_array(F.collect_set("file_name")).alias("files")))
    together = materialize(held.groupBy("files").agg(F.count(F.lit(1)).alias("n")))
    sizes = together.select(F.explode("files").alias("file"), "n").groupBy("file").agg(F.sum("n").alias("contents"))
    later = F.slice("files", F.col("at") + 2, F.size("files"))
    shared = (together.select("files", "n", F.posexplode("files").alias("at", "file_a"))
              .select("file_a", F.explode(later).alias("file_b"), "n")
              .groupBy("file_a", "file_b").agg(F.sum("n").alias("shared")))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("file").alias(f"file_{side}"), F.col("contents").alias(f"contents_{side}")), f"file_{side}")
    return shared.select("file_a", "file_b", "shared", "contents_a", "contents_b")


def staged_listing(spark: SparkSession, stage_root: str) -> DataFrame:
    """Directory listing of the stage: ``file_name, line_count, size_bytes``."""
    counts = read_lines(spark, stage_root).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"))
    sizes = list_files(spark, stage_root).select("file_name", "size_bytes")
    return counts.join(sizes, "file_name").select("file_name", "line_count", "size_bytes")
