"""Staged files: listing, line reads with lineage, positional and quoted CSV.

A *stage* is a folder (any Hadoop-compatible URI). Files are named by their
path relative to the stage root, e.g. ``visitors/part00/guest_data1.csv``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.operators.numbering import number_within_files

# Never equal to a field, so only an unquoted empty field reads as NULL while
# a quoted empty field ("") stays the empty string.
_NO_NULL_TOKEN = "\u0001"


def _root_path(root: str) -> str:
    """The path part of a stage URI, as it appears inside scanned file paths."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        path = "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    elif root.startswith("file:"):
        path = root[len("file:"):]
    else:
        path = root
    return path.rstrip("/") + "/"


def relative_name(path_col: Column, root: str, encoded: bool) -> Column:
    """File name relative to ``root`` from a scan path column.

    ``_metadata.file_path`` is URL-encoded; '+' is literal there, so protect
    it before decoding.
    """
    if encoded:
        path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    prefix = _root_path(root)
    start = F.instr(path_col, F.lit(prefix)) + F.lit(len(prefix))
    return F.substring(path_col, start, F.lit(1 << 30))


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root``: ``file_name``, ``size_bytes``, ``modified_at``.

    Reads only file metadata; the ``content`` column is never selected, so no
    file body is loaded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(root)
    return listing.select(relative_name(F.col("path"), root, encoded=False).alias("file_name"),
                          F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))


def _scanned_lines(spark: SparkSession, root: str, glob: str | None, path_regex: str | None,
                   prefix: str | None) -> DataFrame:
    """``file_name, _block, line``, straight from the scan; ``_block`` is where the row's split starts."""
    reader = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # a folder prefix narrows the listing itself: other folders are never read
    folder = prefix[: prefix.rfind("/") + 1] if prefix else ""
    raw = reader.text(f"{root.rstrip('/')}/{folder}" if folder else root)
    df = raw.select(relative_name(F.col("_metadata.file_path"), root, encoded=True).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.col("value").alias("line"))
    if prefix is not None and prefix != folder:
        df = df.where(F.startswith(F.col("file_name"), F.lit(prefix)))
    if path_regex is not None:
        df = df.where(F.col("file_name").rlike(f"^(?:{path_regex})$"))
    return df


def read_lines(spark: SparkSession, root: str, *, glob: str | None = None,
               path_regex: str | None = None, prefix: str | None = None,
               keep: Column | None = None, number_as: str = "line_no") -> DataFrame:
    """Read staged text files as ``file_name, line_no, line``.

    ``line_no`` numbers the physical lines of each file from 1. Files can be
    chosen by a base-name ``glob`` (``*1.csv``), a regex that must match the
    whole relative name, or a name prefix. ``keep`` drops lines before
    numbering, so numbers then count only kept lines.
    """
    df = _scanned_lines(spark, root, glob, path_regex, prefix)
    if keep is not None:
        df = df.where(keep)
    return number_within_files(df, name=number_as)


def plain_fields(line: Column, n: int, sep: str = ",") -> list[Column]:
    """Fields 1..n of an unquoted delimited line: split at every ``sep``;
    a missing or empty field is NULL."""
    parts = F.split(line, re.escape(sep), -1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n)]


def quoted_fields(line: Column, n: int) -> Column:
    """Struct ``f1..fn`` of a CSV line whose fields may be enclosed in double
    quotes (``""`` is one quote). Unquoted empty is NULL, quoted empty ''.
    Fields past the n-th are ignored; missing fields are NULL."""
    schema = ", ".join(f"f{i + 1} STRING" for i in range(n))
    return F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"',
                                     "nullValue": _NO_NULL_TOKEN, "mode": "PERMISSIVE"})


def quoted_field_count(line: Column) -> Column:
    """Number of fields of a quoted CSV line: commas outside quoted fields plus
    one. As for :func:`quoted_fields`, a quote opens a field only at its start."""
    # possessive, so that a field of any length takes no stack
    unquoted = F.regexp_replace(line, r'(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1")
    return F.size(F.split(unquoted, ",", -1))


def read_csv_records(spark: SparkSession, root: str, n_fields: int, *, quoted: bool = False,
                     glob: str | None = None, path_regex: str | None = None,
                     prefix: str | None = None, skip_blank: bool = False, sep: str = ",",
                     header_lines: int = 1) -> DataFrame:
    """CSV records after ``header_lines`` (0 or 1) header lines per file,
    queried in place.

    Returns ``file_name, line_no, file_row_number, line, f1..fn`` where
    ``file_row_number`` counts records from 1 and ``line_no`` is the
    physical line. With ``skip_blank`` empty lines are no records and are not
    counted; an empty first line is still the header.
    """
    keep = (F.col("line") != F.lit("")) if skip_blank else None
    lines = read_lines(spark, root, glob=glob, path_regex=path_regex, prefix=prefix,
                       keep=keep, number_as="_rec")
    if skip_blank:
        # physical line numbers are not needed by callers that skip blank lines
        lines = lines.withColumn("line_no", F.lit(None).cast(T.LongType()))
        if header_lines:
            # a blank header is gone already: every kept line of its file is a record
            first = (_scanned_lines(spark, root, glob, path_regex, prefix).where("_block = 0")
                     .withColumn("_at", F.monotonically_increasing_id()).groupBy("file_name")
                     .agg((F.min_by("line", "_at") != "").cast("int").alias("_header")))
            lines = lines.join(first, "file_name").withColumn("_rec", F.col("_rec") + 1 - F.col("_header"))
    else:
        lines = lines.withColumn("line_no", F.col("_rec"))
    records = (lines.where(F.col("_rec") > header_lines)
               .withColumn("file_row_number", F.col("_rec") - header_lines).drop("_rec"))
    if quoted:
        parsed = quoted_fields(F.col("line"), n_fields)
        cols = [parsed[f"f{i + 1}"].alias(f"f{i + 1}") for i in range(n_fields)]
    else:
        cols = [c.alias(f"f{i + 1}") for i, c in enumerate(plain_fields(F.col("line"), n_fields, sep))]
    return records.select("file_name", "line_no", "file_row_number", "line", *cols)


def read_json_documents(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Each JSON file under ``root`` as one row: ``file_name`` and ``v``, the
    whole document (outer array intact) as a variant."""
    reader = (spark.read.option("multiLine", "true").option("singleVariantColumn", "v")
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    docs = reader.json(root)
    return docs.select(relative_name(F.col("_metadata.file_path"), root, encoded=True).alias("file_name"), "v")


def parquet_schema_rows(spark: SparkSession, path: str) -> DataFrame:
    """Describe the columns of Parquet files as rows:
    ``column_name, data_type, position`` (1-based, file order)."""
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int")


def records_as_json(df: DataFrame) -> Column:
    """Each row as one JSON object text keyed by column name; NULL members
    are left out."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                     {"ignoreNullFields": "true"})
