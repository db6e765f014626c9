"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagecraft.session import ensure_checkpoint_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    ``mode`` is ``errorifexists`` (create), ``overwrite`` (create or replace),
    ``ignore`` (create if absent) or ``append``.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def declare_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Create an empty table with a declared schema; later appends are cast
    to it by :func:`conform`."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, schema, by_name: bool = False, case_sensitive: bool = False) -> DataFrame:
    """Shape ``df`` to a declared ``schema`` (a StructType or DDL string).

    By position (default) the i-th column is cast to the i-th target type.
    By name, each target column takes the source column of the same name
    (ignoring case unless ``case_sensitive``); targets with no source are
    NULL and source columns with no target are dropped.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if by_name:
        lookup = {(c if case_sensitive else c.lower()): c for c in df.columns}
        cols = []
        for field in target.fields:
            src = lookup.get(field.name if case_sensitive else field.name.lower())
            value = F.col(f"`{src}`") if src is not None else F.lit(None)
            cols.append(value.cast(field.dataType).alias(field.name))
        return df.select(*cols)
    if len(df.columns) != len(target.fields):
        raise ValueError(f"expected {len(target.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, target.fields)])


def append_rows(df: DataFrame, path: str, schema) -> DataFrame:
    """Append ``df``, conformed by position to ``schema``, to the table at
    ``path`` and return the whole table."""
    conform(df, schema).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, new files included.

    A table stored as one file is streamed from its folder, filtered to its
    name; a table stored as a folder of part files is streamed directly.
    """
    schema = spark.read.parquet(path).schema
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single = len(files) == 1 and files[0].path.rstrip("/").endswith("/" + name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single:
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])
    return reader.parquet(path)


def session_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` once for the session and name it for SQL.

    Uses a reliable checkpoint in the shared folder, so losing an executor
    does not lose the table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.checkpoint(eager=True)
    held.createOrReplaceTempView(name)
    return held
