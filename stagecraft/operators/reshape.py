"""Column selection and ordered concatenation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_star(df: DataFrame, exclude: list[str] | tuple[str, ...] = (),
                rename: dict[str, str] | None = None, leading: list[Column] | None = None) -> DataFrame:
    """``SELECT [leading,] * EXCLUDE (...) RENAME (a AS b, ...)``.

    Columns keep their order; renamed columns stay in place. Naming a column
    that does not exist raises, unlike ``DataFrame.drop``. Names match
    without regard to case, as unquoted SQL identifiers do.
    """
    rename = rename or {}
    lower = {c.lower(): c for c in df.columns}
    for name in list(exclude) + list(rename):
        if name.lower() not in lower:
            raise ValueError(f"column {name!r} does not exist")
    dropped = {n.lower() for n in exclude}
    renames = {k.lower(): v for k, v in rename.items()}
    cols = [F.col(f"`{c}`").alias(renames.get(c.lower(), c))
            for c in df.columns if c.lower() not in dropped]
    return df.select(*(leading or []), *cols)


def column_at(df: DataFrame, position: int) -> Column:
    """The column at ``position``, counted from 1 in the table's own order, under
    its name. A position that the table lacks raises."""
    if not 1 <= position <= len(df.columns):
        raise ValueError(f"no column at position {position}: the table has {len(df.columns)}")
    return df[f"`{df.columns[position - 1]}`"]


def ordered_concat(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                   sep: str = " ", out: str = "text", chunk_rows: int = 100_000) -> DataFrame:
    """One row per ``keys`` group: the non-NULL ``value_col`` values joined
    with ``sep`` in ascending ``order_col`` order ('' if all are NULL).

    Rows are first joined into chunks of ``chunk_rows`` consecutive order
    values, so a group with a huge number of rows is pre-aggregated by many
    tasks and the final step only concatenates its chunks.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_rows))
    item = F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    parts = (df.groupBy(*keys, chunk.alias("_chunk"))
             .agg(F.array_sort(F.collect_list(item)).alias("_items"))
             .select(*keys, "_chunk", F.array_join(F.transform("_items", lambda x: x["v"]), sep).alias("_text")))
    piece = F.when(F.col("_text") != F.lit(""), F.struct(F.col("_chunk").alias("o"), F.col("_text").alias("v")))
    return (parts.groupBy(*keys).agg(F.array_sort(F.collect_list(piece)).alias("_items"))
            .select(*keys, F.array_join(F.transform("_items", lambda x: x["v"]), sep).alias(out)))
