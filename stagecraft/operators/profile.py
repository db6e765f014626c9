"""What the columns of a table hold, before anyone relies on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.operators.reshape import column_at


def column_profile(table: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """One row for each column picked by ``positions`` (from 1; all columns by
    default), with its values taken as text.

    Returns ``position, column_name, nulls, distinct_values, max_length,
    top_value, top_count``: the most frequent value is the smallest of several,
    and NULL where there is none. All columns are counted in one pass: every row
    gives one value for each column, equal values are counted in the tasks that
    read them, and only these counts are shuffled.
    """
    positions = positions or list(range(1, len(table.columns) + 1))
    picked = [column_at(table, p) for p in positions]
    names = table.select(*picked).columns
    value = [F.struct(F.lit(p).alias("position"), c.cast("string").alias("value"))
             for p, c in zip(positions, picked, strict=True)]
    counts = table.select(F.inline(F.array(*value))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    held = F.col("value").isNotNull()
    found = counts.groupBy("position").agg(
        F.sum(F.when(~held, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(held, F.struct((-F.col("n")).alias("less"), "value"))).alias("top"))
    listed = table.sparkSession.createDataFrame(list(zip(positions, names, strict=True)), "position int, column_name string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return listed.join(found, "position", "left").select(
        "position", "column_name", count(F.col("nulls")).alias("nulls"),
        count(F.col("distinct_values")).alias("distinct_values"), "max_length",
        F.col("top.value").alias("top_value"), count(-F.col("top.less")).alias("top_count"))
