"""Very wide integer tables: group by all but the measured columns, exact
sums past 64 bits, star select with renames, and a repeatable generator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.operators.reshape import select_star

EXACT = "decimal(38,0)"


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("c") and c[1:].isdigit()]


def rollup_all_but(df: DataFrame, measure: str = "c100", exclude: tuple[str, ...] = ("c99", "c100")) -> DataFrame:
    """``GROUP BY ALL`` over every value column except ``exclude``: the
    group's values as one array key (NULL elements kept, equal to each
    other) and the exact sum of ``measure``. Grouping on one array column
    keeps the aggregate narrow however many columns form the key."""
    keys = [c for c in value_columns(df) if c not in exclude]
    return (df.select(F.array(*keys).alias("group_values"), F.col(measure).cast(EXACT).alias("_m"))
            .groupBy("group_values").agg(F.sum("_m").cast(EXACT).alias(f"sum_{measure}")))


def rollup(df: DataFrame, keys: list[str], measure: str = "c100") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.col(measure).cast(EXACT)).cast(EXACT).alias(f"sum_{measure}"))


def star_rename(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Leading copies of the renamed columns, then every column with those
    renamed in place."""
    return select_star(df, rename=renames, leading=[F.col(c) for c in renames])


def column_totals(df: DataFrame) -> DataFrame:
    """One row: the row count and the exact total of every value column."""
    cols = value_columns(df)
    sums = [F.sum(F.col(c).cast(EXACT)).cast(EXACT).alias(c) for c in cols]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *sums).select(
        "row_count", F.array(*cols).alias("column_totals"))


def generate_like(df: DataFrame, key: str = "row_id", columns: int = 100, seed: int = 0) -> DataFrame:
    """One generated row per row of ``df``: ``key`` and ``c1..c<columns>``,
    each a 64-bit hash of (seed, key, column number). The same seed and keys
    give the same table under any partitioning."""
    return df.select(key, *[F.xxhash64(F.lit(seed), F.col(key), F.lit(i)).alias(f"c{i}")
                            for i in range(1, columns + 1)])


# Result SQL (DuckDB dialect). The 98 key and 100 total columns follow
# from the column-numbering rule, so the text is built, not listed.
ROLLUP_THREE_KEYS_SQL = """
SELECT c1, c2, c3, CAST(sum(c100) AS DECIMAL(38,0)) AS sum_c100 FROM wide_readings GROUP BY c1, c2, c3
"""
ROLLUP_ALL_BUT_SQL = (
    "SELECT [" + ", ".join(f"c{i}" for i in range(1, 99)) + "] AS group_values, "
    "CAST(sum(c100) AS DECIMAL(38,0)) AS sum_c100 FROM wide_readings GROUP BY ALL")
COLUMN_TOTALS_SQL = (
    "SELECT count(*) AS row_count, ["
    + ", ".join(f"CAST(sum(c{i}) AS DECIMAL(38,0))" for i in range(1, 101))
    + "] AS column_totals FROM wide_readings")
TIMES_THREE_SQL = "SELECT row_id, c2, c2 * 3 AS tripled FROM wide_readings"
STAR_RENAME_SQL = "SELECT c1, c2, * RENAME (c1 AS rename_c1, c2 AS rename_c2) FROM wide_readings"
