"""Row mutation as DataFrame transformations.

Plain Parquet tables cannot be updated in place, so each mutation returns a
new DataFrame; callers save it as a new table (``sources.tables.save_table``).
Everything is a single projection or filter, so mutations fuse with the scan
into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stagecraft.sources.tables import conform


def update_where(df: DataFrame, assignments: dict[str, Column], where: Column) -> DataFrame:
    """``UPDATE t SET c = e, ... WHERE p``. Every ``e`` sees the old row, and
    rows where ``p`` is false or NULL are unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def apply_rules(df: DataFrame, rules: Iterable[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """Apply ``(where, assignments)`` rules in order; a later rule sees the
    rows as the earlier rules left them."""
    for where, assignments in rules:
        df = update_where(df, assignments, where)
    return df


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: drop rows where ``p`` is true; a NULL
    predicate keeps the row."""
    return df.where(~F.coalesce(where, F.lit(False)))


def truncate(df: DataFrame) -> DataFrame:
    """The table emptied, schema kept."""
    return df.limit(0)


def insert_values(df: DataFrame, rows: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """``INSERT INTO t [(cols)] VALUES ...``: literal rows cast to the
    table's types; columns not listed are NULL."""
    columns = columns or df.columns
    text = StructType.fromDDL(", ".join(f"`{c}` string" for c in columns))
    literal = df.sparkSession.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], text)
    return df.unionByName(conform(literal, df.schema, by_name=True))


def with_defaults(df: DataFrame, schema: StructType, defaults: dict[str, Column]) -> DataFrame:
    """Shape ``df`` to ``schema`` by name, filling absent columns from
    ``defaults`` (``c TIMESTAMP DEFAULT current_timestamp()``) or NULL."""
    present = {c.lower() for c in df.columns}
    filled = df.withColumns({c: e for c, e in defaults.items() if c.lower() not in present})
    return conform(filled, schema, by_name=True)


def constraint_violations(df: DataFrame, not_null: Iterable[str] = (),
                          max_length: dict[str, int] | None = None) -> Column:
    """Array of the broken rules of each row: ``'<col> is null'`` and
    ``'<col> too long'``. Empty when the row is valid."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in not_null]
    for c, n in (max_length or {}).items():
        checks.append(F.when(F.char_length(F.col(c).cast(StringType())) > F.lit(n), F.lit(f"{c} too long")))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
