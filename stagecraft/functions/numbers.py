"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_integer_text(c: Column) -> Column:
    """True when ``c`` is an optionally signed run of digits."""
    return F.coalesce(c.rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def to_decimal(c: Column, precision: int = 38, scale: int = 10) -> Column:
    """Text read as a decimal number, NULL when it is not one."""
    return c.try_cast(f"decimal({precision},{scale})")
