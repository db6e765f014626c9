"""Scalar functions registered for SQL use.

SQL functions with an expression body are inlined by the optimizer and run
inside whole-stage code generation; the Python variant is an Arrow UDF
(vectorized, one call per batch rather than per row).
"""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from stagecraft.functions.dates import _MONDAY


def register_times_three(spark: SparkSession, name: str = "times_three") -> str:
    """``name(i BIGINT) -> BIGINT``: i * 3; NULL gives NULL. Takes the place of a
    function of that name, whichever language it is written in."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}(i BIGINT) RETURNS BIGINT RETURN i * 3")
    return name


# Functions below run in Python workers; ship them by value so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@arrow_udf(LongType())
def times_three_vectorized(i: pa.Array) -> pa.Array:
    # Arrow keeps 64-bit integers exact beside NULLs
    return pc.multiply(i, pa.scalar(3, pa.int64()))


def register_times_three_python(spark: SparkSession, name: str = "times_three") -> str:
    """Python implementation of ``times_three``, registered for SQL."""
    spark.udf.register(name, times_three_vectorized)
    return name


def register_day_counts(spark: SparkSession, lo: dt.date | None = None, hi: dt.date | None = None) -> None:
    """Register ``calendar_days(start, end, inclusive)`` (end minus start,
    plus one when inclusive) and ``business_days(start, end, inclusive)``
    (Monday-to-Friday dates in [start, end], within [lo, hi] when given;
    one less when not inclusive, so it can reach -1). Both are expression
    bodies: weekdays come from a closed form, not a calendar join."""
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION calendar_days(start_date DATE, end_date DATE,
                 inclusive BOOLEAN) RETURNS INT
                 RETURN CAST(datediff(end_date, start_date) + CAST(inclusive AS INT) AS INT)""")
    s = "start_date" if lo is None else f"greatest(start_date, DATE'{lo.isoformat()}')"
    e = "end_date" if hi is None else f"least(end_date, DATE'{hi.isoformat()}')"
    monday = f"DATE'{_MONDAY.isoformat()}'"

    def before(d: str) -> str:
        n = f"datediff({d}, {monday})"
        return f"(floor({n} / 7) * 5 + least(pmod({n}, 7), 5))"

    weekdays = (f"CASE WHEN start_date IS NULL OR end_date IS NULL THEN 0 "
                f"ELSE greatest({before(f'date_add({e}, 1)')} - {before(s)}, 0) END")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION business_days(start_date DATE, end_date DATE,
                  inclusive BOOLEAN) RETURNS INT
                  RETURN CAST({weekdays} - CASE WHEN inclusive THEN 0 ELSE 1 END AS INT)""")
