"""Date parsing, calendar attributes and day counts.

Business days use a closed form instead of a range join against a calendar:
with n = days since Monday 1970-01-05, the Monday-to-Friday dates before day
n number ``5 * floor(n / 7) + least(pmod(n, 7), 5)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts: ISO year-month-day, and month/day/year with optional
# leading zeros.
ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"

_MONDAY = dt.date(1970, 1, 5)


def parse_date(c: Column) -> Column:
    """``YYYY-MM-DD`` or ``M/D/YYYY`` text as a date (proleptic Gregorian);
    NULL when it is neither."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, ISO_DATE))
    us = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, US_DATE))
    return F.coalesce(iso, us)


# Shape of the one accepted timestamp text, YYYY-MM-DD HH:MM:SS.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-less wall-clock timestamp
    (``timestamp_ntz``); NULL for any other shape or an impossible date.
    Wall-clock values keep minute and hour differences independent of the
    session time zone and its daylight-saving changes."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def day_of_week_sunday0(d: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(d) - 1


def _weekdays_before(d: Column) -> Column:
    n = F.datediff(d, F.lit(_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def weekdays_between(start: Column, end: Column, lo: dt.date | None = None,
                     hi: dt.date | None = None) -> Column:
    """Monday-to-Friday dates d with start <= d <= end (and lo <= d <= hi
    when given); 0 when a date is NULL or start > end."""
    s, e = start, end
    if lo is not None:
        s = F.greatest(s, F.lit(lo))
    if hi is not None:
        e = F.least(e, F.lit(hi))
    count = _weekdays_before(F.date_add(e, 1)) - _weekdays_before(s)
    return F.when(start.isNull() | end.isNull(), F.lit(0)).otherwise(
        F.greatest(count, F.lit(0))).cast("int")


def calendar_days(start: Column, end: Column, inclusive: Column) -> Column:
    """End minus start in days, plus one when ``inclusive``."""
    return (F.datediff(end, start) + inclusive.cast("int")).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both cut to the
    minute), negative when end is earlier."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))
