"""Calendar table and the date-pair table: restore from its insert / delete
log, day counts per pair, pairs per day, and date texts that do not parse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.dates import day_of_week_sunday0, parse_date
from stagecraft.functions.udfs import register_day_counts
from stagecraft.session import new_work_path
from stagecraft.sources.tables import read_table, save_table

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 36600


def calendar_end(start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> dt.date:
    return start + dt.timedelta(days=days - 1)


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``: date, year, month ('Jan'),
    full_month_name, day_of_month, day_of_week (Sunday 0), ISO week_of_year,
    date_of_year. Rows come from ``spark.range``, split across tasks."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
            .select("date", F.year("date").alias("year"), F.date_format("date", "MMM").alias("month"),
                    F.date_format("date", "MMMM").alias("full_month_name"),
                    F.dayofmonth("date").alias("day_of_month"),
                    day_of_week_sunday0(F.col("date")).alias("day_of_week"),
                    F.weekofyear("date").alias("week_of_year"), F.dayofyear("date").alias("date_of_year")))


def calendar_coverage(log: DataFrame, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """How the logged pair dates sit against the calendar's range: one row
    per position ('before', 'inside', 'after', 'unreadable') with a count."""
    dates = log.where(F.col("action") == "INSERT").select(
        F.explode(F.array(F.col("start_date"), F.col("end_date"))).alias("text")).where(F.col("text").isNotNull())
    d = parse_date(F.col("text"))
    where = (F.when(d.isNull(), F.lit("unreadable")).when(d < F.lit(start), F.lit("before"))
             .when(d > F.lit(calendar_end(start, days)), F.lit("after")).otherwise(F.lit("inside")))
    return dates.groupBy(where.alias("position")).agg(F.count(F.lit(1)).alias("dates"))


def write_date_dimension(spark: SparkSession, log: DataFrame | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Write the calendar table; with the pair log, also write how the
    logged dates fall against it (``coverage``). The calendar's rows do not
    depend on the log."""
    base = out_path or new_work_path(spark, "calendar")
    if log is not None:
        calendar_coverage(log).write.mode("errorifexists").parquet(f"{base}/coverage")
    return save_table(date_dimension(spark), f"{base}/calendar")


def read_range_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_loads")


def pairs_as_of(log: DataFrame, version: int) -> DataFrame:
    """Pairs present at ``version`` with parsed dates: ``id, start_date, end_date``.

    INSERT sets a pair (replacing it) and DELETE removes it, so a pair's last
    log row tells all."""
    last = log.where(F.col("version") <= F.lit(version)).groupBy(F.col("pair_id").alias("id")).agg(
        F.max_by(F.struct("action", "start_date", "end_date"), F.struct("version", "entry_id")).alias("_last"))
    return last.where(F.col("_last.action") == "INSERT").select(
        "id", parse_date(F.col("_last.start_date")).alias("start_date"),
        parse_date(F.col("_last.end_date")).alias("end_date"))


def business_day_report(spark: SparkSession, log: DataFrame, version: int) -> DataFrame:
    """Per restored pair: calendar days and weekdays (within the calendar
    table's range), each inclusive and exclusive, through the registered
    SQL functions."""
    register_day_counts(spark, CALENDAR_START, calendar_end())
    pairs = pairs_as_of(log, version)
    return pairs.select(
        "id", "start_date", "end_date",
        *[F.call_function(fn, F.col("start_date"), F.col("end_date"), F.lit(inclusive)).alias(name)
          for fn, inclusive, name in (("calendar_days", True, "including1"), ("calendar_days", False, "excluding1"),
                                      ("business_days", True, "including2"), ("business_days", False, "excluding2"))])


def schedule_coverage(spark: SparkSession, log: DataFrame, version: int) -> DataFrame:
    """Per calendar day: whether it is a business day and how many pairs at
    ``version`` span it. Pairs with a missing date or in reverse span none.

    Each pair adds one from its first day on and takes it back after its last;
    a running sum over the days gives the counts."""
    pairs = pairs_as_of(log, version).where(
        (F.col("start_date") <= F.col("end_date")) & (F.col("end_date") >= F.lit(CALENDAR_START)))
    steps = pairs.select(F.explode(F.array(
        F.struct(F.greatest("start_date", F.lit(CALENDAR_START)).alias("date"), F.lit(1).alias("step")),
        F.struct(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("step")))).alias("_s")).select("_s.*")
    # the calendar bounds what this window holds, however many pairs there are
    until_day = F.sum(F.coalesce("steps", F.lit(0))).over(Window.orderBy("date"))
    return (date_dimension(spark).join(steps.groupBy("date").agg(F.sum("step").alias("steps")), "date", "left")
            .select("date", F.col("day_of_week").between(1, 5).alias("business_day"),
                    until_day.cast("bigint").alias("active_pairs")))


def date_parse_errors(log: DataFrame) -> DataFrame:
    """Logged INSERT rows whose non-NULL date text does not parse."""
    bad_start = F.col("start_date").isNotNull() & parse_date(F.col("start_date")).isNull()
    bad_end = F.col("end_date").isNotNull() & parse_date(F.col("end_date")).isNull()
    which = (F.when(bad_start & bad_end, F.lit("both")).when(bad_start, F.lit("start"))
             .when(bad_end, F.lit("end")))
    return (log.where(F.col("action") == "INSERT").withColumn("bad_field", which)
            .where(F.col("bad_field").isNotNull())
            .select("entry_id", "version", "pair_id", "start_date", "end_date", "bad_field"))


# Result SQL (DuckDB dialect). Dates parse only in the two accepted forms.
_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
          "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
          "WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
          "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")

DATE_DIMENSION_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, strftime(d, '%b') AS month,
       strftime(d, '%B') AS full_month_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(dayofyear(d) AS INTEGER) AS date_of_year
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-01-01' + INTERVAL 36599 DAY, INTERVAL 1 DAY) t(d)
"""

DATE_PARSE_ERRORS_SQL = f"""
SELECT entry_id, version, pair_id, start_date, end_date,
       CASE WHEN bs AND be THEN 'both' WHEN bs THEN 'start' ELSE 'end' END AS bad_field
FROM (SELECT *, (start_date IS NOT NULL AND {_PARSE.format(c='start_date')} IS NULL) AS bs,
                (end_date IS NOT NULL AND {_PARSE.format(c='end_date')} IS NULL) AS be
      FROM range_loads WHERE action = 'INSERT')
WHERE bs OR be
"""


def _pairs_sql(version_sql: str) -> str:
    return f"""
WITH v AS (SELECT {version_sql} AS v FROM range_loads),
last AS (SELECT pair_id, arg_max({{'a': action, 's': start_date, 'e': end_date}}, (version, entry_id)) AS r
         FROM range_loads, v WHERE version <= v.v GROUP BY pair_id)
SELECT pair_id AS id, {_PARSE.format(c='r.s')} AS start_date, {_PARSE.format(c='r.e')} AS end_date
FROM last WHERE r.a = 'INSERT'
"""


PAIRS_AT_MIDPOINT_SQL = _pairs_sql("max(version) // 2")

BUSINESS_DAYS_AT_MIDPOINT_SQL = f"""
WITH p AS ({PAIRS_AT_MIDPOINT_SQL}),
cal AS (SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2020-01-01',
        TIMESTAMP '2020-01-01' + INTERVAL 36599 DAY, INTERVAL 1 DAY) t(d) WHERE dayofweek(d) NOT IN (0, 6)),
w AS (SELECT p.id, count(cal.d) AS n FROM p LEFT JOIN cal ON cal.d BETWEEN p.start_date AND p.end_date
      GROUP BY p.id)
SELECT p.id, p.start_date, p.end_date,
       CAST(p.end_date - p.start_date + 1 AS INTEGER) AS including1,
       CAST(p.end_date - p.start_date AS INTEGER) AS excluding1,
       CAST(w.n AS INTEGER) AS including2, CAST(w.n - 1 AS INTEGER) AS excluding2
FROM p JOIN w USING (id)
"""

SCHEDULE_COVERAGE_SQL = f"""
SELECT CAST(d AS DATE) AS date, dayofweek(d) BETWEEN 1 AND 5 AS business_day, count(p.id) AS active_pairs
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-01-01' + INTERVAL 36599 DAY, INTERVAL 1 DAY) t(d)
LEFT JOIN ({_pairs_sql("max(version)")}) p ON CAST(d AS DATE) BETWEEN p.start_date AND p.end_date
GROUP BY d
"""
