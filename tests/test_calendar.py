"""Dates, the calendar table, day counts and the date-pair table."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagecraft.functions.dates import parse_date, weekdays_between
from stagecraft.functions.udfs import register_day_counts
from stagecraft.plans import calendar

from .conftest import as_bag, data_dir, duckdb_rows


def test_parse_date_accepts_only_the_two_forms(spark):
    cases = {"2021-05-23": dt.date(2021, 5, 23), "4/6/2022": dt.date(2022, 4, 6), "04/06/2022": dt.date(2022, 4, 6),
             "0932-02-01": dt.date(932, 2, 1), "2/29/2020": dt.date(2020, 2, 29), "14/3/2021": None,
             "2/30/2021": None, "2021-5-3": None, "2021-02-29": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_day_counts_example_and_numpy(spark):
    register_day_counts(spark, calendar.CALENDAR_START, calendar.calendar_end())
    ex = spark.sql("SELECT calendar_days(DATE'2020-11-02', DATE'2020-11-06', true) a, "
                   "calendar_days(DATE'2020-11-02', DATE'2020-11-06', false) b, "
                   "business_days(DATE'2020-11-02', DATE'2020-11-06', true) c, "
                   "business_days(DATE'2020-11-02', DATE'2020-11-06', false) d").first()
    assert tuple(ex) == (5, 4, 5, 4)
    rnd = random.Random(5)
    base = dt.date(2019, 6, 1)
    pairs = [(base + dt.timedelta(rnd.randint(0, 3000)), base + dt.timedelta(rnd.randint(0, 3000))) for _ in range(300)]
    pairs += [(None, dt.date(2021, 1, 1)), (dt.date(2020, 11, 7), dt.date(2020, 11, 8))]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = df.select("s", "e", weekdays_between(F.col("s"), F.col("e"), calendar.CALENDAR_START,
                                               calendar.calendar_end()).alias("w")).collect()
    for r in got:
        if r.s is None or r.s > r.e:
            assert r.w == 0
            continue
        lo, hi = max(r.s, calendar.CALENDAR_START), r.e
        want = int(np.busday_count(lo, hi + dt.timedelta(1))) if lo <= hi else 0
        assert r.w == want


def test_date_dimension_first_row_and_result_sql(spark):
    dim = calendar.date_dimension(spark)
    first = dim.orderBy("date").first()
    assert tuple(first) == (dt.date(2020, 1, 1), 2020, "Jan", "January", 1, 3, 1, 1)
    assert as_bag(dim.collect()) == as_bag(duckdb_rows(calendar.DATE_DIMENSION_SQL, data_dir("sf0.001")))


@pytest.mark.parametrize("name", ["DATE_PARSE_ERRORS_SQL", "PAIRS_AT_MIDPOINT_SQL", "BUSINESS_DAYS_AT_MIDPOINT_SQL",
                                  "SCHEDULE_COVERAGE_SQL"])
def test_pair_jobs_match_result_sql(spark, name):
    from stagecraft.operators.history import max_version
    d = data_dir("sf0.01")
    log = calendar.read_range_log(spark, d)
    v = max_version(log) // 2
    job = {"DATE_PARSE_ERRORS_SQL": lambda: calendar.date_parse_errors(log),
           "PAIRS_AT_MIDPOINT_SQL": lambda: calendar.pairs_as_of(log, v),
           "BUSINESS_DAYS_AT_MIDPOINT_SQL": lambda: calendar.business_day_report(spark, log, v),
           "SCHEDULE_COVERAGE_SQL": lambda: calendar.schedule_coverage(spark, log, max_version(log))}[name]
    assert as_bag(job().collect()) == as_bag(duckdb_rows(getattr(calendar, name), d))


def test_pairs_past_the_log_equal_the_latest(spark):
    from stagecraft.operators.history import max_version
    log = calendar.read_range_log(spark, data_dir("sf0.001"))
    v = max_version(log)
    assert as_bag(calendar.pairs_as_of(log, v).collect()) == as_bag(calendar.pairs_as_of(log, v + 10).collect())
    assert calendar.pairs_as_of(log, 0).count() == 0


def test_calendar_coverage_counts_every_logged_date(spark):
    log = calendar.read_range_log(spark, data_dir("sf0.01"))
    got = {r.position: r.dates for r in calendar.calendar_coverage(log).collect()}
    texts = [t for r in log.where("action = 'INSERT'").collect() for t in (r.start_date, r.end_date) if t is not None]
    assert sum(got.values()) == len(texts)
    assert got.get("unreadable", 0) == sum(
        1 for r in calendar.date_parse_errors(log).collect()
        for t, bad in ((r.start_date, r.bad_field in ("start", "both")), (r.end_date, r.bad_field in ("end", "both")))
        if bad)
