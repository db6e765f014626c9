"""Column profiles, loads over time, restated totals, and what logs did row by row."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagecraft.operators.numbering import running_sums
from stagecraft.operators.profile import column_profile
from stagecraft.operators.reshape import column_at
from stagecraft.plans import catalog, deals, milk, monarchs, staff
from stagecraft.streaming import milk as milk_stream

from .conftest import as_bag, assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("job, sql", [
    (catalog.milk_column_profile, milk.COLUMN_PROFILE_SQL), (catalog.farm_peak_power, milk.PEAK_POWER_SQL),
    (catalog.staff_edit_outcomes, staff.EDIT_OUTCOMES_SQL)])
def test_jobs_agree_with_their_sql(spark, job, sql):
    root = data_dir("odd")
    assert_same_rows(job(spark, root).collect(), duckdb_rows(sql, root))


def test_columns_by_position(spark):
    rows = [("b", 1, None), ("b", 2, None), ("é", 2, None), ("é", 1, None), ("", None, None)]
    table = spark.createDataFrame(rows, "`odd.name` string, n int, none string")
    assert table.select(column_at(table, 2)).columns == ["n"]
    for position in (0, 4, -1):
        with pytest.raises(ValueError, match="no column at position"):
            column_at(table, position)
    assert {tuple(r) for r in column_profile(table, [3, 1]).collect()} == {
        (1, "odd.name", 0, 3, 1, "b", 2), (3, "none", 5, 0, None, None, 0)}
    assert column_profile(table.limit(0)).where("nulls = 0 and top_count = 0").count() == 3


def test_running_sums_of_a_key_cut_into_many_buckets(spark):
    rnd = random.Random(2)
    rows = [(k, t, rnd.randint(-9, 9)) for k in ("hot", None, "a") for t in range(900 if k == "hot" else 5)]
    want, total = set(), {}
    for k, t, v in rows:
        total[k] = total.get(k, 0) + v
        want.add((k, t, total[k]))
    table = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    assert {tuple(r) for r in running_sums(table, "k", "t", ["v"], partitions=7).collect()} == want


def milk_row(file, number, at, kwph="60", start="2024-01-01 00:00:00", end="2024-01-01 01:00:00", fat="1"):
    return (file, number, at, "1", fat, "F", start, end, kwph, None, None, None)


def test_peak_power_counts_runs_that_touch_once(spark):
    clock = lambda h: f"2024-01-01 {h:02d}:00:00"
    runs = [(1, 3, "10"), (3, 5, "10"), (2, 3, "1.005"), (4, 5, "1.005"), (6, 6, "99"), (8, 7, "99")]
    rows = [milk_row("f", i, None, kw, clock(a), clock(b)) for i, (a, b, kw) in enumerate(runs)]
    table = spark.createDataFrame(rows + rows[:2], ", ".join(
        f"{c} {'bigint' if c == 'file_row_number' else 'string'}" for c in milk.MILK_COLUMNS))
    assert [tuple(r) for r in milk.peak_power(table).collect()] == [
        ("F", 4, Decimal("11.01"), dt.datetime(2024, 1, 1, 2), 2)]


def test_energy_is_restated_whatever_the_batches(spark, tmp_path):
    """Files in order, out of order and repeated: the totals end the same."""
    rows = [milk_row("a", 1, "2024-01-09 00:00:00"), milk_row("b", 1, "2024-01-01 00:00:00"),
            milk_row("b", 2, "2024-01-20 00:00:00", fat="3"), milk_row("c", 1, "2024-01-09 00:00:00"),
            milk_row("c", 2, None), milk_row("c", 3, "2024-01-19 00:00:00", kwph="x")]
    schema = ", ".join(f"{c} {'bigint' if c == 'file_row_number' else 'string'}" for c in milk.MILK_COLUMNS)
    day, one = (lambda d: dt.date(2024, 1, d)), Decimal("60.00")
    want = {("F", day(1), 1, 1, None, one, one), ("F", day(9), 2, 1, one, one, 2 * one), ("F", None, 1, 0, one, None, one),
            ("F", day(20), 1, 0, None, None, None), ("F", day(19), 1, 0, None, None, None)}
    for name, batches in {"one": ["abc"], "ordered": ["a", "ab", "c"], "late": ["c", "a", "b", "a"]}.items():
        source, job = str(tmp_path / name / "milk"), str(tmp_path / name / "job")
        for files in batches:
            spark.createDataFrame([r for r in rows if r[0] in files], schema).coalesce(1).write.mode("append").parquet(source)
            got = milk_stream.restated_energy(spark, source, job)
        assert {tuple(r) for r in got.collect()} == want, name


def test_deal_history_joins_equal_stretches(spark):
    base = spark.createDataFrame([(1, 7, 5), (2, 7, None)], "deal_id bigint, employee_id bigint, sale_amount int")
    log = [(1, 1, "UPDATE", 1, 7, 5), (2, 2, "DELETE", 1, None, None), (3, 2, "INSERT", 1, 7, 5), (4, 3, "UPDATE", 1, 8, 5),
           (5, 5, "DELETE", 1, None, None), (6, 6, "UPDATE", 1, 9, 9), (7, 7, "INSERT", 1, 8, 5), (8, 4, "INSERT", 3, 1, None)]
    changes = spark.createDataFrame(log + log[:3], "change_id bigint, version bigint, action string, deal_id bigint, "
                                                   "employee_id bigint, sale_amount int")
    got = deals.H.from_version_0(deals.deal_history(base, changes)).select(
        "deal_id", "employee_id", "sale_amount", "valid_from", "valid_to")
    assert {tuple(r) for r in got.collect()} == {(1, 7, 5, 0, 3), (1, 8, 5, 3, 5), (1, 8, 5, 7, None), (2, 7, None, 0, None),
                                                 (3, 1, None, 4, None)}


def test_department_trend_is_the_summary_at_every_version(spark):
    root = data_dir("odd")
    trend = catalog.department_sales_trend(spark, root).checkpoint()
    latest = deals.latest_version(spark, root)
    for version in (0, latest // 3, latest):
        want = deals.department_summary(deals.employee_totals(spark, root, version))
        got = trend.where(F.col("version") == version).drop("version")
        assert as_bag(got.collect()) == as_bag(want.collect())


def test_odd_elements_cost_no_other_monarch(spark):
    # made-up documents for the test
    houses = [7, None, {"House": "H", "Monarchs": [5, {"Name": "M"}, "text", [{"Name": "nested"}]]}, {"House": "none", "Monarchs": 3}]
    docs = [(1, "a", json.dumps([5, {"Era": "E", "Houses": houses}, "x", {"Era": "F", "Houses": {}}]))]
    rows = monarchs.monarch_rows(spark.createDataFrame(docs, "doc_id bigint, file_name string, body string"))
    assert [tuple(r) for r in rows.orderBy("mon_pos").select("era_pos", "house_pos", "mon_pos", "era", "house", "name").collect()] == [
        (1, 2, i, "E", "H", "M" if i == 1 else None) for i in range(4)]
