"""Versioned tables rebuilt from change logs, against a sequential replay."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from stagecraft.operators import history as H
from stagecraft.plans import deals as D
from stagecraft.plans import staff as S

from .conftest import as_bag, data_dir

STAFF_DDL = "employee_id bigint, first_name string, last_name string, dept string, street_num bigint, job_title string"
EDIT_DDL = ("edit_id bigint, version bigint, employee_id bigint, action string, field string, "
            "new_value string, edited_at timestamp")
T = dt.datetime(2024, 1, 1)

# made-up employees, edits and deals for the tests
STAFF = [(1, "Ann", "Lee", "Ops", 10, "Dev"), (2, "Bob", None, "Ops", None, None), (3, "Cy", "Dee", "IT", 5, "Lead")]
EDITS = [
    (1, 1, 1, "UPDATE", " Dept ", "Sales", T), (1, 1, 1, "UPDATE", " Dept ", "Sales", T),  # replayed row
    (2, 1, 2, "UPDATE", "STREET_NUM", "12", T), (3, 2, 2, "UPDATE", "street_num", "n/a", T),
    (4, 2, 3, "DELETE", None, None, T), (5, 3, 3, "UPDATE", "dept", "HR", T),  # edit after delete
    (6, 3, 9, "UPDATE", "dept", "HR", T),  # employee never existed
    (7, 3, 1, "UPDATE", "nickname", "A", T),  # unknown field
    (8, 4, 1, "UPDATE", "dept", "Ops", T), (9, 4, 1, "UPDATE", "last_name", None, T),
    (11, 5, 2, "UPDATE", "dept", "IT", T), (10, 5, 2, "UPDATE", "dept", "QA", T),  # edit_id order
    (12, 5, 1, "UPDATE", "Job_Title", "Dev", T),  # set to the value it has
]


def replay_staff(staff, edits, v):
    state = {r[0]: list(r) for r in staff}
    cols = {"first_name": 1, "last_name": 2, "dept": 3, "street_num": 4, "job_title": 5}
    for e in sorted(set(edits), key=lambda e: (e[1], e[0])):
        if e[1] > v or e[2] not in state:
            continue
        if e[3] == "DELETE":
            del state[e[2]]
            continue
        f = (e[4] or "").strip().lower()
        if f in cols:
            val = e[5]
            if f == "street_num":
                val = int(val) if val is not None and val.lstrip("-").isdigit() else None
            state[e[2]][cols[f]] = val
    return [tuple(r) for r in state.values()]


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(STAFF, STAFF_DDL), spark.createDataFrame(EDITS, EDIT_DDL)


@pytest.mark.parametrize("v", [0, 1, 2, 3, 4, 5, 99])
def test_staff_as_of_matches_replay(tables, v):
    staff, edits = tables
    got = S.staff_as_of(staff, edits, v).collect()
    assert as_bag(got) == as_bag(replay_staff(STAFF, EDITS, v))


def diff(old, new, compare_idx):
    o, n = {r[0]: r for r in old}, {r[0]: r for r in new}
    out = []
    for k in o.keys() | n.keys():
        if k in o and k in n:
            if any(o[k][i] != n[k][i] for i in compare_idx):
                out += [(*o[k], "DELETE", True), (*n[k], "INSERT", True)]
        elif k in o:
            out.append((*o[k], "DELETE", False))
        else:
            out.append((*n[k], "INSERT", False))
    return out


@pytest.mark.parametrize("a,b", [(0, 5), (1, 4), (2, 3), (3, 3)])
def test_net_changes_match_snapshot_diff_and_apply_back(tables, a, b):
    staff, edits = tables
    got = S.net_changes(staff, edits, a, b)
    rows = [tuple(r)[:-1] for r in got.collect()]
    want = diff(replay_staff(STAFF, EDITS, a), replay_staff(STAFF, EDITS, b), range(1, 6))
    assert as_bag(rows) == as_bag(want)
    ids = {r.employee_id: r.row_id for r in got.collect()}
    assert len(set(ids.values())) == len(ids)
    # law: the old state minus DELETE rows plus INSERT rows is the new state
    old = {r[0]: r for r in replay_staff(STAFF, EDITS, a)}
    for r in rows:
        if r[6] == "DELETE":
            old.pop(r[0])
    for r in rows:
        if r[6] == "INSERT":
            old[r[0]] = r[:6]
    assert as_bag(old.values()) == as_bag(replay_staff(STAFF, EDITS, b))


def test_tracked_changes_ignore_other_columns_and_reverts(tables):
    staff, edits = tables
    got = sorted((r.employee_id, r.dept, r.action, r.is_update) for r in S.tracked_changes(staff, edits, 0, 4).collect())
    # employee 1: dept Ops -> Sales -> Ops is no change; last_name change is untracked
    assert got == [(3, "IT", "DELETE", False)]


DEAL_DDL = "deal_id bigint, employee_id bigint, sale_amount decimal(10,2)"
CHANGE_DDL = ("change_id bigint, version bigint, action string, deal_id bigint, employee_id bigint, "
              "sale_amount decimal(10,2), changed_at timestamp")


def random_log(seed, n_deals=8, n_changes=60, versions=12):
    rnd = random.Random(seed)
    deals = [(d, rnd.choice([1, 2, 3, 4]), decimal.Decimal(rnd.choice(["1.50", "2.00", "3.25"]))) for d in range(1, n_deals)]
    log = []
    for cid in range(1, n_changes):
        act = rnd.choice(["INSERT", "UPDATE", "DELETE"])
        d = rnd.randint(1, n_deals + 3)
        emp = None if act == "DELETE" else rnd.choice([1, 2, 3, 5])
        amt = None if act == "DELETE" else rnd.choice([None, decimal.Decimal("4.00"), decimal.Decimal("1.50")])
        log.append((cid, rnd.randint(1, versions), act, d, emp, amt, T))
    log += log[:3]  # replayed rows
    return deals, log


def replay_deals(deals, log, v):
    state = {d: (e, a) for d, e, a in deals}
    for c in sorted(set(log), key=lambda c: (c[1], c[0])):
        if c[1] > v:
            continue
        if c[2] == "INSERT":
            state[c[3]] = (c[4], c[5])
        elif c[2] == "UPDATE" and c[3] in state:
            state[c[3]] = (c[4], c[5])
        elif c[2] == "DELETE":
            state.pop(c[3], None)
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deals_and_view_match_replay(spark, tables, seed):
    staff, edits = tables
    deals_rows, log = random_log(seed)
    deals, changes = spark.createDataFrame(deals_rows, DEAL_DDL), spark.createDataFrame(log, CHANGE_DDL)
    hist = D.view_history(staff, edits, deals, changes)

    def view(v):
        st = {r[0]: r for r in replay_staff(STAFF, EDITS, v)}
        out = []
        for d, (e, a) in replay_deals(deals_rows, log, v).items():
            if e in st:
                name = None if st[e][1] is None or st[e][2] is None else f"{st[e][1]} {st[e][2]}"
                out.append((e, d, name, st[e][3], a))
        return out

    for v in range(0, 14):
        got = D.deals_as_of(deals, changes, v).collect()
        assert as_bag(got) == as_bag([(d, e, a) for d, (e, a) in replay_deals(deals_rows, log, v).items()])
        assert as_bag(H.as_of(hist, v).select(*D.VIEW_COLUMNS).collect()) == as_bag(view(v))
    feed = D.view_change_feed(hist).collect()
    partial = D.view_change_feed_between(staff, edits, deals, changes, 4, 9).collect()
    assert as_bag(partial) == as_bag([r for r in feed if 4 < r.version <= 9])
    for v in range(1, 14):
        old, new = {(r[0], r[1]): r for r in view(v - 1)}, {(r[0], r[1]): r for r in view(v)}
        want = []
        for k in old.keys() | new.keys():
            if k in old and k in new:
                if old[k][2:] != new[k][2:]:
                    want += [(*old[k], "DELETE", True), (*new[k], "INSERT", True)]
            elif k in old:
                want.append((*old[k], "DELETE", False))
            else:
                want.append((*new[k], "INSERT", False))
        got_v = [tuple(r)[:7] for r in feed if r.version == v]
        assert as_bag(got_v) == as_bag(want), v


def test_versions_past_the_log_equal_the_latest(spark):
    staff = S.read_staff(spark, data_dir("sf0.001"))
    edits = S.read_edits(spark, data_dir("sf0.001"))
    latest = H.max_version(edits)
    a = S.staff_as_of(staff, edits, latest).collect()
    b = S.staff_as_of(staff, edits, latest + 50).collect()
    assert as_bag(a) == as_bag(b)
    assert as_bag(S.staff_as_of(staff, edits, 0).collect()) == as_bag(staff.collect())


def test_as_of_matches_result_sql(spark):
    from .conftest import duckdb_rows
    d = data_dir("sf0.01")
    staff, edits = S.read_staff(spark, d), S.read_edits(spark, d)
    latest = H.max_version(edits)
    assert as_bag(S.staff_as_of(staff, edits, latest // 2).collect()) == as_bag(duckdb_rows(S.STAFF_AT_MIDPOINT_SQL, d))
    assert as_bag(S.staff_as_of(staff, edits, latest).collect()) == as_bag(duckdb_rows(S.STAFF_CURRENT_SQL, d))


def test_deal_and_view_jobs_match_result_sql(spark):
    from .conftest import duckdb_rows
    d = data_dir("sf0.01")
    deals, changes = D.read_deals(spark, d), D.read_changes(spark, d)
    assert as_bag(D.deals_as_of(deals, changes, H.max_version(changes)).collect()) == as_bag(
        duckdb_rows(D.DEALS_CURRENT_SQL, d))
    latest = D.latest_version(spark, d)
    assert as_bag(D.view_as_of(spark, d, latest // 2).collect()) == as_bag(duckdb_rows(D.VIEW_AT_MIDPOINT_SQL, d))
    totals = D.employee_totals(spark, d, latest)
    assert as_bag(totals.collect()) == as_bag(duckdb_rows(D.EMPLOYEE_TOTALS_SQL, d))
    assert as_bag(D.department_summary(totals).collect()) == as_bag(duckdb_rows(D.DEPARTMENT_SUMMARY_SQL, d))


def test_change_jobs_match_result_sql(spark):
    from .conftest import duckdb_rows
    d = data_dir("sf0.01")
    staff, edits = S.read_staff(spark, d), S.read_edits(spark, d)
    latest = H.max_version(edits)
    assert as_bag(S.net_changes(staff, edits, latest // 2, latest).collect()) == as_bag(
        duckdb_rows(S.NET_CHANGES_SQL, d))
    tracked = S.tracked_changes(staff, edits, 0, latest).select(
        "employee_id", "dept", "job_title", "action", "is_update", "row_id")
    assert as_bag(tracked.collect()) == as_bag(duckdb_rows(S.TRACKED_CHANGES_SQL, d))
    both = D.latest_version(spark, d)
    assert as_bag(D.view_changes(spark, d, both // 2, both).collect()) == as_bag(duckdb_rows(D.VIEW_CHANGES_SQL, d))


def test_reloaded_sales_keep_every_deal(spark):
    d = data_dir("sf0.001")
    latest = D.latest_version(spark, d)
    before = (spark.createDataFrame([(1, "old", "old")], D.EMPLOYEES_SCHEMA),
              spark.createDataFrame([(1, 1, "old", "old", None, None)], D.SALES_SCHEMA))
    sales = D.reload_sales(spark, d, *before)
    assert sales.schema.simpleString() == spark.createDataFrame([], D.SALES_SCHEMA).schema.simpleString()
    assert sales.where("loaded_at IS NULL").count() == 0
    deals = D.deals_as_of(D.read_deals(spark, d), D.read_changes(spark, d), latest)
    assert as_bag(sales.select("deal_id", "employee_id", "sale_amount").collect()) == as_bag(deals.collect())
    employees = D.employees_as_of(S.read_staff(spark, d), S.read_edits(spark, d), latest)
    known = sales.join(employees, sales.employee_id == employees.id, "left_semi")
    view = D.view_as_of(spark, d, latest)
    assert as_bag(known.select("employee_id", *D.VIEW_COLUMNS[1:]).collect()) == as_bag(view.collect())
    unknown = sales.join(employees, sales.employee_id == employees.id, "left_anti").select("name", "department")
    assert {tuple(r) for r in unknown.collect()} == {("Unknown", None)}
    again = D.reload_sales(spark, d, employees, sales)
    assert as_bag(again.drop("loaded_at").collect()) == as_bag(sales.drop("loaded_at").collect())


def test_department_impact_counts_both_sides(spark):
    rows = [("A", 5, "DELETE"), ("B", 7, "INSERT"), ("B", None, "INSERT"), (None, 1, "DELETE")]
    changes = spark.createDataFrame(rows, "department string, sale_amount int, action string").withColumn(
        "sale_amount", F.col("sale_amount").cast("decimal(10,2)"))
    assert as_bag(D.department_impact(changes).collect()) == as_bag(
        [("A", 1, 0, -5), ("B", 0, 2, 7), (None, 1, 0, -1)])


def test_amount_quantiles_of_a_department(spark):
    staff = spark.createDataFrame([(1, "Ops"), (2, "IT"), (3, None)], "employee_id bigint, dept string")
    sold = [(1, i) for i in range(1, 101)] + [(1, None), (2, None), (3, 5), (9, 7)]  # 9 is no employee
    deals = spark.createDataFrame(sold, "employee_id bigint, sale_amount int").withColumn(
        "sale_amount", F.col("sale_amount").cast("decimal(10,2)"))
    assert as_bag(D.amount_quantiles(staff, deals).collect()) == as_bag(
        [("Ops", 100, 50, 90, 99), ("IT", 0, None, None, None), (None, 1, 5, 5, 5)])


def test_reconciliation_counts_match_the_jobs_they_sum_up(spark):
    d = data_dir("sf0.001")
    v = D.latest_version(spark, d)
    got = {r.source: r.row_count for r in D.reconciliation(spark, d, v, v // 2).collect()}
    assert got["staff table"] == S.staff_as_of(S.read_staff(spark, d), S.read_edits(spark, d), v).count()
    assert got["sales table"] == D.deals_as_of(D.read_deals(spark, d), D.read_changes(spark, d), v).count()
    assert got["view"] == D.view_as_of(spark, d, v).count()
    assert got["pending changes"] == D.view_changes(spark, d, v // 2, v).count()


STAFF_ROWS = "employee_id bigint, first_name string, dept string, street_num bigint"
STAFF_LOG = "edit_id bigint, version bigint, employee_id bigint, action string, field string, new_value string"


def edited(rows, log):
    """The staff table after a log, applied row by row."""
    now = {r[0]: dict(zip(("employee_id", "first_name", "dept", "street_num"), r)) for r in rows}
    for _, _, key, action, field, value in sorted(set(log), key=lambda r: (r[1], r[0])):
        if action == "DELETE":
            now.pop(key, None)
        elif key in now:
            now[key][field] = int(value) if field == "street_num" and value is not None else value
    return {key: tuple(row.values()) for key, row in now.items()}


def made_staff_log(versions=12, people=9, seed=1):
    rnd = random.Random(seed)
    log = []
    for edit in range(60):
        field = rnd.choice(["dept", "first_name", "street_num"])
        value = rnd.choice([None, "1", "2"] if field == "street_num" else [None, "x", "X ", "y"])
        row = (edit, 1 + edit * versions // 60, rnd.randrange(people + 1), "UPDATE", field, value)
        log += [row[:3] + ("DELETE", None, None)] if rnd.random() < 0.08 else [row] * rnd.choice([1, 1, 2])
    return log


@pytest.mark.parametrize("seed", [1, 2])
def test_undone_versions_keep_later_edits(spark, tmp_path, seed):
    people = [(i, f"n{i}", "x" if i % 2 else None, i) for i in range(9)]
    log = made_staff_log(seed=seed)
    staff, edits = spark.createDataFrame(people, STAFF_ROWS), spark.createDataFrame(log, STAFF_LOG)
    now = edited(people, log)
    for a, b in ((3, 6), (1, 12), (40, 50)):
        fixed = edited(people, [r for r in log if not a <= r[1] <= b])
        path = str(tmp_path / f"{a}-{b}")
        got = {r.employee_id: tuple(r) for r in S.undo_versions(staff, edits, a, b, path).collect()}
        assert got == {k: (*row, k not in now) for k, row in fixed.items() if now.get(k) != row}
        assert {r.employee_id: tuple(r) for r in spark.read.parquet(path).collect()} == fixed


def test_deals_are_credited_to_who_sold_them(spark):
    people, log = [(i, f"n{i}", f"d{i}", i) for i in range(9)], made_staff_log(seed=3)
    rnd = random.Random(4)
    sold = [(d, rnd.randrange(11), decimal.Decimal(d)) for d in range(12)]
    changes = [(n, 1 + n // 6, rnd.randrange(16), rnd.choice(["INSERT", "UPDATE", "DELETE"]), rnd.randrange(11), decimal.Decimal(n)) for n in range(80)]
    dept = [{k: row[2] for k, row in edited(people, [r for r in log if r[1] <= v]).items()} for v in range(15)]
    now, entered = {d: (e, m) for d, e, m in sold}, {d: (0, e) for d, e, _ in sold}
    for v in range(1, 15):
        for _, at, deal, action, employee, amount in changes:
            if at == v and action == "DELETE":
                now.pop(deal, None)
            elif at == v and (action == "INSERT" or deal in now):
                now[deal] = (employee, amount)
        # only what is there after all changes of a version counts
        entered = {d: entered.get(d, (v, now[d][0])) for d in now}
    got = D.seller_credit(spark.createDataFrame(people, STAFF_ROWS), spark.createDataFrame(log, STAFF_LOG),
                          spark.createDataFrame(sold, "deal_id bigint, employee_id bigint, sale_amount decimal(10,2)"),
                          spark.createDataFrame(changes, "change_id bigint, version bigint, deal_id bigint, action string, "
                                                         "employee_id bigint, sale_amount decimal(10,2)"))
    assert {tuple(r) for r in got.collect()} == {
        (d, v, seller, dept[v].get(seller), holder, dept[14].get(holder), amount)
        for d, (holder, amount) in now.items() for v, seller in [entered[d]]}


def test_sales_by_month_and_business_day(spark):
    at = dt.datetime
    staff = spark.createDataFrame([(1, "A", "a", "x"), (2, "B", "b", None), (3, "C", "c", "idle")], "employee_id bigint, first_name string, last_name string, dept string")
    edits = spark.createDataFrame([], STAFF_LOG)
    deals = spark.createDataFrame(
        [(1, 1, decimal.Decimal("10.01"), at(2023, 11, 30, 23, 59)), (2, 1, None, at(2023, 11, 1)), (3, 2, decimal.Decimal("-5"), at(2024, 2, 29)),
         (4, 9, decimal.Decimal("7"), at(2020, 1, 1))], "deal_id bigint, employee_id bigint, sale_amount decimal(10,2), booked_at timestamp")
    changes = spark.createDataFrame(
        [(1, 1, 5, "INSERT", 1, decimal.Decimal("1"), at(2024, 5, 5)), (2, 1, 5, "INSERT", 1, decimal.Decimal("2.10"), at(2024, 1, 5)),
         (3, 2, 5, "UPDATE", 1, decimal.Decimal("2.20"), at(2024, 6, 5)), (4, 2, 3, "INSERT", 2, decimal.Decimal("-5"), at(2024, 7, 1))],
        "change_id bigint, version bigint, deal_id bigint, action string, employee_id bigint, sale_amount decimal(10,2), changed_at timestamp")
    got = {(r.department, r.month.isoformat()[:7]): tuple(str(x) for x in r[2:]) for r in D.sales_calendar(staff, edits, deals, changes).collect()}
    # deal 4 has no employee, and department idle no deal
    assert got == {
        ("x", "2023-11"): ("22", "2", "10.01", "0.46", "10.01"), ("x", "2023-12"): ("21", "0", "0.00", "0.00", "10.01"),
        ("x", "2024-01"): ("23", "1", "2.20", "0.10", "2.20"), ("x", "2024-02"): ("21", "0", "0.00", "0.00", "2.20"),
        (None, "2023-11"): ("22", "0", "0.00", "0.00", "0.00"), (None, "2023-12"): ("21", "0", "0.00", "0.00", "0.00"),
        (None, "2024-01"): ("23", "0", "0.00", "0.00", "0.00"), (None, "2024-02"): ("21", "1", "-5.00", "-0.24", "-5.00")}
    assert D.sales_calendar(staff, edits, deals.limit(0), changes.limit(0)).count() == 0
