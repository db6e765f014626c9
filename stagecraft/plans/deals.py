"""Deals and the employee-sales join view, at any version of both tables.

Deals change through an INSERT / UPDATE / DELETE log; employees through the
field edit log. A single version needs each log's last rows only. For changes
both tables become histories, and the view's history is their overlap join on
employee_id: net changes between two versions and the per-version change feed
are filters and joins over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.dates import weekdays_between
from stagecraft.operators import history as H
from stagecraft.operators import mutate as M
from stagecraft.operators.numbering import global_row_number
from stagecraft.plans import staff as S
from stagecraft.session import new_work_path
from stagecraft.sources.tables import read_table, save_table

DEAL_KEY = "deal_id"
DEAL_VALUES = ["employee_id", "sale_amount"]
VIEW_KEYS = ["id", "deal_id"]
VIEW_VALUES = ["name", "department", "sale_amount"]
VIEW_COLUMNS = ["id", "deal_id", "name", "department", "sale_amount"]
#: What the view takes from the employee table; edits of other columns don't touch it.
EMPLOYEE_COLUMNS = [S.KEY, "first_name", "last_name", "dept"]
EMPLOYEES_SCHEMA = "id bigint, name string, department string"
SALES_SCHEMA = ("deal_id bigint, employee_id bigint, name string, department string, sale_amount decimal(10,2), "
                "loaded_at timestamp")
#: Stands in for employees that the employee table lacks.
UNKNOWN_NAME = "Unknown"


def read_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deals")


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deal_changes")


def dedup_changes(changes: DataFrame) -> DataFrame:
    """Drop replayed rows (identical in every column, NULLs equal)."""
    return changes.distinct()


def deal_history(deals: DataFrame, changes: DataFrame) -> DataFrame:
    log = changes.select(DEAL_KEY, "version", "change_id", "action", *DEAL_VALUES)
    return H.upsert_log_history(deals.select(DEAL_KEY, *DEAL_VALUES), DEAL_KEY, DEAL_VALUES, log, "change_id")


def deals_as_of(deals: DataFrame, changes: DataFrame, version: int) -> DataFrame:
    return H.upsert_log_as_of(deals, DEAL_KEY, DEAL_VALUES, changes, "change_id", version)


def view_history(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame) -> DataFrame:
    """History of ``id, deal_id, name, department, sale_amount``: the join of
    employees and deals on employee_id, valid where both rows are."""
    return _join_view(S.staff_history(staff.select(*EMPLOYEE_COLUMNS), edits), deal_history(deals, changes))


def _join_view(staff_hist: DataFrame, deal_hist: DataFrame) -> DataFrame:
    sh = staff_hist.select(*EMPLOYEE_COLUMNS, H.FROM, H.TO)
    return H.join_histories(
        sh, deal_hist, F.col(f"l.{S.KEY}") == F.col("r.employee_id"),
        [F.col(f"l.{S.KEY}").alias("id"), F.col(f"r.{DEAL_KEY}").alias(DEAL_KEY),
         F.concat(F.col("l.first_name"), F.lit(" "), F.col("l.last_name")).alias("name"),
         F.col("l.dept").alias("department"), F.col("r.sale_amount").alias("sale_amount")])


def _tables(spark: SparkSession, tables_dir: str):
    return (S.read_staff(spark, tables_dir), S.read_edits(spark, tables_dir),
            read_deals(spark, tables_dir), read_changes(spark, tables_dir))


def employees_as_of(staff: DataFrame, edits: DataFrame, version: int) -> DataFrame:
    """``id, name, department`` of every employee at ``version``."""
    rows = S.staff_as_of(staff.select(S.KEY, "first_name", "last_name", "dept"), edits, version)
    return rows.select(F.col(S.KEY).alias("id"), F.concat("first_name", F.lit(" "), "last_name").alias("name"),
                       F.col("dept").alias("department"))


def seller_credit(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Each current deal with the employee and department that sold it.

    A deal was sold at the version since which it has always been there
    (``entered_in``), to whoever held it then; its holder may have changed since,
    and so may either employee's department. A department is NULL if the employee
    is absent at that version or has none.
    """
    in_order = Window.partitionBy(DEAL_KEY).orderBy(H.FROM)
    # a stretch that doesn't begin where the one before ended follows an absence
    entered = F.when(~F.col(H.FROM).eqNullSafe(F.lag(H.TO).over(in_order)), F.col(H.FROM))
    held = H.from_version_0(deal_history(deals, changes)).withColumn("_entered", entered)
    first, last = F.struct("_entered", S.KEY), F.struct("_open", S.KEY, "sale_amount")
    sold = held.withColumn("_open", F.col(H.TO).isNull()).groupBy(DEAL_KEY).agg(
        F.max_by(first, F.col("_entered")).alias("_first"), F.max_by(last, F.col(H.FROM)).alias("_last")).where("_last._open").select(
        DEAL_KEY, F.col("_first._entered").alias("entered_in"), F.col(f"_first.{S.KEY}").alias("seller_id"),
        F.col(f"_last.{S.KEY}").alias("holder_id"), "_last.sale_amount")
    departments = H.materialize(S.staff_history(staff.select(S.KEY, "dept"), edits))
    then = departments.select(F.col(S.KEY).alias("seller_id"), F.col("dept").alias("seller_department"), H.FROM, H.TO)
    now = departments.where(F.col(H.TO).isNull()).select(F.col(S.KEY).alias("holder_id"), F.col("dept").alias("holder_department"))
    valid = (then[H.FROM] <= sold["entered_in"]) & (then[H.TO].isNull() | (then[H.TO] > sold["entered_in"]))
    return (sold.join(then, (sold["seller_id"] == then["seller_id"]) & valid, "left").drop(then["seller_id"])
            .join(now, "holder_id", "left")
            .select(DEAL_KEY, "entered_in", "seller_id", "seller_department", "holder_id", "holder_department", "sale_amount"))


def sales_calendar(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Each department's current deals month by month, beside the month's business
    days (Monday to Friday), its sales for each of them and for the year so far.

    A deal belongs to the day it was booked, or else to that of its last INSERT.
    Every department has a row for every month from the first deal's to the last's.
    """
    latest = max(H.max_version(edits), H.max_version(changes))
    inserted = changes.where("action = 'INSERT'").groupBy(DEAL_KEY).agg(
        F.max_by("changed_at", F.struct("version", "change_id")).alias("_inserted"))
    day = F.to_date(F.coalesce("booked_at", "_inserted"))
    monthly = H.materialize(
        deals_as_of(deals, changes, latest).withColumnRenamed(S.KEY, "id")
        .join(employees_as_of(staff, edits, latest), "id")
        .join(deals.select(DEAL_KEY, "booked_at"), DEAL_KEY, "left").join(inserted, DEAL_KEY, "left")
        .groupBy("department", F.trunc(day, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("deals"), F.sum(F.coalesce("sale_amount", F.lit(0).cast("decimal(10,2)"))).alias("total")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    # months without sales add rows of nothing
    every = monthly.select("department").distinct().select(
        "department", months.alias("month"), F.lit(0).cast("bigint").alias("deals"), F.lit(0).cast("decimal(20,2)").alias("total"))
    rows = monthly.unionByName(every).groupBy("department", "month").agg(F.sum("deals").alias("deals"), F.sum("total").alias("total"))
    business_days = weekdays_between(F.col("month"), F.last_day("month")).cast("int")
    so_far = F.sum("total").over(Window.partitionBy("department", F.year("month")).orderBy("month"))
    return rows.select(
        "department", "month", business_days.alias("business_days"), "deals", F.col("total").cast("decimal(38,2)").alias("total_amount"),
        F.round(F.col("total").cast("decimal(24,2)") / business_days, 2).cast("decimal(38,2)").alias("per_business_day"),
        so_far.cast("decimal(38,2)").alias("year_to_date"))


def view_as_of(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    staff, edits, deals, changes = _tables(spark, tables_dir)
    sold = deals_as_of(deals, changes, version).withColumnRenamed(S.KEY, "id")
    return employees_as_of(staff, edits, version).join(sold, "id").select(*VIEW_COLUMNS)


def latest_version(spark: SparkSession, tables_dir: str) -> int:
    """Largest version over both logs."""
    return max(H.max_version(S.read_edits(spark, tables_dir)), H.max_version(read_changes(spark, tables_dir)))


def _view_touched(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame,
                  lo: int, hi: int) -> DataFrame:
    """The view's history, limited to deals that may change in versions (lo, hi].

    A view row changes only at a version where its employee or its deal has a
    log row. So base tables and logs are first cut to the deals changed then,
    the deals that ever belonged to an employee edited then, and the employees
    of all these. Histories are built from what is left: work grows with what
    changed, not with the tables.
    """
    in_window = F.col("version").between(lo + 1, hi)
    edited = edits.where(in_window).select(S.KEY).distinct()
    touched = H.materialize(
        changes.where(in_window).select(DEAL_KEY)
        .unionByName(deals.join(edited, S.KEY, "left_semi").select(DEAL_KEY))
        .unionByName(changes.join(edited, S.KEY, "left_semi").select(DEAL_KEY)).distinct())
    deals, changes = (df.join(touched, DEAL_KEY, "left_semi") for df in (deals, changes))
    sellers = H.materialize(deals.select(S.KEY).unionByName(changes.select(S.KEY)).distinct())
    staff, edits = (df.join(sellers, S.KEY, "left_semi") for df in (staff, edits))
    return view_history(staff, edits, deals, changes)


def view_changes(spark: SparkSession, tables_dir: str, a: int, b: int) -> DataFrame:
    """Net changes of the view from version ``a`` to ``b``."""
    return net_view_changes(*_tables(spark, tables_dir), a, b)


def net_view_changes(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame,
                     a: int, b: int) -> DataFrame:
    hist = _view_touched(staff, edits, deals, changes, a, b)
    return H.changes_between(hist, VIEW_KEYS, VIEW_VALUES, a, b, out_cols=VIEW_COLUMNS).select(
        *VIEW_COLUMNS, "action", "is_update", "row_id")


def view_change_feed(hist: DataFrame, reuse: bool = True) -> DataFrame:
    """Changes of every version v against v - 1, with ``version``."""
    return H.change_feed(hist, VIEW_KEYS, VIEW_VALUES, out_cols=VIEW_COLUMNS, reuse=reuse).select(
        *VIEW_COLUMNS, "action", "is_update", "row_id", "version")


def view_change_feed_between(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame,
                             lo: int, hi: int) -> DataFrame:
    """The view's change feed for versions in (lo, hi] only."""
    return view_change_feed(_view_touched(staff, edits, deals, changes, lo, hi)).where(
        F.col("version").between(lo + 1, hi))


def archive_rows(feed: DataFrame, deleted_at) -> DataFrame:
    """Archive rows for the DELETE changes of a feed: amounts rounded half
    away from zero to whole numbers, stamped with ``deleted_at``."""
    stamp = deleted_at if isinstance(deleted_at, F.Column) else F.lit(deleted_at).cast("timestamp")
    return feed.where(F.col("action") == "DELETE").select(
        "id", "deal_id", "name", "department",
        F.round(F.col("sale_amount"), 0).cast("decimal(38,0)").alias("sale_amount"),
        "row_id", "action", "is_update", "version", stamp.alias("deleted_at"))


def current_deals(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Upsert the whole change log into the deals and write the result."""
    deals, changes = read_deals(spark, tables_dir), read_changes(spark, tables_dir)
    latest = deals_as_of(deals, changes, H.max_version(changes))
    return save_table(latest, out_path or new_work_path(spark, "deals-current"))


def employee_totals(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    """Per employee of the view at ``version``: deals and exact total.

    Deals are totalled before they meet the employees, so one who sold a third
    of them is one row in the join."""
    staff, edits, deals, changes = _tables(spark, tables_dir)
    sold = deals_as_of(deals, changes, version).groupBy(F.col(S.KEY).alias("id")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("sale_amount").alias("amount"))
    return employees_as_of(staff, edits, version).join(sold, "id").groupBy("id", "name", "department").agg(
        F.sum("deals").alias("deals"), F.sum("amount").cast("decimal(38,2)").alias("total_amount"))


def department_summary(totals: DataFrame) -> DataFrame:
    """Per department of :func:`employee_totals`: distinct employees, deals and exact total."""
    return totals.groupBy("department").agg(
        F.count_distinct("id").alias("employees"), F.sum("deals").alias("deals"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))


def department_trend(staff: DataFrame, edits: DataFrame, deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales per department at version 0 and at every logged version.

    Rows that come and go are signed changes. Those of the view are the products
    of an employee's and a deal's, at the later of both versions, so sums over them
    give every version's totals in one pass. An employee's deals are summed
    per version before they meet the employee, however many there are.
    """
    spark = staff.sparkSession
    amount = F.col("sign") * F.col("sale_amount")
    sold = H.signed(deal_history(deals, changes)).groupBy(S.KEY, F.col("version").alias("_sold")).agg(
        F.sum("sign").alias("deals"), F.sum(amount).alias("amount"),
        F.sum(F.when(F.col("sale_amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"))
    people = H.signed(S.staff_history(staff.select(S.KEY, "dept"), edits))
    sums = ["deals", "amount", "priced"]
    total = lambda rows, *keys: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c in [*sums, "employees"]])
    moved = total(people.join(sold, S.KEY).select(
        S.KEY, F.col("dept").alias("department"), F.greatest("version", "_sold").alias("version"),
        *[(F.col("sign") * F.col(c)).alias(c) for c in sums]), S.KEY, "department", "version")
    # an employee counts from the first deal in a department to the last
    has = F.sum("deals").over(Window.partitionBy("department", S.KEY).orderBy("version"))
    counted = moved.withColumn("_has", has).withColumn(
        "employees", (F.col("_has") > 0).cast("int") - (F.col("_has") > F.col("deals")).cast("int"))
    steps = total(counted, "department", "version")
    versions = edits.select("version").union(changes.select("version")).where("version > 0").union(
        spark.range(1).select(F.lit(0).cast("bigint"))).distinct()
    numbered = H.materialize(global_row_number(versions, [F.col("version")], "_no"))
    # totals hold until the department's next change: list them for each version
    so_far = Window.partitionBy("department").orderBy("_no")
    until = F.coalesce(F.lead("_no").over(so_far) - 1, F.lit(numbered.count()))
    held = steps.join(numbered, "version").select(
        "department", F.sequence("_no", until).alias("_for"),
        *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ["employees", *sums]])
    held = held.select("*", F.explode("_for").alias("_no"))
    return held.where("deals > 0").join(numbered, "_no").select(
        "version", "department", "employees", "deals",
        F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(38,2)").alias("total_amount"))


def department_impact(changes: DataFrame) -> DataFrame:
    """What view changes do to each department: rows that go and come, and by
    how much its sales change. NULL amounts count as 0."""
    comes = F.col("action") == "INSERT"
    amount = F.coalesce("sale_amount", F.lit(0).cast("decimal(10,2)"))
    return changes.groupBy("department").agg(
        F.count_if(~comes).alias("removed"), F.count_if(comes).alias("added"),
        F.sum(F.when(comes, amount).otherwise(-amount)).cast("decimal(38,2)").alias("amount_change"))


def reload_sales(spark: SparkSession, tables_dir: str, employees: DataFrame, sales: DataFrame,
                 out_path: str | None = None) -> DataFrame:
    """Empty the ``employees`` and ``sales`` tables, load both from the current
    staff and deals, and return the new sales table.

    A row entered by hand stands for employees that are missing or unknown, so
    no deal drops out. ``loaded_at`` takes its default, the time of loading.
    Both tables are written anew below ``out_path``; the old ones stay as they are.
    """
    staff, edits, deals, changes = _tables(spark, tables_dir)
    base, latest = out_path or new_work_path(spark, "sales-reload"), latest_version(spark, tables_dir)
    loaded = M.truncate(employees).unionByName(employees_as_of(staff, edits, latest))
    employees = save_table(M.insert_values(loaded, [(UNKNOWN_NAME,)], ["name"]), f"{base}/employees")
    # one row for each id, also if the staff table repeats some
    known = (employees.where(F.col("id").isNotNull()).groupBy(F.col("id").alias(S.KEY))
             .agg(F.min(F.struct("name", "department")).alias("_of")))
    rows = deals_as_of(deals, changes, latest).join(known, S.KEY, "left").select(
        DEAL_KEY, S.KEY, F.when(F.col("_of").isNull(), F.lit(UNKNOWN_NAME)).otherwise(F.col("_of.name")).alias("name"),
        F.col("_of.department").alias("department"), "sale_amount")
    filled = M.with_defaults(rows, sales.schema, {"loaded_at": F.current_timestamp()})
    return save_table(M.truncate(sales).unionByName(filled), f"{base}/sales")


def amount_quantiles(staff: DataFrame, deals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per department of the selling employee: exact count and approximate
    50th / 90th / 99th percentile of non-NULL deal amounts (a department
    whose amounts are all NULL has n = 0 and NULL percentiles)."""
    joined = deals.select(S.KEY, "sale_amount").join(staff.select(S.KEY, "dept"), S.KEY)
    return joined.groupBy("dept").agg(
        F.count("sale_amount").alias("n"),
        *[F.percentile_approx("sale_amount", q, accuracy).cast("decimal(10,2)").alias(name)
          for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def reconciliation(spark: SparkSession, tables_dir: str, v: int, c: int) -> DataFrame:
    """Labelled counts at version ``v`` after consuming versions 1..``c``:
    employees, deals, view rows, pending changes (net changes c -> v) and
    archived deletes."""
    staff, edits, deals, changes = _tables(spark, tables_dir)
    # each history is read by several counts: compute each once
    sh = H.materialize(S.staff_history(staff.select(*EMPLOYEE_COLUMNS), edits))
    dh = H.materialize(deal_history(deals, changes))
    hist = H.materialize(_join_view(sh, dh))
    feed = view_change_feed(hist, reuse=False)
    parts = [
        (H.as_of(sh, v), "staff table"),
        (H.as_of(dh, v), "sales table"),
        (H.as_of(hist, v), "view"),
        (H.changes_between(hist, VIEW_KEYS, VIEW_VALUES, c, v, reuse=False), "pending changes"),
        (feed.where((F.col("action") == "DELETE") & (F.col("version") <= c)), "deleted table"),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("source", F.lit(label))
              for df, label in parts]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out.select("row_count", "source")


# Result SQL (DuckDB dialect) for the log clean-up job.
DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM deal_changes"


def _deals_as_of_sql(version_sql: str) -> str:
    """Deals at a version: each (deal, version) reduced to its net effect,
    conditional updates resolved by the presence before them."""
    return f"""
WITH v AS (SELECT {version_sql} AS v),
c AS (SELECT DISTINCT deal_changes.* FROM deal_changes, v WHERE version <= v.v),
net AS (SELECT deal_id, version,
               arg_max(action, change_id) FILTER (WHERE action <> 'UPDATE') AS last_set,
               arg_max({{'e': employee_id, 'a': sale_amount}}, change_id) AS vals
        FROM c GROUP BY deal_id, version),
seq AS (SELECT net.*, coalesce(last_value(CASE WHEN last_set IS NOT NULL THEN last_set = 'INSERT' END IGNORE NULLS)
                                   OVER (PARTITION BY net.deal_id ORDER BY version
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                               d.deal_id IS NOT NULL) AS was_present
        FROM net LEFT JOIN deals d ON d.deal_id = net.deal_id),
fin AS (SELECT deal_id, arg_max({{'p': coalesce(last_set = 'INSERT', true), 'v': vals}}, version) AS st
        FROM seq WHERE last_set IS NOT NULL OR was_present GROUP BY deal_id)
SELECT deal_id, st.v.e AS employee_id, st.v.a AS sale_amount FROM fin WHERE st.p
UNION ALL
SELECT deal_id, employee_id, sale_amount FROM deals WHERE deal_id NOT IN (SELECT deal_id FROM c)
"""


def _view_sql(version_sql: str) -> str:
    return f"""
SELECT s.employee_id AS id, d.deal_id, s.first_name || ' ' || s.last_name AS name, s.dept AS department,
       d.sale_amount
FROM ({S._as_of_sql(version_sql)}) s JOIN ({_deals_as_of_sql(version_sql)}) d ON d.employee_id = s.employee_id
"""


_LATEST = ("greatest(coalesce((SELECT max(version) FROM staff_edits), 0), "
           "coalesce((SELECT max(version) FROM deal_changes), 0))")
DEALS_CURRENT_SQL = _deals_as_of_sql("coalesce((SELECT max(version) FROM deal_changes), 0)")
VIEW_AT_MIDPOINT_SQL = _view_sql(f"{_LATEST} // 2")
EMPLOYEE_TOTALS_SQL = f"""
SELECT id, name, department, count(*) AS deals, CAST(sum(sale_amount) AS DECIMAL(38,2)) AS total_amount
FROM ({_view_sql(_LATEST)}) GROUP BY id, name, department
"""
DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, count(DISTINCT id) AS employees, count(*) AS deals,
       CAST(sum(sale_amount) AS DECIMAL(38,2)) AS total_amount
FROM ({_view_sql(_LATEST)}) GROUP BY department
"""
VIEW_CHANGES_SQL = S._changes_sql(_view_sql(f"{_LATEST} // 2"), _view_sql(_LATEST), VIEW_KEYS, VIEW_COLUMNS,
                                  VIEW_VALUES)
PENDING_IMPACT_SQL = f"""
SELECT department, count(*) FILTER (WHERE action = 'DELETE') AS removed,
       count(*) FILTER (WHERE action = 'INSERT') AS added,
       CAST(sum(coalesce(sale_amount, 0) * CASE action WHEN 'INSERT' THEN 1 ELSE -1 END) AS DECIMAL(38,2))
           AS amount_change
FROM ({VIEW_CHANGES_SQL}) GROUP BY department
"""
