"""Employee table: schema inference, load by column name, records as JSON
objects, and versions rebuilt from the field-level edit log (as-of state,
current state, net and tracked-column changes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from stagecraft.operators import history as H
from stagecraft.session import new_work_path
from stagecraft.sources.files import parquet_schema_rows, records_as_json
from stagecraft.sources.tables import conform, read_table, save_table, table_path

KEY = "employee_id"
# Declared target of the by-name load, in its declared order.
TARGET_COLUMNS = ["city", "country", "country_code", "dept", "education", "email", "employee_id",
                  "first_name", "job_title", "last_name", "payroll_iban", "postcode", "street_name",
                  "street_num", "time_zone", "title"]
TRACKED = ["dept", "job_title"]


def read_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def read_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_edits")


def field_types(staff: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in staff.schema.fields if f.name != KEY}


def staff_history(staff: DataFrame, edits: DataFrame) -> DataFrame:
    """Validity stretches of every employee row (see ``operators.history``)."""
    hist = H.field_updates_history(staff, KEY, edits, field_types(staff))
    return hist.select(*staff.columns, H.FROM, H.TO)


def staff_as_of(staff: DataFrame, edits: DataFrame, version: int) -> DataFrame:
    """The employee table at ``version``."""
    return H.field_updates_as_of(staff, KEY, edits, field_types(staff), version).select(*staff.columns)


def schema_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the staged employee Parquet file as rows."""
    return parquet_schema_rows(spark, table_path(tables_dir, "staff"))


def template_schema(schema_rows_df: DataFrame, names: list[str]) -> StructType:
    """Target schema for ``names`` with the types of the same-named (any
    case) inferred columns; names the files lack become strings."""
    inferred = {r["column_name"].lower(): r["data_type"] for r in schema_rows_df.collect()}
    return StructType([StructField(n, _parse_datatype_string(inferred.get(n.lower(), "string")))
                       for n in names])


def load_by_name(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Create the target from the inferred file schema, then append the
    file's rows matched to target columns by name, ignoring case."""
    target = template_schema(schema_rows(spark, tables_dir), TARGET_COLUMNS)
    path = out_path or new_work_path(spark, "staff-by-name")
    spark.createDataFrame([], target).write.mode("errorifexists").parquet(path)
    conform(read_staff(spark, tables_dir), target, by_name=True).write.mode("append").parquet(path)
    return spark.read.schema(target).parquet(path)


def records_as_objects(staff: DataFrame) -> DataFrame:
    """``employee_id, record``: each row as a JSON object, NULLs left out."""
    return staff.select(KEY, records_as_json(staff).alias("record"))


def edit_outcomes(staff: DataFrame, edits: DataFrame) -> DataFrame:
    """What each logged edit changed from and to, or why it had no effect."""
    log = edits.select("edit_id", "version", KEY, "action", "field", "new_value", "edited_at")
    return H.field_update_outcomes(staff, KEY, log, field_types(staff)).select(
        "edit_id", "version", KEY, "action", "field", "outcome", "old_value",
        F.col("value_after").alias("new_value"), "copies")


def _edited_between(staff: DataFrame, edits: DataFrame, a: int, b: int) -> tuple[DataFrame, DataFrame]:
    """Both tables, cut to the employees edited in versions (a, b]."""
    edited = edits.where(F.col("version").between(a + 1, b)).select(KEY).distinct()
    return staff.join(edited, KEY, "left_semi"), edits.join(edited, KEY, "left_semi")


def net_changes(staff: DataFrame, edits: DataFrame, a: int, b: int) -> DataFrame:
    """All-column net changes from version ``a`` to ``b``."""
    hist = staff_history(*_edited_between(staff, edits, a, b))
    cols = [c for c in staff.columns if c != KEY]
    return H.changes_between(hist, [KEY], cols, a, b, out_cols=staff.columns)


def tracked_changes(staff: DataFrame, edits: DataFrame, a: int, b: int) -> DataFrame:
    """Changes of the tracked view (employee_id, dept, job_title)."""
    hist = staff_history(*_edited_between(staff.select(KEY, *TRACKED), edits, a, b))
    return H.changes_between(hist, [KEY], TRACKED, a, b, out_cols=[KEY, *TRACKED])


def current_state(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the whole edit log into the table and write the result; the
    same input always writes the same rows."""
    staff, edits = read_staff(spark, tables_dir), read_edits(spark, tables_dir)
    latest = staff_as_of(staff, edits, H.max_version(edits))
    return save_table(latest, out_path or new_work_path(spark, "staff-current"))


def undo_versions(staff: DataFrame, edits: DataFrame, a: int, b: int, out_path: str | None = None) -> DataFrame:
    """Undo the edits of versions ``a`` to ``b``, both included, but keep all others.

    Writes the corrected table to ``out_path`` (a new work folder by default) and
    returns the employees that the repair changes, as corrected: ``restored`` is
    true for those whom only the undone edits had deleted. A value that a later
    edit has overwritten anyway makes no change.
    """
    latest, undone = H.max_version(edits), F.col("version").between(a, b)
    corrected = save_table(staff_as_of(staff, edits.where(~undone), latest),
                           out_path or new_work_path(staff.sparkSession, "staff-corrected"))
    # nobody else can differ
    touched = edits.where(undone).select(KEY).distinct()
    current = staff_as_of(*(t.join(touched, KEY, "left_semi") for t in (staff, edits)), latest)
    values = F.struct(*[F.col(f"`{c}`") for c in staff.columns])
    return (corrected.join(touched, KEY, "left_semi").join(current.select(KEY, values.alias("_now")), KEY, "left")
            .where(~F.col("_now").eqNullSafe(values))
            .select(*staff.columns, F.col("_now").isNull().alias("restored")))


# Result SQL (DuckDB dialect): the by-name load selects the declared
# target columns from the file, whose names already match.
LOAD_BY_NAME_SQL = "SELECT " + ", ".join(TARGET_COLUMNS) + " FROM staff"

# Columns of the employee table in file order.
STAFF_COLUMNS = ["employee_id", "first_name", "last_name", "title", "dept", "job_title", "email", "street_num",
                 "street_name", "city", "postcode", "country", "country_code", "time_zone", "education",
                 "payroll_iban", "hr_batch"]
_BIGINT_FIELDS = {"street_num"}


def _as_of_sql(version_sql: str) -> str:
    """Result SQL for the table at a version: base row, minus deleted
    employees, with each field's last update (by version, edit id) applied.
    Built per column from the column list."""
    def field(c: str) -> str:
        value = f"TRY_CAST(u_{c}.val.v AS BIGINT)" if c in _BIGINT_FIELDS else f"u_{c}.val.v"
        return f"CASE WHEN u_{c}.val IS NOT NULL THEN {value} ELSE s.{c} END AS {c}"

    fields = [c for c in STAFF_COLUMNS if c != KEY]
    joins = "\n".join(f"LEFT JOIN u AS u_{c} ON u_{c}.employee_id = s.employee_id AND u_{c}.f = '{c}'"
                      for c in fields)
    return f"""
WITH v AS (SELECT {version_sql} AS v),
e AS (SELECT DISTINCT employee_id, version, edit_id, action, lower(trim(field)) AS f, new_value
      FROM staff_edits, v WHERE version <= v.v),
gone AS (SELECT DISTINCT employee_id FROM e WHERE action = 'DELETE'),
u AS (SELECT employee_id, f, arg_max({{'v': new_value}}, (version, edit_id)) AS val
      FROM e WHERE action = 'UPDATE' GROUP BY employee_id, f)
SELECT s.employee_id, {", ".join(field(c) for c in fields)}
FROM staff s
{joins}
WHERE s.employee_id NOT IN (SELECT employee_id FROM gone)
"""


STAFF_AT_MIDPOINT_SQL = _as_of_sql("coalesce((SELECT max(version) FROM staff_edits), 0) // 2")
STAFF_CURRENT_SQL = _as_of_sql("coalesce((SELECT max(version) FROM staff_edits), 0)")


def _changes_sql(old_sql: str, new_sql: str, keys: list[str], columns: list[str], compare: list[str]) -> str:
    """Net changes between two states as SQL: rows only in the old state are
    DELETEs, only in the new INSERTs; rows in both with a compared column
    different give both, flagged as updates. The row id hashes the key's
    JSON text."""
    on = " AND ".join(f"o.{k} = n.{k}" for k in keys)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in compare)
    rid = "sha256(json_object(" + ", ".join(f"'{k}', {{t}}.{k}" for k in keys) + ")::VARCHAR)"
    old_cols = ", ".join(f"o.{c}" for c in columns)
    new_cols = ", ".join(f"n.{c}" for c in columns)
    both = f"o.{keys[0]} IS NOT NULL AND n.{keys[0]} IS NOT NULL"
    return f"""
WITH o AS ({old_sql}), n AS ({new_sql})
SELECT {old_cols}, 'DELETE' AS action, ({both}) AS is_update, {rid.format(t='o')} AS row_id
FROM o LEFT JOIN n ON {on} WHERE n.{keys[0]} IS NULL OR ({differs})
UNION ALL
SELECT {new_cols}, 'INSERT' AS action, ({both}) AS is_update, {rid.format(t='n')} AS row_id
FROM n LEFT JOIN o ON {on} WHERE o.{keys[0]} IS NULL OR ({differs})
"""


# Edits replayed one field at a time: each value meets the one before it.
EDIT_OUTCOMES_SQL = f"""
WITH e AS (SELECT edit_id, version, employee_id, action, lower(trim(field)) AS f, new_value, edited_at, count(*) AS copies
           FROM staff_edits GROUP BY ALL),
gone AS (SELECT employee_id, min((version, edit_id)) AS since FROM e WHERE action = 'DELETE' GROUP BY employee_id),
base AS (SELECT employee_id, x.f, x.v FROM (SELECT employee_id, unnest([{", ".join(
    f"{{'f': '{c}', 'v': CAST({c} AS VARCHAR)}}" for c in STAFF_COLUMNS if c != KEY)}]) AS x FROM staff)),
u AS (SELECT *, CASE WHEN f IN ({", ".join(f"'{c}'" for c in sorted(_BIGINT_FIELDS))})
                     THEN CAST(TRY_CAST(new_value AS BIGINT) AS VARCHAR) ELSE new_value END AS after_v
      FROM e WHERE action = 'UPDATE' AND f IN (SELECT f FROM base)),
w AS (SELECT u.*, CASE WHEN row_number() OVER o = 1 THEN base.v ELSE lag(after_v) OVER o END AS before_v
      FROM u LEFT JOIN base USING (employee_id, f)
      WINDOW o AS (PARTITION BY employee_id, u.f ORDER BY version, edit_id)),
r AS (SELECT e.*, w.edit_id IS NOT NULL AS sets, w.before_v, w.after_v,
             e.employee_id NOT IN (SELECT employee_id FROM staff) OR coalesce(gone.since < (e.version, e.edit_id), false) AS absent
      FROM e LEFT JOIN gone USING (employee_id) LEFT JOIN w ON w.edit_id = e.edit_id),
o AS (SELECT *, CASE WHEN absent THEN 'no employee' WHEN action = 'DELETE' THEN 'deleted' WHEN NOT sets THEN 'unknown field'
                     WHEN before_v IS NOT DISTINCT FROM after_v THEN 'unchanged' ELSE 'changed' END AS outcome FROM r)
SELECT edit_id, version, employee_id, action, f AS field, outcome,
       CASE WHEN outcome IN ('changed', 'unchanged') THEN before_v END AS old_value,
       CASE WHEN outcome IN ('changed', 'unchanged') THEN after_v END AS new_value, copies
FROM o
"""

_LATEST_EDIT = "coalesce((SELECT max(version) FROM staff_edits), 0)"
NET_CHANGES_SQL = _changes_sql(_as_of_sql(f"{_LATEST_EDIT} // 2"), _as_of_sql(_LATEST_EDIT), [KEY], STAFF_COLUMNS,
                               [c for c in STAFF_COLUMNS if c != KEY])
TRACKED_CHANGES_SQL = _changes_sql(
    f"SELECT {KEY}, dept, job_title FROM ({_as_of_sql('0')})",
    f"SELECT {KEY}, dept, job_title FROM ({_as_of_sql(_LATEST_EDIT)})", [KEY], [KEY, *TRACKED], TRACKED)

SCHEMA_ROWS_SQL = """
SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                                   ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns WHERE table_name = 'staff'
"""

# Each record as JSON text in column order, NULL members left out.
RECORDS_AS_OBJECTS_SQL = (
    "SELECT employee_id, '{' || concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || CAST(to_json({c}) AS VARCHAR) END"
                for c in STAFF_COLUMNS)
    + ") || '}' AS record FROM staff")
