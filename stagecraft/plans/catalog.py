"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)``,
reads the tables it needs from ``tables_dir`` and returns its result.

Jobs that write (tables, reports, archives, stream outputs) write under a
fresh folder inside the shared ``spark.checkpoint.dir`` and return the
written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import udfs
from stagecraft.operators import history as H
from stagecraft.plans import calendar, deals, icecream, milk, milk_model, monarchs, staff, wide
from stagecraft.session import new_work_path
from stagecraft.sources.tables import declare_table, read_table, table_path
from stagecraft.streaming import changes as change_stream
from stagecraft.streaming import milk as milk_stream

# ---------------------------------------------------------------- milk log


def milk_update_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.update_rules_job(spark, tables_dir)


def milk_task_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # counts the rules' output directly: one pass, no table written
    return milk.task_counts(milk.update_rules(milk.read_milk(spark, tables_dir), milk.run_time_text()))


def milk_typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.typed_readings(spark, tables_dir)


def milk_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.repeated_lines(milk.read_milk(spark, tables_dir))


def farm_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.farm_daily_energy(milk.read_milk(spark, tables_dir))


def cow_centrifuge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.cow_centrifuge_stats(milk.read_milk(spark, tables_dir))


def top_farms_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.top_farms(milk.read_milk(spark, tables_dir), 10)


def milk_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.late_readings(milk.read_milk(spark, tables_dir))


def milk_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.profile_columns(milk.read_milk(spark, tables_dir))


def farm_peak_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.peak_power(milk.read_milk(spark, tables_dir))


def approx_distinct_cows_per_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.approx_distinct_cows(milk.read_milk(spark, tables_dir))


def milk_energy_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.energy_percentiles(milk.read_milk(spark, tables_dir))


def stratified_milk_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk.stratified_sample(milk.read_milk(spark, tables_dir), 0.01, seed=42)


def fat_percentage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, accuracy = milk_model.fat_model(milk.read_milk(spark, tables_dir))
    base = new_work_path(spark, "fat-model")
    accuracy.write.parquet(f"{base}/heldout_accuracy")
    scores.write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def milk_rules_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_work_path(spark, "milk-rules-stream")
    return milk_stream.rules_incremental(spark, table_path(tables_dir, "milk_readings"), f"{base}/out",
                                         f"{base}/checkpoint")


def milk_hourly_energy_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_work_path(spark, "milk-hourly-stream")
    return milk_stream.hourly_energy(spark, table_path(tables_dir, "milk_readings"), f"{base}/out",
                                     f"{base}/checkpoint")


def farm_energy_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milk_stream.restated_energy(spark, table_path(tables_dir, "milk_readings"),
                                       new_work_path(spark, "energy-restated"))


# ------------------------------------------------------ employees and deals
# Version parameters: as-of jobs restore the midpoint of the log; change jobs
# compare the midpoint (or the start) with the latest version.


def _staff_inputs(spark: SparkSession, tables_dir: str):
    edits = staff.read_edits(spark, tables_dir)
    return staff.read_staff(spark, tables_dir), edits, H.max_version(edits)


def staff_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.schema_rows(spark, tables_dir)


def staff_load_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.load_by_name(spark, tables_dir)


def staff_records_as_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.records_as_objects(staff.read_staff(spark, tables_dir))


def staff_as_of_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, edits, latest = _staff_inputs(spark, tables_dir)
    return staff.staff_as_of(base, edits, latest // 2)


def staff_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.current_state(spark, tables_dir)


def tracked_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    edits = staff.read_edits(spark, tables_dir)
    return staff.tracked_changes(staff.load_by_name(spark, tables_dir), edits, 0, H.max_version(edits)).select(
        "employee_id", "dept", "job_title", "action", "is_update", "row_id")


def staff_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, edits, latest = _staff_inputs(spark, tables_dir)
    return staff.net_changes(base, edits, latest // 2, latest)


def staff_edit_replay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_stream.replay_staff_edits(spark, tables_dir, new_work_path(spark, "staff-replay"))


def deal_changes_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.dedup_changes(deals.read_changes(spark, tables_dir))


def deal_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.current_deals(spark, tables_dir)


def staff_deal_view_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.view_as_of(spark, tables_dir, deals.latest_version(spark, tables_dir) // 2)


def join_view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = deals.latest_version(spark, tables_dir)
    return deals.view_changes(spark, tables_dir, latest // 2, latest)


def consume_view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_stream.consume_view_changes(spark, tables_dir, new_work_path(spark, "view-feed"),
                                              closed=deals.latest_version(spark, tables_dir))


def deleted_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = new_work_path(spark, "view-audit")
    latest = deals.latest_version(spark, tables_dir)
    change_stream.consume_view_changes(spark, tables_dir, f"{job}/consumer", closed=latest, step=latest)
    return change_stream.archive_deletes(spark, f"{job}/consumer", f"{job}/archive")


def row_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = deals.latest_version(spark, tables_dir)
    return deals.reconciliation(spark, tables_dir, latest, latest // 2)


def employee_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.employee_totals(spark, tables_dir, deals.latest_version(spark, tables_dir))


def department_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.department_summary(employee_sales_totals(spark, tables_dir))


def pending_sales_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a consumer that has taken half the versions will still see change,
    per department. Looking consumes nothing."""
    job = new_work_path(spark, "view-pending")
    half = deals.latest_version(spark, tables_dir) // 2
    change_stream.consume_view_changes(spark, tables_dir, job, closed=half, step=half)
    return deals.department_impact(change_stream.pending_net_changes(spark, tables_dir, job))


def sales_table_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_work_path(spark, "sales-tables")
    return deals.reload_sales(spark, tables_dir, declare_table(spark, f"{base}/employees", deals.EMPLOYEES_SCHEMA),
                              declare_table(spark, f"{base}/sales", deals.SALES_SCHEMA))


def department_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.department_trend(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir),
                                  deals.read_deals(spark, tables_dir), deals.read_changes(spark, tables_dir))


def deal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal with the versions its values were valid for."""
    history = deals.deal_history(deals.read_deals(spark, tables_dir), deals.read_changes(spark, tables_dir))
    return H.from_version_0(history).select("deal_id", "employee_id", "sale_amount", H.FROM, H.TO)


def staff_edit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.edit_outcomes(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir))


def staff_undo_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom it changes to undo the second quarter of all versions of staff edits."""
    edits = staff.read_edits(spark, tables_dir)
    latest = H.max_version(edits)
    return staff.undo_versions(staff.read_staff(spark, tables_dir), edits, latest // 4, latest // 2)


def deal_seller_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.seller_credit(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir),
                               deals.read_deals(spark, tables_dir), deals.read_changes(spark, tables_dir))


def department_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.sales_calendar(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir),
                                deals.read_deals(spark, tables_dir), deals.read_changes(spark, tables_dir))


def deal_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.amount_quantiles(staff.read_staff(spark, tables_dir), deals.read_deals(spark, tables_dir))


# ------------------------------------------------------------ JSON documents


def monarch_bad_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monarchs.bad_docs(monarchs.read_docs(spark, tables_dir))


def monarch_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monarchs.monarch_table(spark, monarchs.read_docs(spark, tables_dir))


def generic_json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monarchs.leaves(monarchs.read_docs(spark, tables_dir))


def json_structure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monarchs.structure(monarchs.read_docs(spark, tables_dir))


def house_reign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monarchs.house_summary(monarchs.monarch_rows(monarchs.read_docs(spark, tables_dir)))


# ------------------------------------------------------- calendar and pairs


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.write_date_dimension(spark, calendar.read_range_log(spark, tables_dir))


def range_pairs_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = calendar.read_range_log(spark, tables_dir)
    return calendar.pairs_as_of(log, H.max_version(log) // 2)


def business_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = calendar.read_range_log(spark, tables_dir)
    return calendar.business_day_report(spark, log, H.max_version(log) // 2)


def schedule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = calendar.read_range_log(spark, tables_dir)
    return calendar.schedule_coverage(spark, log, H.max_version(log))


def range_date_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.date_parse_errors(calendar.read_range_log(spark, tables_dir))


# ------------------------------------------------------------- wide tables


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wide_readings")


def wide_table_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.rollup_all_but(_wide(spark, tables_dir))


def wide_rollup_three_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.rollup(_wide(spark, tables_dir), ["c1", "c2", "c3"])


def wide_star_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.star_rename(_wide(spark, tables_dir), {"c1": "rename_c1", "c2": "rename_c2"})


def generate_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.generate_like(_wide(spark, tables_dir).select("row_id"), seed=42)


def wide_column_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.column_totals(_wide(spark, tables_dir))


def times_three_sql_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = udfs.register_times_three(spark)
    return _wide(spark, tables_dir).select("row_id", "c2", F.call_function(name, F.col("c2")).alias("tripled"))


def times_three_python_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = udfs.register_times_three_python(spark)
    return _wide(spark, tables_dir).select("row_id", "c2", F.call_function(name, F.col("c2")).alias("tripled"))


# ----------------------------------------------------------------- products


def icecream_star_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return icecream.star_select(read_table(spark, tables_dir, "icecream_products"))


def icecream_price_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return icecream.coerced_insert(spark, read_table(spark, tables_dir, "icecream_products"))


# ---------------------------------------------------------------- histories


def staff_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee row with the versions it was valid for (valid_to NULL
    = current): the table behind every as-of and change job."""
    return staff.staff_history(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir))


def view_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee-sales view row with the versions it was valid for."""
    return deals.view_history(staff.read_staff(spark, tables_dir), staff.read_edits(spark, tables_dir),
                              deals.read_deals(spark, tables_dir), deals.read_changes(spark, tables_dir))
