"""Contact batch files: a bulk load that skips whole files with bad records,
its per-file report, constraint checks, a top-ten preview and an email-domain
summary.

Fields may be quoted (``"a,b"``, ``""`` for one quote). An unquoted empty
field is NULL and a quoted empty field is ''. The target takes fields
1, 2, 3, 4, 5 and 4 again, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.numbers import is_integer_text
from stagecraft.session import new_work_path
from stagecraft.sources.files import quoted_field_count, read_csv_records, read_lines
from stagecraft.sources.tables import append_rows, declare_table, save_table

CONTACT_TABLE = ("id decimal(38,0) NOT NULL, first_name string, last_name string, "
                 "email2 string, gender string, email string")
CONTACT_COLUMNS = ["id", "first_name", "last_name", "email2", "gender", "email"]
LOAD_GLOB = "*1.csv"
PREFIX = "contacts/"
FIELDS = 6


def contact_records(spark: SparkSession, stage_root: str, glob: str | None = LOAD_GLOB) -> DataFrame:
    """Parsed records with ``file_name, line_no, line, f1..f6`` plus the
    rule flags ``id_missing``, ``id_not_integer`` and ``field_count``."""
    recs = read_csv_records(spark, stage_root, FIELDS, quoted=True, prefix=PREFIX, glob=glob)
    return (recs
            .withColumn("id_missing", F.col("f1").isNull())
            .withColumn("id_not_integer", F.col("f1").isNotNull() & (
                ~is_integer_text(F.col("f1")) | F.col("f1").try_cast("decimal(38,0)").isNull()))
            .withColumn("field_count", quoted_field_count(F.col("line")) != F.lit(FIELDS)))


def _target_rows(recs: DataFrame) -> DataFrame:
    return recs.select(F.col("f1").cast("decimal(38,0)").alias("id"),
                       F.col("f2").alias("first_name"), F.col("f3").alias("last_name"),
                       F.col("f4").alias("email2"), F.col("f5").alias("gender"),
                       F.col("f4").alias("email"))


def file_report(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """One row per file (header-only files included): ``file_name, status,
    records, rows_loaded, first_error_line``. A record errs when its id is
    missing or not an integer; one such record skips the whole file."""
    err = F.col("id_missing") | F.col("id_not_integer")
    records = lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("records"))
    errors = recs.where(err).groupBy("file_name").agg(F.min("line_no").alias("first_error_line"))
    per_file = records.join(errors, "file_name", "left")
    loaded = F.col("first_error_line").isNull()
    return per_file.select(
        "file_name", F.when(loaded, F.lit("LOADED")).otherwise(F.lit("SKIPPED")).alias("status"),
        "records", F.when(loaded, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        "first_error_line")


def accepted_rows(spark: SparkSession, stage_root: str, glob: str = LOAD_GLOB) -> DataFrame:
    """The rows the bulk load appends, as a plan: every record of each
    selected file that has no erring record, in the target's columns."""
    recs = contact_records(spark, stage_root, glob)
    err = F.col("id_missing") | F.col("id_not_integer")
    bad_files = recs.where(err).select("file_name").distinct()
    return _target_rows(recs.join(bad_files, "file_name", "left_anti"))


def bulk_load(spark: SparkSession, stage_root: str, glob: str = LOAD_GLOB,
              table_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the files chosen by ``glob`` into a declared table, skipping every
    file with a bad record. Returns ``(loaded table, per-file report)``; the
    report is written beside the table."""
    path = table_path or new_work_path(spark, "contacts")
    recs = contact_records(spark, stage_root, glob)
    lines = read_lines(spark, stage_root, glob=glob, prefix=PREFIX)
    report = save_table(file_report(lines, recs), f"{path}/load_report")
    skipped = report.where(F.col("status") == "SKIPPED").select("file_name")
    accepted = recs.join(skipped, "file_name", "left_anti")
    declare_table(spark, f"{path}/contacts", CONTACT_TABLE)
    table = append_rows(_target_rows(accepted), f"{path}/contacts", CONTACT_TABLE)
    return table, report


def constraint_violations(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every (record, broken rule) over all contact files:
    ``file_name, line_no, rule, line``."""
    recs = contact_records(spark, stage_root, glob=None)
    rules = F.array(*[F.when(F.col(r), F.lit(r)) for r in ("id_missing", "id_not_integer", "field_count")])
    return (recs.select("file_name", "line_no", "line", F.explode(F.array_compact(rules)).alias("rule"))
            .select("file_name", "line_no", "rule", "line"))


def preview_top(loaded: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` loaded contacts by numeric id, then last name, first
    name, email and gender, with ``rank_no`` 1..n."""
    order = [F.col(c).asc_nulls_last() for c in ("id", "last_name", "first_name", "email", "gender")]
    top = loaded.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      *CONTACT_COLUMNS)


def email_domains(loaded: DataFrame) -> DataFrame:
    """Per email domain (case-folded, NULL for no address or no '@'):
    ``domain, contacts, distinct_emails``."""
    email = F.lower(F.trim(F.col("email")))
    domain = F.when(F.col("email").contains("@"),
                    F.lower(F.trim(F.substring_index(F.col("email"), "@", -1))))
    return (loaded.select(domain.alias("domain"), email.alias("_email"))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("contacts"),
                                   F.count_distinct("_email").alias("distinct_emails")))
