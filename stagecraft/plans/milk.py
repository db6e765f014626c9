"""Centrifuge milk log: ordered update rules, typed casts with quarantine,
per-farm and per-cow statistics, late-arrival detection, sketches, a
stratified sample and a whole-milk classifier.

Every field arrives as text. Copies of a file row (same ``file_name`` and
``file_row_number``) are identical; jobs that count readings drop them first.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.dates import minutes_between, parse_timestamp
from stagecraft.functions.numbers import is_integer_text, to_decimal
from stagecraft.operators.numbering import exclusive_running_max, running_sums
from stagecraft.operators.profile import column_profile
from stagecraft.session import new_work_path
from stagecraft.sources.tables import read_table, save_table, session_table

MILK_COLUMNS = ["file_name", "file_row_number", "milking_datetime", "cow_number", "fat_percentage",
                "farm_code", "centrifuge_start_time", "centrifuge_end_time", "centrifuge_kwph",
                "centrifuge_electricity_used", "centrifuge_processing_time", "task_used"]
CENTRIFUGE_COLUMNS = ["centrifuge_start_time", "centrifuge_end_time", "centrifuge_kwph",
                      "centrifuge_electricity_used", "centrifuge_processing_time"]
# Step names stamped into task_used, followed by the run time.
WHOLE_MILK_STEP = "whole_milk_updates_3at"
SKIM_MILK_STEP = "skim_milk_updates_1or2at"
RUN_CLOCK_ZONE = "Asia/Tokyo"
ROW_KEY = ["file_name", "file_row_number"]


def read_milk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "milk_readings")


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per file row; copies of a row count once."""
    return df.dropDuplicates(ROW_KEY)


def run_time_text(now: dt.datetime | None = None) -> str:
    """The run time on the rules' clock, as ``YYYY-MM-DD HH:MM:SS``."""
    now = now or dt.datetime.now(ZoneInfo(RUN_CLOCK_ZONE))
    return now.astimezone(ZoneInfo(RUN_CLOCK_ZONE)).strftime("%Y-%m-%d %H:%M:%S")


def fat(df_fat: Column) -> Column:
    return to_decimal(F.trim(df_fat))


def minutes(start_text: Column, end_text: Column) -> Column:
    """Whole minutes from the start's minute to the end's minute."""
    return minutes_between(parse_timestamp(start_text), parse_timestamp(end_text))


def electricity(mins: Column, kwph_text: Column) -> Column:
    """minutes / 60 rounded half-up to 6 places, times kWh per hour, rounded
    half-up to 2 places."""
    hours = F.round(mins.cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)"), 6)
    # these types hold the exact product, so it is rounded once
    return F.round(hours.cast("decimal(17,6)") * to_decimal(kwph_text, 20, 10), 2).cast("decimal(38,2)")


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``_fat``, ``_minutes``, ``_kwh`` (electricity) and ``_skim``."""
    return (df.withColumn("_fat", fat(F.col("fat_percentage")))
            .withColumn("_minutes", minutes(F.col("centrifuge_start_time"), F.col("centrifuge_end_time")))
            .withColumn("_kwh", electricity(F.col("_minutes"), F.col("centrifuge_kwph")))
            .withColumn("_skim", F.col("_fat").isNotNull() & (F.col("_fat") != F.lit(3))))


def update_rules(df: DataFrame, run_time: Column | str) -> DataFrame:
    """Apply the two ordered rules in one projection.

    Rule 1 (fat = 3): blank the five centrifuge fields and stamp the step.
    Rule 2 (other fat): set processing minutes and electricity (two decimals)
    and stamp the step. Rows without a readable fat are unchanged. The rules
    touch disjoint rows, so one pass equals running them in order.
    """
    t = F.lit(run_time) if isinstance(run_time, str) else run_time
    m = with_measures(df)
    whole = F.coalesce(F.col("_fat") == F.lit(3), F.lit(False))
    skim = F.col("_skim")
    out = {c: F.when(whole, F.lit(None).cast("string")).otherwise(F.col(c)) for c in CENTRIFUGE_COLUMNS}
    out["centrifuge_processing_time"] = (
        F.when(whole, F.lit(None).cast("string"))
        .when(skim, F.col("_minutes").cast("string"))
        .otherwise(F.col("centrifuge_processing_time")))
    out["centrifuge_electricity_used"] = (
        F.when(whole, F.lit(None).cast("string"))
        .when(skim, F.col("_kwh").cast("string"))
        .otherwise(F.col("centrifuge_electricity_used")))
    out["task_used"] = (F.when(whole, F.concat(F.lit(WHOLE_MILK_STEP), t))
                        .when(skim, F.concat(F.lit(SKIM_MILK_STEP), t))
                        .otherwise(F.col("task_used")))
    return m.withColumns(out).select(*MILK_COLUMNS)


def update_rules_job(spark: SparkSession, sf_dir: str, run_time: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Apply the rules to the whole table and write the updated table."""
    updated = update_rules(read_milk(spark, sf_dir), run_time or run_time_text())
    return save_table(updated, out_path or new_work_path(spark, "milk-updated"))


def task_counts(updated: DataFrame) -> DataFrame:
    """Rows per stamped step (NULL included): ``task_used, row_count``."""
    return updated.groupBy("task_used").agg(F.count(F.lit(1)).alias("row_count"))


def _clean(c: str) -> Column:
    return F.nullif(F.trim(F.col(c)), F.lit(""))


def typed_readings(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed, de-duplicated readings; rows with a value that does not parse
    go to a quarantine table naming the failing fields."""
    df = distinct_readings(read_milk(spark, sf_dir))
    text = {c: _clean(c) for c in MILK_COLUMNS if c not in ROW_KEY}
    fat_num = to_decimal(text["fat_percentage"])
    kwph = to_decimal(text["centrifuge_kwph"])
    used = to_decimal(text["centrifuge_electricity_used"])
    typed = {
        "milking_at": parse_timestamp(text["milking_datetime"]).cast("timestamp"),
        "cow_number": text["cow_number"],
        "fat_percentage": F.when(fat_num == F.floor(fat_num), fat_num.try_cast("int")),
        "farm_code": text["farm_code"],
        "centrifuge_start": parse_timestamp(text["centrifuge_start_time"]).cast("timestamp"),
        "centrifuge_end": parse_timestamp(text["centrifuge_end_time"]).cast("timestamp"),
        "centrifuge_kwph": F.round(kwph, 2).try_cast("decimal(10,2)"),
        "centrifuge_electricity_used": F.round(used, 2).try_cast("decimal(10,2)"),
        "centrifuge_processing_time": F.when(is_integer_text(text["centrifuge_processing_time"]),
                                             text["centrifuge_processing_time"].try_cast("int")),
        "task_used": text["task_used"],
    }
    source = {"milking_at": "milking_datetime", "fat_percentage": "fat_percentage",
              "centrifuge_start": "centrifuge_start_time", "centrifuge_end": "centrifuge_end_time",
              "centrifuge_kwph": "centrifuge_kwph",
              "centrifuge_electricity_used": "centrifuge_electricity_used",
              "centrifuge_processing_time": "centrifuge_processing_time"}
    failed = F.array_compact(F.array(*[
        F.when(text[src].isNotNull() & typed[name].isNull(), F.lit(src)) for name, src in source.items()]))
    # one pass: typed values, the raw row for quarantine, and the failing
    # fields; materialized once because both outputs read it
    rows = df.select(*ROW_KEY, *[v.alias(k) for k, v in typed.items()], failed.alias("_failed"),
                     F.struct(*[F.col(c) for c in MILK_COLUMNS]).alias("_raw")).checkpoint(eager=True)
    base = out_path or new_work_path(spark, "milk-typed")
    (rows.where(F.size("_failed") > 0)
     .select("_raw.*", F.array_join("_failed", ",").alias("failing_fields"))
     .write.mode("errorifexists").parquet(f"{base}/quarantine"))
    return save_table(rows.where(F.size("_failed") == 0).drop("_failed", "_raw"), f"{base}/readings")


def repeated_lines(df: DataFrame) -> DataFrame:
    """File rows loaded more than once: ``file_name, file_row_number, copies``."""
    return (df.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def farm_daily_energy(df: DataFrame) -> DataFrame:
    """Per farm and milking date: readings, skim readings, skim-rule minutes
    and energy."""
    m = with_measures(distinct_readings(df))
    skim = F.col("_skim")
    return (m.groupBy(F.trim("farm_code").alias("farm_code"),
                      F.to_date(parse_timestamp(F.col("milking_datetime"))).alias("milking_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(skim, F.lit(1))).alias("skim_readings"),
                 F.sum(F.when(skim, F.col("_minutes"))).cast("bigint").alias("processing_minutes"),
                 F.sum(F.when(skim, F.col("_kwh"))).cast("decimal(38,2)").alias("electricity_kwh")))


def cow_centrifuge_stats(df: DataFrame) -> DataFrame:
    """Per farm and cow: readings, mean and max skim-rule minutes."""
    m = with_measures(distinct_readings(df))
    mins = F.when(F.col("_skim"), F.col("_minutes"))
    return (m.groupBy(F.trim("farm_code").alias("farm_code"), F.trim("cow_number").alias("cow_number"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(mins).cast("double").alias("avg_minutes"),
                 F.max(mins).cast("bigint").alias("max_minutes")))


def top_farms(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` farms with most readings: ``rank_no, farm_code, readings``."""
    counts = (distinct_readings(df).select(F.trim("farm_code").alias("farm_code"))
              .where(F.col("farm_code").isNotNull())
              .groupBy("farm_code").agg(F.count(F.lit(1)).alias("readings")))
    order = [F.col("readings").desc(), F.col("farm_code").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "farm_code", "readings")


def late_readings(df: DataFrame, hours: int = 48) -> DataFrame:
    """Readings milked more than ``hours`` before the latest reading of all
    files that sort before their own file (file name order is arrival order)."""
    rows = distinct_readings(df).select(*ROW_KEY, parse_timestamp(F.col("milking_datetime")).alias("milking_at"))
    per_file = rows.groupBy("file_name").agg(F.max("milking_at").alias("_fmax"))
    latest = exclusive_running_max(per_file, "file_name", "_fmax", "_latest").select("file_name", "_latest")
    joined = rows.join(latest, "file_name")
    late = joined.where(F.col("milking_at").isNotNull() & F.col("_latest").isNotNull()
                        & (F.col("milking_at") < F.col("_latest") - F.expr(f"INTERVAL {hours} HOURS")))
    return late.select(*ROW_KEY, F.col("milking_at").cast("timestamp").alias("milking_at"),
                       F.timestamp_diff("HOUR", F.col("milking_at"), F.col("_latest")).alias("hours_late"))


def profile_columns(df: DataFrame, name: str = "milk_loaded") -> DataFrame:
    """Hold the raw log as the session table ``name`` and profile its columns by
    position. The table stays for further looks at it."""
    session_table(df.select(*MILK_COLUMNS), name)
    return column_profile(df.sparkSession.table(name))


def peak_power(df: DataFrame) -> DataFrame:
    """Per farm: its skim centrifuge runs, the highest load of runs at the same
    time, when it was first reached, and how many ran then.

    Starts add a run's power and ends take it away. Events of one second are
    summed first, then running sums over time give the load from each second on.
    """
    start, end = (parse_timestamp(F.col(f"centrifuge_{edge}_time")) for edge in ("start", "end"))
    runs = (distinct_readings(df)
            .select(F.trim("farm_code").alias("farm_code"), start.alias("_start"), end.alias("_end"),
                    F.round(to_decimal(F.col("centrifuge_kwph")), 2).cast("decimal(38,2)").alias("load"))
            .where((fat(F.col("fat_percentage")) != 3) & F.col("load").isNotNull() & (F.col("_end") > F.col("_start"))))
    event = lambda at, load, running, started: F.struct(
        at.alias("at"), load.alias("load"), F.lit(running).alias("running"), F.lit(started).alias("started"))
    events = runs.select("farm_code", F.inline(F.array(
        event(F.col("_start"), F.col("load"), 1, 1), event(F.col("_end"), -F.col("load"), -1, 0))))
    moments = events.groupBy("farm_code", "at").agg(*[F.sum(c).alias(c) for c in ("load", "running", "started")])
    loads = running_sums(moments, "farm_code", "at", ["load", "running"])
    peak = F.min(F.when(F.col("running") > 0, F.struct((-F.col("load")).alias("less"), "at", "running")))
    return loads.groupBy("farm_code").agg(F.sum("started").cast("bigint").alias("runs"), peak.alias("peak")).select(
        "farm_code", "runs", (-F.col("peak.less")).cast("decimal(38,2)").alias("peak_load"),
        F.col("peak.at").cast("timestamp").alias("peak_at"), F.col("peak.running").cast("bigint").alias("running"))


def approx_distinct_cows(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per farm, a HyperLogLog++ estimate of distinct cows (partial sketches
    merge across tasks, so a hot farm costs no more than others)."""
    return (df.select(F.trim("farm_code").alias("farm_code"), F.trim("cow_number").alias("cow"))
            .groupBy("farm_code").agg(F.approx_count_distinct("cow", rsd).alias("approx_cows")))


def energy_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per farm: exact count and approximate median / 95th percentile of kWh
    per hour, from mergeable quantile summaries."""
    kw = (distinct_readings(df)
          .select(F.trim("farm_code").alias("farm_code"), to_decimal(F.col("centrifuge_kwph")).alias("kwph"))
          .where(F.col("kwph").isNotNull()))
    return kw.groupBy("farm_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("kwph", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("kwph", 0.95, accuracy).cast("double").alias("p95"))


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct reading with probability ``fraction``, decided by a
    seeded hash of its row key: repeatable under any partitioning, and
    copies of a row share the decision, so copies are dropped after the
    sample, on 1% of the data."""
    u = (F.xxhash64(F.lit(seed), "file_name", "file_row_number").bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    kept = df.where(u < F.lit(fraction)).select(*ROW_KEY, "farm_code")
    return kept.dropDuplicates(ROW_KEY)


# Result SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs above return; the tests compare the jobs with it.

REPEATED_LINES_SQL = """
SELECT file_name, file_row_number, count(*) AS copies
FROM milk_readings GROUP BY file_name, file_row_number HAVING count(*) > 1
"""

TOP_FARMS_SQL = """
WITH r AS (SELECT DISTINCT file_name, file_row_number, trim(farm_code) AS farm_code FROM milk_readings),
c AS (SELECT farm_code, count(*) AS readings FROM r WHERE farm_code IS NOT NULL GROUP BY farm_code)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, farm_code) AS INTEGER) AS rank_no, farm_code, readings
FROM c ORDER BY readings DESC, farm_code LIMIT 10
"""

COW_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM milk_readings),
m AS (
  SELECT trim(farm_code) AS farm_code, trim(cow_number) AS cow_number,
         TRY_CAST(trim(fat_percentage) AS DECIMAL(38,10)) AS fat,
         date_diff('minute',
                   date_trunc('minute', try_strptime(centrifuge_start_time, '%Y-%m-%d %H:%M:%S')),
                   date_trunc('minute', try_strptime(centrifuge_end_time, '%Y-%m-%d %H:%M:%S'))) AS minutes
  FROM r)
SELECT farm_code, cow_number, count(*) AS readings,
       avg(CASE WHEN fat <> 3 THEN minutes END)::DOUBLE AS avg_minutes,
       max(CASE WHEN fat <> 3 THEN minutes END)::BIGINT AS max_minutes
FROM m GROUP BY farm_code, cow_number
"""

LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT file_name, file_row_number,
                  try_strptime(milking_datetime, '%Y-%m-%d %H:%M:%S') AS milking_at FROM milk_readings),
f AS (SELECT file_name, max(milking_at) AS m FROM r GROUP BY file_name),
l AS (SELECT file_name, max(m) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS latest FROM f)
SELECT r.file_name, r.file_row_number, r.milking_at,
       CAST(floor(epoch(l.latest - r.milking_at) / 3600) AS BIGINT) AS hours_late
FROM r JOIN l USING (file_name)
WHERE r.milking_at IS NOT NULL AND l.latest IS NOT NULL AND r.milking_at < l.latest - INTERVAL 48 HOUR
"""

FARM_DAILY_ENERGY_SQL = """
WITH r AS (SELECT DISTINCT * FROM milk_readings),
m AS (
  SELECT trim(farm_code) AS farm_code,
         CAST(try_strptime(milking_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS milking_date,
         TRY_CAST(trim(fat_percentage) AS DECIMAL(38,10)) AS fat,
         date_diff('minute',
                   date_trunc('minute', try_strptime(centrifuge_start_time, '%Y-%m-%d %H:%M:%S')),
                   date_trunc('minute', try_strptime(centrifuge_end_time, '%Y-%m-%d %H:%M:%S'))) AS minutes,
         TRY_CAST(centrifuge_kwph AS DECIMAL(24,8)) AS kwph, file_name, file_row_number
  FROM r),
e AS (
  -- hours to 6 places, halves away from zero, in whole micro-hours: exact
  SELECT *, fat IS NOT NULL AND fat <> 3 AS skim,
         round(CAST(sign(minutes) * ((abs(minutes) * 2000000 + 60) // 120) AS DECIMAL(18,0)) * kwph
               * CAST(0.000001 AS DECIMAL(7,6)), 2) AS kwh
  FROM m)
SELECT farm_code, milking_date, count(*) AS readings, count(*) FILTER (WHERE skim) AS skim_readings,
       CAST(sum(minutes) FILTER (WHERE skim) AS BIGINT) AS processing_minutes,
       CAST(sum(kwh) FILTER (WHERE skim) AS DECIMAL(38,2)) AS electricity_kwh
FROM e GROUP BY farm_code, milking_date
"""

# Profiled column by column, each by its place in the table.
COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT CAST({place} AS INTEGER) AS position, '{name}' AS column_name,
       count(*) FILTER (WHERE {name} IS NULL) AS nulls, count(DISTINCT {name}) AS distinct_values,
       CAST(max(length(CAST({name} AS VARCHAR))) AS INTEGER) AS max_length,
       (SELECT CAST({name} AS VARCHAR) FROM milk_readings WHERE {name} IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM milk_readings WHERE {name} IS NOT NULL GROUP BY {name}
                 ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM milk_readings""" for place, name in enumerate(MILK_COLUMNS, start=1))

PEAK_POWER_SQL = """
WITH r AS (SELECT DISTINCT * FROM milk_readings),
runs AS (
  SELECT trim(farm_code) AS farm_code, try_strptime(centrifuge_start_time, '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(centrifuge_end_time, '%Y-%m-%d %H:%M:%S') AS e,
         CAST(round(TRY_CAST(centrifuge_kwph AS DECIMAL(24,8)), 2) AS DECIMAL(38,2)) AS kw
  FROM r WHERE TRY_CAST(trim(fat_percentage) AS DECIMAL(38,10)) <> 3),
ok AS (SELECT * FROM runs WHERE e > s AND kw IS NOT NULL),
events AS (SELECT farm_code, s AS moment, kw, 1 AS n FROM ok UNION ALL SELECT farm_code, e, -kw, -1 FROM ok),
moments AS (SELECT farm_code, moment, sum(kw) AS kw, sum(n) AS n FROM events GROUP BY farm_code, moment),
loads AS (SELECT farm_code, moment, sum(kw) OVER w AS load, sum(n) OVER w AS running
          FROM moments WINDOW w AS (PARTITION BY farm_code ORDER BY moment)),
best AS (SELECT *, row_number() OVER (PARTITION BY farm_code ORDER BY load DESC, moment) AS place
         FROM loads WHERE running > 0),
counts AS (SELECT farm_code, count(*) AS runs FROM ok GROUP BY farm_code)
SELECT b.farm_code, c.runs, CAST(b.load AS DECIMAL(38,2)) AS peak_load, b.moment AS peak_at, CAST(b.running AS BIGINT) AS running
FROM best b JOIN counts c ON b.farm_code IS NOT DISTINCT FROM c.farm_code WHERE b.place = 1
"""

# Readings of the daily energy, each late or on time.
RESTATED_ENERGY_SQL = FARM_DAILY_ENERGY_SQL.split("SELECT farm_code, milking_date, count(*)")[0].rstrip() + f""",
late AS ({LATE_READINGS_SQL}),
j AS (SELECT e.*, late.file_name IS NOT NULL AS late FROM e LEFT JOIN late USING (file_name, file_row_number))
SELECT farm_code, milking_date, count(*) AS readings, count(*) FILTER (WHERE late) AS late_readings,
       CAST(sum(kwh) FILTER (WHERE skim AND NOT late) AS DECIMAL(38,2)) AS on_time_kwh,
       CAST(sum(kwh) FILTER (WHERE skim AND late) AS DECIMAL(38,2)) AS late_kwh,
       CAST(sum(kwh) FILTER (WHERE skim) AS DECIMAL(38,2)) AS electricity_kwh
FROM j GROUP BY farm_code, milking_date
"""

_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_DEC = "TRY_CAST({c} AS DECIMAL(38,10))"
_TEXT_FIELDS = [c for c in MILK_COLUMNS if c not in ROW_KEY]
TYPED_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM milk_readings),
t AS (SELECT file_name, file_row_number, {", ".join(f"nullif(trim({c}), '') AS {c}" for c in _TEXT_FIELDS)} FROM r),
p AS (SELECT *,
        {_TS.format(c='milking_datetime')} AS milking_at,
        CASE WHEN {_DEC.format(c='fat_percentage')} = floor({_DEC.format(c='fat_percentage')})
             THEN TRY_CAST({_DEC.format(c='fat_percentage')} AS INTEGER) END AS fat,
        {_TS.format(c='centrifuge_start_time')} AS cs, {_TS.format(c='centrifuge_end_time')} AS ce,
        TRY_CAST(round({_DEC.format(c='centrifuge_kwph')}, 2) AS DECIMAL(10,2)) AS kwph,
        TRY_CAST(round({_DEC.format(c='centrifuge_electricity_used')}, 2) AS DECIMAL(10,2)) AS used,
        CASE WHEN regexp_full_match(centrifuge_processing_time, '[+-]?[0-9]+')
             THEN TRY_CAST(centrifuge_processing_time AS INTEGER) END AS minutes
      FROM t)
SELECT file_name, file_row_number, milking_at, cow_number, fat AS fat_percentage, farm_code,
       cs AS centrifuge_start, ce AS centrifuge_end, kwph AS centrifuge_kwph, used AS centrifuge_electricity_used,
       minutes AS centrifuge_processing_time, task_used
FROM p
WHERE NOT ((milking_datetime IS NOT NULL AND milking_at IS NULL) OR (fat_percentage IS NOT NULL AND fat IS NULL)
        OR (centrifuge_start_time IS NOT NULL AND cs IS NULL) OR (centrifuge_end_time IS NOT NULL AND ce IS NULL)
        OR (centrifuge_kwph IS NOT NULL AND kwph IS NULL)
        OR (centrifuge_electricity_used IS NOT NULL AND used IS NULL)
        OR (centrifuge_processing_time IS NOT NULL AND minutes IS NULL))
"""
