"""Milk readings as a stream: the update rules applied once per row, an hourly
per-farm energy rollup over milking time with a watermark, and daily totals that
late readings correct.

The first two read a table's Parquet files as they arrive and write through the
file sink, whose commit log together with the checkpoint gives exactly-once
output across restarts. ``trigger(availableNow=True)`` drains what is there
and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.dates import parse_timestamp
from stagecraft.operators.numbering import exclusive_running_max
from stagecraft.plans.milk import (MILK_COLUMNS, ROW_KEY, RUN_CLOCK_ZONE, distinct_readings, update_rules,
                                   with_measures)
from stagecraft.sources.tables import stream_table


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, path, max_files)


def batch_clock() -> F.Column:
    """The micro-batch time on the rules' clock, as ``YYYY-MM-DD HH:MM:SS``."""
    # the batch instant as session-zone wall clock, moved to the rules' zone
    local = F.current_timestamp().cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(None, F.lit(RUN_CLOCK_ZONE), local), "yyyy-MM-dd HH:mm:ss")


def rules_incremental(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Apply the milk update rules to every new row once; returns the output
    table after draining all available input."""
    stream = update_rules(_source(spark, source, max_files).select(*MILK_COLUMNS), batch_clock())
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(out_path))
    query.awaitTermination()
    return spark.read.parquet(out_path)


def hourly_energy(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                  lateness: str = "48 hours", max_files: int | None = None) -> DataFrame:
    """Hourly skim-rule minutes and energy per farm, by milking time.

    Readings older than the watermark (latest milking time seen minus
    ``lateness``) are dropped; a window is written once the watermark passes
    its end. Copies of a file row count once.
    """
    src = _source(spark, source, max_files).select(*MILK_COLUMNS)
    rows = (with_measures(src)
            .withColumn("milking_at", parse_timestamp(F.col("milking_datetime")).cast("timestamp"))
            .where(F.col("milking_at").isNotNull())
            .withWatermark("milking_at", lateness)
            .dropDuplicatesWithinWatermark(ROW_KEY))
    skim = F.col("_skim")
    agg = (rows.groupBy(F.window("milking_at", "1 hour"), F.trim("farm_code").alias("farm_code"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count(F.when(skim, F.lit(1))).alias("skim_readings"),
                F.sum(F.when(skim, F.col("_minutes"))).cast("bigint").alias("processing_minutes"),
                F.sum(F.when(skim, F.col("_kwh"))).cast("decimal(38,2)").alias("electricity_kwh"))
           .select("farm_code", F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                   "readings", "skim_readings", "processing_minutes", "electricity_kwh"))
    query = (agg.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(out_path))
    query.awaitTermination()
    return spark.read.parquet(out_path)


DAY = ["farm_code", "milking_date"]
TOTALS = ["readings", "late_readings", "on_time_rows", "late_rows", "on_time_kwh", "late_kwh"]
READING_SCHEMA = ("file_name string, file_row_number bigint, milking_at timestamp_ntz, farm_code string, "
                  "milking_date date, kwh decimal(38,2), batch bigint")


def _contributions(rows: DataFrame, hours: int, sign: int = 1) -> DataFrame:
    """What readings add to their day's totals (or take away), each judged late
    or not by ``_latest``, the latest milking time of earlier files."""
    late = F.coalesce(F.col("milking_at") < F.col("_latest") - F.expr(f"INTERVAL {hours} HOURS"), F.lit(False))
    known = F.col("kwh").isNotNull()
    value = {"readings": F.lit(1), "late_readings": late.cast("int"), "on_time_rows": (known & ~late).cast("int"),
             "late_rows": (known & late).cast("int"), "on_time_kwh": F.when(known & ~late, F.col("kwh")),
             "late_kwh": F.when(known & late, F.col("kwh"))}
    return rows.groupBy(*DAY).agg(*[F.sum(sign * F.coalesce(v, F.lit(0))).cast(
        "decimal(38,2)" if name.endswith("kwh") else "bigint").alias(name) for name, v in value.items()])


def restated_energy(spark: SparkSession, source: str, job_dir: str, hours: int = 48,
                    max_files: int | None = None) -> DataFrame:
    """Skim-rule energy per farm and day, kept current as milk files arrive.

    A reading is late if it was milked more than ``hours`` before the latest
    reading of all files that sort before its own. Nothing is dropped: each batch
    adds its new readings to totals already written, and where a file arrives out
    of order, readings of later files that it makes late are moved. Copies of a
    file row count once, in whichever batch they come. A batch that is run again
    overwrites what it wrote before.

    Returns ``farm_code, milking_date, readings, late_readings, on_time_kwh,
    late_kwh, electricity_kwh``; a sum over nothing is NULL.
    """
    readings, latest, totals = (f"{job_dir}/{name}" for name in ("readings", "latest", "totals"))

    def restate(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = with_measures(distinct_readings(batch)).select(
            *ROW_KEY, parse_timestamp(F.col("milking_datetime")).alias("milking_at"),
            F.trim("farm_code").alias("farm_code"),
            F.to_date(parse_timestamp(F.col("milking_datetime"))).alias("milking_date"),
            F.when(F.col("_skim"), F.col("_kwh")).alias("kwh"))
        if batch_id:
            held = session.read.schema(READING_SCHEMA).parquet(readings).where(F.col("batch") < batch_id).drop("batch")
            new = new.join(held.select(*ROW_KEY), ROW_KEY, "left_anti")
        new.write.mode("overwrite").parquet(f"{readings}/batch={batch_id}")
        new = session.read.schema(READING_SCHEMA).parquet(f"{readings}/batch={batch_id}").drop("batch")
        newest = new.groupBy("file_name").agg(F.max("milking_at").alias("newest"))
        if batch_id:
            before = session.read.parquet(f"{latest}/b{batch_id - 1}")
            newest = newest.unionByName(before.select("file_name", "newest")).groupBy("file_name").agg(
                F.max("newest").alias("newest"))
        exclusive_running_max(newest, "file_name", "newest", "_latest").write.mode("overwrite").parquet(
            f"{latest}/b{batch_id}")
        now = session.read.parquet(f"{latest}/b{batch_id}").select("file_name", "_latest")
        parts = [_contributions(new.join(now, "file_name"), hours)]
        if batch_id:
            moved = (now.join(before.select("file_name", F.col("_latest").alias("_was")), "file_name")
                     .where(~F.col("_latest").eqNullSafe(F.col("_was"))))
            again = held.join(moved, "file_name")
            parts += [session.read.parquet(f"{totals}/b{batch_id - 1}"), _contributions(again, hours),
                      _contributions(again.drop("_latest").withColumnRenamed("_was", "_latest"), hours, sign=-1)]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        (whole.groupBy(*DAY).agg(*[F.sum(c).cast(whole.schema[c].dataType).alias(c) for c in TOTALS])
         .write.mode("overwrite").parquet(f"{totals}/b{batch_id}"))
        session.range(batch_id, batch_id + 1, 1, 1).toDF("done").write.mode("overwrite").parquet(
            f"{job_dir}/done/b{batch_id}")

    query = (_source(spark, source, max_files).select(*MILK_COLUMNS).writeStream.foreachBatch(restate)
             .option("checkpointLocation", f"{job_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    last = spark.read.schema("done bigint").parquet(f"{job_dir}/done/b*").agg(F.max("done")).first()[0]
    table = spark.read.parquet(f"{totals}/b{last}")
    on_time, late = (F.when(F.col(f"{kind}_rows") > 0, F.col(f"{kind}_kwh")) for kind in ("on_time", "late"))
    both = F.when(F.col("on_time_rows") + F.col("late_rows") > 0, F.col("on_time_kwh") + F.col("late_kwh"))
    return table.select(*DAY, "readings", "late_readings", on_time.alias("on_time_kwh"), late.alias("late_kwh"),
                        both.cast("decimal(38,2)").alias("electricity_kwh"))
