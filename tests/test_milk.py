"""Milk log jobs: rules, typed casts, late readings, sketches, sample, model."""
# made-up readings and log rows for the tests

import math

import pytest
from pyspark.sql import functions as F

from stagecraft.plans import milk
from stagecraft.plans import milk_model

from .conftest import as_bag, data_dir, duckdb_rows

COLS = ", ".join(f"{c} string" for c in milk.MILK_COLUMNS).replace("file_row_number string", "file_row_number bigint")


def row(fat, start="2024-01-01 10:00:59", end="2024-01-01 10:45:00", kwph="10.5", n=1, task=None,
        used="1.00", minutes="9"):
    return ("f.csv", n, "2024-01-01 09:00:00", "007", fat, "FRM-1", start, end, kwph, used, minutes, task)


def test_update_rules(spark):
    df = spark.createDataFrame([
        row("3.0", n=1), row(" 2", n=2), row("n/a", n=3, task="keep"), row(None, n=4),
        row("1", n=5, kwph=None), row("1", n=6, start="2024-01-01 10:30:00", end="2024-01-01 10:00:00"),
        row("2", n=7, start="bad"),
    ], COLS)
    out = {r.file_row_number: r for r in milk.update_rules(df, "2024-05-05 12:00:00").collect()}
    whole = out[1]
    assert [whole[c] for c in milk.CENTRIFUGE_COLUMNS] == [None] * 5
    assert whole.task_used == "whole_milk_updates_3at2024-05-05 12:00:00"
    assert (out[2].centrifuge_processing_time, out[2].centrifuge_electricity_used) == ("45", "7.88")
    assert out[2].task_used == "skim_milk_updates_1or2at2024-05-05 12:00:00"
    assert out[3].task_used == "keep" and out[4].task_used is None  # no readable fat: untouched
    assert (out[5].centrifuge_processing_time, out[5].centrifuge_electricity_used) == ("45", None)
    assert (out[6].centrifuge_processing_time, out[6].centrifuge_electricity_used) == ("-30", "-5.25")
    assert (out[7].centrifuge_processing_time, out[7].centrifuge_electricity_used) == (None, None)


def test_typed_readings_quarantine(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([row("3.0", n=1), row("3.0", n=1), row("2.5", n=2), row(" 1 ", n=3, kwph=" 7.125 "),
                                row("x", n=4), row("1", n=5, start="bad"), row("2", n=6, used=""),
                                row("2", n=7, minutes="4.5")], COLS)
    monkeypatch.setattr(milk, "read_milk", lambda spark, d: df)
    out = milk.typed_readings(spark, "unused", out_path=str(tmp_path / "typed"))
    got = {r.file_row_number: r for r in out.collect()}
    assert sorted(got) == [1, 3, 6]  # the repeated row 1 counts once
    assert got[1].fat_percentage == 3 and str(got[3].centrifuge_kwph) == "7.13"
    assert got[6].centrifuge_electricity_used is None and got[3].centrifuge_processing_time == 9
    q = spark.read.parquet(str(tmp_path / "typed" / "quarantine")).collect()
    assert {r.file_row_number: r.failing_fields for r in q} == {
        2: "fat_percentage", 4: "fat_percentage", 5: "centrifuge_start_time", 7: "centrifuge_processing_time"}


def test_late_readings_match_result_sql(spark):
    d = data_dir("sf0.01")
    got = milk.late_readings(milk.read_milk(spark, d)).collect()
    assert as_bag(got) == as_bag(duckdb_rows(milk.LATE_READINGS_SQL, d))


@pytest.mark.parametrize("name", ["REPEATED_LINES_SQL", "TOP_FARMS_SQL", "COW_STATS_SQL", "FARM_DAILY_ENERGY_SQL"])
def test_jobs_match_result_sql(spark, name):
    d = data_dir("sf0.01")
    df = milk.read_milk(spark, d)
    job = {"REPEATED_LINES_SQL": milk.repeated_lines, "TOP_FARMS_SQL": milk.top_farms,
           "COW_STATS_SQL": milk.cow_centrifuge_stats, "FARM_DAILY_ENERGY_SQL": milk.farm_daily_energy}[name]
    assert as_bag(job(df).collect()) == as_bag(duckdb_rows(getattr(milk, name), d))


def test_sketches_stay_within_their_error_bounds(spark):
    df = milk.read_milk(spark, data_dir("sf0.01"))
    exact = {r.farm_code: r.n for r in df.select(F.trim("farm_code").alias("farm_code"), F.trim("cow_number").alias("c"))
             .groupBy("farm_code").agg(F.count_distinct("c").alias("n")).collect()}
    approx = {r.farm_code: r.approx_cows for r in milk.approx_distinct_cows(df).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
    values = {}
    for r in (milk.distinct_readings(df).select(F.trim("farm_code").alias("f"),
              F.col("centrifuge_kwph").try_cast("decimal(38,10)").alias("k")).where("k is not null").collect()):
        values.setdefault(r.f, []).append(float(r.k))
    for r in milk.energy_percentiles(df).collect():
        vals = sorted(values[r.farm_code])
        assert r.n == len(vals)
        for q, p in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == p]
            assert any(abs(k - q * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_sample_is_repeatable_and_close_to_the_fraction(spark):
    df = milk.read_milk(spark, data_dir("sf0.1"))
    a = milk.stratified_sample(df, 0.01, seed=7)
    b = milk.stratified_sample(df.repartition(13), 0.01, seed=7)
    assert as_bag(a.collect()) == as_bag(b.collect())
    n = milk.distinct_readings(df).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert a.groupBy("file_name", "file_row_number").count().where("count > 1").count() == 0


def test_model_accuracy_on_held_out_rows(spark):
    scores, accuracy = milk_model.fat_model(milk.read_milk(spark, data_dir("sf0.01")))
    acc = accuracy.first()
    assert acc.heldout_rows > 100 and acc.heldout_accuracy >= 0.85
    s = scores.agg(F.min("p_whole"), F.max("p_whole")).first()
    assert 0.0 <= s[0] <= s[1] <= 1.0


def test_typed_readings_match_result_sql(spark, tmp_path):
    d = data_dir("sf0.01")
    got = milk.typed_readings(spark, d, out_path=str(tmp_path / "typed"))
    assert as_bag(got.collect()) == as_bag(duckdb_rows(milk.TYPED_READINGS_SQL, d))
