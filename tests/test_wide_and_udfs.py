"""Wide tables, star select, products, numbering helpers and scalar UDFs."""

import random

import pytest
from pyspark.sql import functions as F

from stagecraft.functions.udfs import register_times_three, register_times_three_python
from stagecraft.operators.numbering import exclusive_running_max, global_row_number
from stagecraft.operators.reshape import select_star
from stagecraft.plans import deals, icecream, staff, wide
from stagecraft.sources.tables import read_table

from .conftest import as_bag, data_dir, duckdb_rows


def test_rollup_sums_past_64_bits(spark):
    big = 2 ** 62
    rows = [(1, 1, None, big), (2, 1, None, big), (3, 1, None, big), (4, 2, 0, None), (5, None, 0, 5)]
    df = spark.createDataFrame(rows, "row_id bigint, c1 bigint, c2 bigint, c100 bigint")
    got = {tuple(r.group_values): r.sum_c100 for r in wide.rollup_all_but(df, exclude=("c100",)).collect()}
    assert got == {(1, None): 3 * big, (2, 0): None, (None, 0): 5}
    totals = wide.column_totals(df).first()
    assert totals.row_count == 5 and int(totals.column_totals[2]) == 3 * big + 5


def test_select_star_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_star(df, exclude=["b"], rename={"c": "z"}).columns == ["a", "z"]
    with pytest.raises(ValueError):
        select_star(df, exclude=["nope"])
    with pytest.raises(ValueError):
        select_star(df, rename={"nope": "x"})


def test_times_three_in_sql_and_python_take_each_others_place(spark):
    for register in (register_times_three_python, register_times_three, register_times_three_python):
        assert spark.sql(f"SELECT {register(spark)}(CAST(7 AS BIGINT)) AS n").first().n == 21


def test_times_three_functions(spark):
    df = spark.range(1, 501).select(F.col("id").alias("i")).union(spark.createDataFrame([(None,)], "i bigint"))
    sql_name, py_name = register_times_three(spark), register_times_three_python(spark, "times_three_py")
    got = df.select(F.expr(f"{sql_name}(i)").alias("a"), F.expr(f"{py_name}(i)").alias("b"))
    sums = got.agg(F.sum("a"), F.sum("b"), F.count("a"), F.count("b")).first()
    assert tuple(sums) == (375750, 375750, 500, 500)
    big = spark.createDataFrame([(2**53 + 1,), (None,)], "i bigint").coalesce(1)
    assert [r[0] for r in big.select(F.expr(f"{py_name}(i)")).collect()] == [3 * (2**53 + 1), None]


def test_numbering_helpers(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, g int, v bigint")
    got = {r.k: r.n for r in global_row_number(df, [F.col("g").asc_nulls_last(), F.col("k")], "n").collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
    prefix = {r.k: r.m for r in exclusive_running_max(df, "k", "v", "m").collect()}
    best, want = None, {}
    for k, _, v in sorted(rows):
        want[k] = best
        best = v if best is None else max(best, v)
    assert prefix == want


@pytest.mark.parametrize("name", ["ROLLUP_THREE_KEYS_SQL", "ROLLUP_ALL_BUT_SQL", "COLUMN_TOTALS_SQL"])
def test_wide_jobs_match_result_sql(spark, name):
    d = data_dir("sf0.01")
    df = read_table(spark, d, "wide_readings")
    job = {"ROLLUP_THREE_KEYS_SQL": lambda: wide.rollup(df, ["c1", "c2", "c3"]),
           "ROLLUP_ALL_BUT_SQL": lambda: wide.rollup_all_but(df),
           "COLUMN_TOTALS_SQL": lambda: wide.column_totals(df)}[name]
    assert as_bag(job().collect()) == as_bag(duckdb_rows(getattr(wide, name), d))


def test_product_jobs_match_result_sql(spark, tmp_path):
    d = data_dir("sf0.01")
    products = read_table(spark, d, "icecream_products")
    assert as_bag(icecream.star_select(products).collect()) == as_bag(duckdb_rows(icecream.STAR_SELECT_SQL, d))
    inserted = icecream.coerced_insert(spark, products, out_path=str(tmp_path / "p"))
    assert as_bag(inserted.collect()) == as_bag(duckdb_rows(icecream.COERCED_INSERT_SQL, d))


def test_staff_and_deal_jobs_match_result_sql(spark, tmp_path):
    d = data_dir("sf0.01")
    loaded = staff.load_by_name(spark, d, out_path=str(tmp_path / "s"))
    assert loaded.columns == staff.TARGET_COLUMNS
    assert as_bag(loaded.collect()) == as_bag(duckdb_rows(staff.LOAD_BY_NAME_SQL, d))
    got = deals.dedup_changes(deals.read_changes(spark, d)).collect()
    assert as_bag(got) == as_bag(duckdb_rows(deals.DEDUP_CHANGES_SQL, d))


def test_ordered_concat_joins_chunks_in_order(spark):
    from stagecraft.operators.reshape import ordered_concat

    rows = [("f", i, None if i % 4 == 0 else f"v{i}") for i in range(1, 30)] + [("g", 1, None)]
    df = spark.createDataFrame(rows, "k string, n bigint, v string")
    got = {r.k: r.text for r in ordered_concat(df, ["k"], "n", "v", chunk_rows=3).collect()}
    assert got == {"f": " ".join(v for _, _, v in rows[:-1] if v is not None), "g": ""}


def test_global_numbering_with_one_hot_leading_value(spark):
    # every row shares the first sort key: the tie-breaker still spreads and orders them
    df = spark.range(0, 2000).select(F.lit(None).cast("int").alias("g"), (F.col("id") * 7 % 2000).alias("k"))
    got = global_row_number(df, [F.col("g").asc_nulls_last(), F.col("k")], "n", partitions=8)
    rows = got.collect()
    assert sorted(r.n for r in rows) == list(range(1, 2001))
    assert all(r.n == r.k + 1 for r in rows)


def test_schema_rows_and_star_rename_match_result_sql(spark):
    d = data_dir("sf0.01")
    assert as_bag(staff.schema_rows(spark, d).collect()) == as_bag(duckdb_rows(staff.SCHEMA_ROWS_SQL, d))
    renamed = wide.star_rename(read_table(spark, d, "wide_readings"), {"c1": "rename_c1", "c2": "rename_c2"})
    assert renamed.columns[:5] == ["c1", "c2", "row_id", "rename_c1", "rename_c2"]
    assert as_bag(renamed.collect()) == as_bag(duckdb_rows(wide.STAR_RENAME_SQL, d))


def test_records_as_objects_match_result_sql(spark):
    for d in (data_dir("sf0.01"), data_dir("odd")):
        got = staff.records_as_objects(staff.read_staff(spark, d)).collect()
        assert as_bag(got) == as_bag(duckdb_rows(staff.RECORDS_AS_OBJECTS_SQL, d))
