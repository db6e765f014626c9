"""Row mutation operators, JSON file reads and session tables."""

import decimal
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagecraft.operators.mutate import (apply_rules, constraint_violations, delete_where, insert_values,
                                         truncate, update_where, with_defaults)
from stagecraft.plans import monarchs
from stagecraft.sources.files import read_json_documents
from stagecraft.sources.tables import session_table

from .conftest import data_dir


def test_update_sees_old_row_and_skips_null_predicates(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (3, 30, "c")], "k int, v int, s string")
    out = update_where(df, {"v": F.col("v") + 1, "s": F.concat(F.col("s"), F.col("v").cast("string"))}, F.col("v") > 15)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, "a"), (2, None, "b"), (3, 31, "c30")]
    ruled = apply_rules(df, [(F.col("k") == 1, {"v": F.lit(0)}), (F.col("v") == 0, {"s": F.lit("zero")})])
    assert sorted(tuple(r) for r in ruled.collect())[0] == (1, 0, "zero")


def test_delete_keeps_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "k int, v int")
    assert sorted(r.k for r in delete_where(df, F.col("v") > 15).collect()) == [1, 2]
    assert truncate(df).count() == 0 and truncate(df).columns == ["k", "v"]


def test_insert_values_defaults_and_constraints(spark):
    df = spark.createDataFrame([(1, "x", decimal.Decimal("2.5"))], "k bigint, s string, p decimal(10,2)")
    out = insert_values(df, [(2, "y", "7.99"), (3, None, None)])
    assert sorted((r.k, r.s, str(r.p)) for r in out.collect()) == [(1, "x", "2.50"), (2, "y", "7.99"), (3, None, "None")]
    partial = insert_values(df, [("4",)], columns=["k"])
    assert partial.where("k = 4").first().s is None
    target = StructType.fromDDL("k bigint, s string, tag string")
    filled = with_defaults(df, target, {"tag": F.lit("new")})
    assert filled.first().tag == "new"
    flags = df.select(constraint_violations(df, not_null=["s"], max_length={"s": 0}).alias("f")).first().f
    assert flags == ["s too long"]


def test_json_documents_and_session_table(spark, tmp_path):
    # made-up documents for the test
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "a.json").write_text(json.dumps([{"Era": "E", "Houses": [{"House": "H", "Monarchs": [{"Name": "N"}]}]}]))
    (tmp_path / "r" / "b.json").write_text(json.dumps({"Era": "not an array"}))
    docs = read_json_documents(spark, str(tmp_path / "r"))
    assert sorted(r.file_name for r in docs.collect()) == ["a.json", "b.json"]
    bodies = docs.select(F.monotonically_increasing_id().alias("doc_id"), "file_name", F.to_json("v").alias("body"))
    names = [r.name for r in monarchs.monarch_rows(bodies).collect()]
    assert names == ["N"]
    held = session_table(bodies, "docs_for_test")
    assert spark.sql("SELECT count(*) AS n FROM docs_for_test").first().n == held.count() == 2


def test_command_line_lists_and_runs_a_job(spark, tmp_path, capsys):
    from stagecraft.__main__ import jobs, main

    assert main(["--list"]) == 0
    assert "join_view_changes" in capsys.readouterr().out.split()
    assert main(["wide_rollup_three_keys", data_dir("sf0.001"), str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["c1", "c2", "c3", "sum_c100"]
    assert {"date_dimension", "deal_current_state", "times_three_sql_udf"} <= set(jobs())
