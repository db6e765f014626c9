"""Nested documents: quarantine, monarch table and the generic leaf flatten."""

import datetime as dt
import json

from stagecraft.plans import monarchs

from .conftest import as_bag, data_dir, duckdb_rows

# made-up documents for the test
DOC = [{"Era": "Old", "Houses": [
    {"House": "H1", "Monarchs": [
        {"Name": "A", "Nickname": ["x", "y"], "Birth": "3/4/1500", "Consort/Queen Consort": ["c1", "c2", "c3", "c4"],
         "Age at Time of Death": "70 YEARS ", "Start of Reign": "1520-01-01"},
        {"Name": "B", "Nickname": [], "Birth": "1490-13-01", "Consort/Queen Consort": "solo",
         "Age at Time of Death": "n/a", "Place of Death": "P", "Extra": {"n": None, "t": True, "k": 12, "o": {}, "f": 2.50}}]},
    {"House": "H1", "Monarchs": [{"Name": "C", "Birth": "1400-02-29"}]}]}]


def docs(spark):
    rows = [(1, "a.json", json.dumps(DOC).replace("2.5", "2.50")), (2, "b.json", '[{"Era": "x"'), (3, "c.json", '{"Era": "x"}'),
            (4, "d.json", json.dumps([{"Era": "New", "Houses": [{"House": "H1", "Monarchs": [{"Name": "D"}]}]}]))]
    return spark.createDataFrame(rows, "doc_id bigint, file_name string, body string")


def test_bad_docs(spark):
    got = {(r.doc_id, r.reason) for r in monarchs.bad_docs(docs(spark)).collect()}
    assert got == {(2, "invalid_json"), (3, "not_array")}


def test_only_whole_json_texts_are_valid(spark):
    # made-up texts: broken ones, and valid ones that are unusual
    broken = ['[{"a":1}] trailing', "[1][2]", "[1],[2]", '[1],"b":[2]', "[1]],[[2]", "[1],", "[1", "", " ", "[NaN]", "['a']",
              "[01]", '[1],"end":true}', None]
    valid = ['[{"Era":"x","Era":"y","Houses":[{"House":"h","Monarchs":[{"Name":"a","Name":"b"}]}]}]', " [1]\n", "[]",
             "[" * 1100 + "]" * 1100, '["' + "x" * 30_000_000 + '"]', "[" + "1" * 2000 + "]"]
    texts = spark.createDataFrame([(i, "f", t) for i, t in enumerate(broken + valid)],
                                  "doc_id bigint, file_name string, body string")
    bad = {(r.doc_id, r.reason) for r in monarchs.bad_docs(texts).collect()}
    assert bad == {(i, "invalid_json") for i in range(len(broken))}
    rows = monarchs.monarch_rows(texts).select("era", "house", "name").collect()
    assert [tuple(r) for r in rows] == [("y", "h", "b")]
    assert monarchs.leaves(texts).where("depth = 1099").count() == 1


def test_monarch_table(spark, tmp_path):
    out = monarchs.monarch_table(spark, docs(spark), out_path=str(tmp_path / "m"))
    rows = {r.name: r for r in out.collect()}
    a, b, c, d = rows["A"], rows["B"], rows["C"], rows["D"]
    assert (a.nickname_1, a.nickname_2, a.nickname_3) == ("x", "y", None)
    assert (a.queen_or_queen_consort_1, a.queen_or_queen_consort_3) == ("c1", "c3")
    assert (b.queen_or_queen_consort_1, b.queen_or_queen_consort_2, b.nickname_1) == ("solo", None, None)
    assert a.birth == dt.date(1500, 3, 4) and b.birth is None and c.birth is None
    assert a.age_at_the_time_of_death_years == 70 and b.age_at_the_time_of_death_years is None
    assert [r.name for r in sorted(rows.values(), key=lambda r: r.id)] == ["A", "B", "C", "D"]
    assert (a.inter_house_id, b.inter_house_id, c.inter_house_id, d.inter_house_id) == (1, 2, 3, 4)
    summary = {(r.era, r.house): r.monarchs for r in monarchs.house_summary(out).collect()}
    assert summary == {("Old", "H1"): 3, ("New", "H1"): 1}


def test_leaves_match_a_python_walk(spark):
    got = monarchs.leaves(docs(spark)).where("doc_id = 1").collect()
    want = []

    def walk(x, path, depth):
        if isinstance(x, list) and x:
            for i, c in enumerate(x):
                walk(c, f"{path}[{i}]", depth + 1)
        elif isinstance(x, dict) and x:
            for k, c in x.items():
                walk(c, f'{path}["{k}"]', depth + 1)
        else:
            kind = {list: "empty_array", dict: "empty_object", str: "string", bool: "boolean",
                    type(None): "null"}.get(type(x), "number")
            text = "2.50" if x == 2.5 and kind == "number" else json.dumps(x)  # document text kept
            want.append((1, path, depth, kind, x if isinstance(x, str) else text))

    walk(DOC, "$", 0)
    assert as_bag(got) == as_bag(want)


def test_quarantine_matches_result_sql(spark):
    d = data_dir("sf0.01")
    got = monarchs.bad_docs(monarchs.read_docs(spark, d)).collect()
    assert as_bag(got) == as_bag(duckdb_rows(monarchs.BAD_DOCS_SQL, d))


def test_variant_walk_agrees_apart_from_number_text(spark):
    from stagecraft.operators.nested import flatten_leaves
    good = monarchs.parsed(docs(spark)).where("reason IS NULL AND doc_id = 1").selectExpr(
        "doc_id", "parse_json(body) AS v")
    by_variant = {(r.path, r.kind) for r in flatten_leaves(good, "doc_id", "v").collect()}
    by_text = {(r.path, r.kind) for r in monarchs.leaves(docs(spark)).where("doc_id = 1").collect()}
    assert by_variant == by_text


def test_house_summary_matches_result_sql(spark):
    for d in (data_dir("sf0.01"), data_dir("odd")):
        got = monarchs.house_summary(monarchs.monarch_rows(monarchs.read_docs(spark, d))).collect()
        assert as_bag(got) == as_bag(duckdb_rows(monarchs.HOUSE_SUMMARY_SQL, d))


def test_monarch_table_matches_result_sql(spark, tmp_path):
    for i, d in enumerate((data_dir("sf0.01"), data_dir("odd"))):
        got = monarchs.monarch_table(spark, monarchs.read_docs(spark, d), out_path=str(tmp_path / f"m{i}")).collect()
        assert as_bag(got) == as_bag(duckdb_rows(monarchs.MONARCH_TABLE_SQL, d))


def test_nesting_beyond_the_parsers_depth(spark):
    deep = "[" * 12_000 + '{"a, b" : [1.50, "x\\"]\\\\", null, {}, true], "":-0e1}' + "]" * 12_000
    flat = '[{"a, b":[1.50,"x\\"]\\\\",null,{},true],"":-0e1}]'
    texts = spark.createDataFrame([(1, "f", deep), (2, "f", flat)], "doc_id bigint, file_name string, body string")
    found = {1: set(), 2: set()}
    for r in monarchs.leaves(texts).collect():
        inside = 12_000 if r.doc_id == 1 else 1
        assert r.path.startswith("$" + "[0]" * inside)
        found[r.doc_id].add((r.path[1 + 3 * inside:], r.depth - inside, r.kind, r.value))
    assert found[1] == found[2] and len(found[1]) == 6


def test_structure_counts_kinds_and_absent_members(spark):
    bodies = ['[{"a":1,"b":null},{"a":"x"},{"A":[]},7]', '[{"a":2.5,"b":{"c":true}}]', '"top"', "[]", "{", "[1] 2", None, ""]
    texts = spark.createDataFrame([(i, "f", b) for i, b in enumerate(bodies)], "doc_id bigint, file_name string, body string")
    assert {tuple(r) for r in monarchs.structure(texts).collect()} == {
        ("$", "array", 3, 3, 0), ("$", "string", 1, 1, 0), ("$[*]", "object", 2, 4, 0), ("$[*]", "number", 1, 1, 0),
        ('$[*]["a"]', "number", 2, 2, 1), ('$[*]["a"]', "string", 1, 1, 1), ('$[*]["A"]', "array", 1, 1, 3),
        ('$[*]["b"]', "null", 1, 1, 2), ('$[*]["b"]', "object", 1, 1, 2), ('$[*]["b"]["c"]', "boolean", 1, 1, 0)}
    assert monarchs.structure(texts.limit(0)).count() == 0
