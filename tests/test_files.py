"""Staged file reads: lineage, exact record numbers across splits, CSV fields."""

from pyspark.sql import functions as F

from stagecraft.sources.files import list_files, quoted_field_count, read_csv_records, read_lines

from .conftest import as_bag, write_files


def test_line_numbers_are_exact_across_many_splits(spark, tmp_path):
    lines = [f"row-{i:05d}" for i in range(3000)]
    root = write_files(tmp_path, {"big/one file.csv": lines, "small/a+b%2.csv": ["x", "", "y"]})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # force many splits
    try:
        df = read_lines(spark, root)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.file_name, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([("big/one file.csv", i + 1, s) for i, s in enumerate(lines)]
                  + [("small/a+b%2.csv", 1, "x"), ("small/a+b%2.csv", 2, ""), ("small/a+b%2.csv", 3, "y")])
    assert got == want


def test_numbering_after_a_filter_counts_kept_lines_only(spark, tmp_path):
    root = write_files(tmp_path, {"f.csv": ["h", "", "a", "", "", "b", "c"]})
    df = read_lines(spark, root, keep=F.col("line") != "")
    assert sorted((r.line_no, r.line) for r in df.collect()) == [(1, "h"), (2, "a"), (3, "b"), (4, "c")]


def test_positional_fields_and_selection(spark, tmp_path):
    root = write_files(tmp_path, {
        "v/guest_data1.csv": ["id,a,b", "1,x,,y", "2", "3,p,q,r,s,t,u"],
        "v/keywords.csv": ["k", "z"],
    })
    recs = read_csv_records(spark, root, 5, path_regex=".*guest_data.*[.]csv")
    got = sorted(tuple(r) for r in recs.select("file_row_number", "f1", "f2", "f3", "f4", "f5").collect())
    assert got == [(1, "1", "x", None, "y", None), (2, "2", None, None, None, None), (3, "3", "p", "q", "r", "s")]
    globbed = read_csv_records(spark, root, 1, glob="*1.csv")
    assert {r.file_name for r in globbed.collect()} == {"v/guest_data1.csv"}


def test_quoted_fields_keep_quoted_empty_apart_from_null(spark, tmp_path):
    # made-up contact lines for the test
    root = write_files(tmp_path, {"c.csv": ["h", '1,"a,b","",,"say ""hi""",x', '"2",b']})
    recs = read_csv_records(spark, root, 6, quoted=True)
    got = sorted(tuple(r) for r in recs.select("f1", "f2", "f3", "f4", "f5", "f6").collect())
    assert got == [("1", "a,b", "", None, 'say "hi"', "x"), ("2", "b", None, None, None, None)]


def test_a_very_long_quoted_field_is_counted(spark):
    long = 'a,""' * 25_000
    lines = spark.createDataFrame([(f'1,"{long}",x',), ('"",,a"b"',)], "line string")
    assert [r.n for r in lines.select(quoted_field_count(F.col("line")).alias("n")).collect()] == [3, 3]


def test_listing_reports_sizes_without_reading_content(spark, tmp_path):
    root = write_files(tmp_path, {"a/x.csv": ["héllo", ""], "b.csv": ["1"]})
    got = sorted((r.file_name, r.size_bytes) for r in list_files(spark, root).collect())
    assert got == [("a/x.csv", len("héllo".encode()) + 2), ("b.csv", 2)]


def test_contains_any_matches_python_substring_search(spark):
    from stagecraft.operators.matching import contains_any, like_any

    texts = ["guest_data1_late_upload.csv", "guest_data2_late-upload.csv", "a%b", "x", None, "extra_extra", "DATA7"]
    words = ["late_upload", "extra", "%", "much-longer-than-any-text-here", None, "", "data7", "a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kw = spark.createDataFrame([(w,) for w in words], "keyword string")
    got = sorted(r.i for r in contains_any(df, "t", kw).collect())
    want = sorted(i for i, t in enumerate(texts) if t is not None and any(w and w in t for w in words))
    assert got == want
    liked = sorted(r.i for r in like_any(df, "t", kw).collect())
    assert 1 in liked and 0 in liked  # '_' is one character under LIKE


def test_records_without_a_header_line(spark, tmp_path):
    root = write_files(tmp_path, {"n.csv": ["a,1", "b,2"]})
    recs = read_csv_records(spark, root, 2, header_lines=0)
    assert sorted((r.file_row_number, r.f1, r.f2) for r in recs.collect()) == [(1, "a", "1"), (2, "b", "2")]


def test_blank_first_line_is_the_header(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": ["", "first", "", "second"], "b.csv": ["result", "", "third"], "c.csv": [""]})
    got = read_csv_records(spark, root, 1, skip_blank=True).select("file_name", "file_row_number", "f1")
    assert as_bag(got.collect()) == as_bag([("a.csv", 1, "first"), ("a.csv", 2, "second"), ("b.csv", 1, "third")])
