"""Fragment, visitor and contact jobs on small staged folders built here."""

import datetime as dt

import pytest

from stagecraft.plans import contacts, fragments, visitors

from .conftest import write_files


@pytest.fixture()
def stage(tmp_path):
    # made-up staged files for the tests
    return write_files(tmp_path, {
        "fragments/p/frag_1.csv": ["result", "alpha", "NULL", "", "totally_empty", " two words ", "null"]
        + [f"w{i}" for i in range(10)],
        "fragments/p/frag_0.csv": ["result", "first"],
        "fragments/p/frag_2.csv": ["result"],
        "fragments/p/frag_3.csv": ["result", "NULL", ""],
        "visitors/keywords.csv": ["keyword,added_by,nonsense", "extra,a,b", ",c,d", "late_upload,e,f", "Backfill,g,h"],
        "visitors/p/guest_data1_extra.csv": ["id,first_name,last_name,catch_phrase,timestamp",
                                             "1,Ann,Lee,hello,2024-01-02", "2,Bob,Ray,hi,3/4/2024"],
        "visitors/p/guest_data2_late-upload.csv": ["id,first_name,last_name,catch_phrase,timestamp",
                                                   "3,Ann,Lee,hello,12/31/2023", "4,Cy,Dee,yo,"],
        "visitors/p/guest_data3_backfill.csv": ["id,first_name,last_name,catch_phrase,timestamp",
                                                "5,Cy,Dee,yo,2024-02-02", "3,Zed,Q,zz,2024-02-03", "6,,,,"],
        "contacts/p/contact_batch_1-1.csv": ["id,first_name,last_name,email,gender,ip_address",
                                             '1,"Ann","Lee",Ann@Example.com,F,1.1.1.1',
                                             '"2","B, Jr",Ray,"",,2.2.2.2', '1,Ann,Lee,ann@example.COM ,F,1.1.1.1'],
        "contacts/p/contact_batch_2-1.csv": ["id,first_name,last_name,email,gender,ip_address",
                                             "3,C,D,c@x.org,M,3.3.3.3", "x4,E,F,e@x.org,M,4.4.4.4",
                                             ",G,H,g@x.org,F,5.5.5.5"],
        "contacts/p/contact_batch_4-1.csv": ["id,first_name,last_name,email,gender,ip_address"],
        "contacts/p/contact_batch_3-2.csv": ["id,first_name,last_name,email,gender,ip_address",
                                             "7,I,J,i@x.org,F,6.6.6.6,extra", "8,K,L,k@x.org"],
    })


def test_fragments_load_clean_and_reassemble(spark, stage):
    t = dt.datetime(2024, 1, 1, 9, 0, 0)
    loaded = fragments.fragment_load(spark, stage, loaded_at=t, table_path=f"{stage}/../fragment_table")
    rows = sorted((r.filename, r.file_row_number, r.result) for r in loaded.collect())
    assert ("fragments/p/frag_1.csv", 2, None) not in rows
    assert ("fragments/p/frag_1.csv", 4, " two words ") in rows  # blank line not counted
    assert ("fragments/p/frag_1.csv", 5, "null") in rows
    assert {r.loaded_at for r in loaded.collect()} == {t}
    texts = {r.file_name: r.text for r in fragments.reassemble_files(spark, stage).collect()}
    assert texts["fragments/p/frag_1.csv"] == "alpha  two words  null " + " ".join(f"w{i}" for i in range(10))
    assert texts["fragments/p/frag_3.csv"] == ""
    assert "fragments/p/frag_2.csv" not in texts
    message = fragments.reassemble_message(spark, stage).collect()
    assert message[0].col1 == "first " + texts["fragments/p/frag_1.csv"]


def test_keyword_reports(spark, stage):
    plain = {r.filename: int(r.number_of_rows)
             for r in visitors.keyword_file_report(spark, stage, report_path=f"{stage}/../r1").collect()}
    assert plain == {"visitors/p/guest_data1_extra.csv": 2}
    like = {r.filename: int(r.number_of_rows)
            for r in visitors.keyword_file_report(spark, stage, use_like=True, report_path=f"{stage}/../r2").collect()}
    assert like == {"visitors/p/guest_data1_extra.csv": 2, "visitors/p/guest_data2_late-upload.csv": 2}


def test_typed_load_and_failure(spark, stage, tmp_path):
    table = visitors.typed_load(spark, stage, table_path=str(tmp_path / "typed"))
    got = {(r.file_row_number, int(r.id)): r.timestamp for r in table.collect() if r.id is not None}
    assert got[("2", 2)] == dt.date(2024, 3, 4)
    assert got[("1", 3)] == dt.date(2023, 12, 31)
    bad = write_files(tmp_path / "bad", {"v/guest_data9.csv": ["h", "1.5,a,b,c,2024-01-01"]})
    with pytest.raises(ValueError):
        visitors.typed_load(spark, bad, table_path=str(tmp_path / "typed2"))


def test_identity_clusters_match_union_find(spark, stage):
    got = {int(r.id): (int(r.cluster_id), r.cluster_size) for r in visitors.identity_clusters(spark, stage).collect()}
    # 1 ~ 3 by name, 3 ~ 3 by id, 4 ~ 5 by name; 2 and 6 alone
    assert got == {1: (1, 2), 3: (1, 2), 2: (2, 1), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_contact_load_skips_whole_files(spark, stage, tmp_path):
    table, report = contacts.bulk_load(spark, stage, table_path=str(tmp_path / "contacts"))
    rep = {r.file_name: (r.status, r.records, r.rows_loaded, r.first_error_line) for r in report.collect()}
    assert rep == {"contacts/p/contact_batch_1-1.csv": ("LOADED", 3, 3, None),
                   "contacts/p/contact_batch_2-1.csv": ("SKIPPED", 3, 0, 3),
                   "contacts/p/contact_batch_4-1.csv": ("LOADED", 0, 0, None)}
    rows = sorted((int(r.id), r.first_name, r.email2, r.gender) for r in table.collect())
    assert rows == [(1, "Ann", "Ann@Example.com", "F"), (1, "Ann", "ann@example.COM ", "F"), (2, "B, Jr", "", None)]
    assert sorted(tuple(r) for r in contacts.accepted_rows(spark, stage).collect()) == sorted(
        tuple(r) for r in table.collect())
    domains = {r.domain: (r.contacts, r.distinct_emails) for r in contacts.email_domains(table).collect()}
    assert domains == {"example.com": (2, 1), None: (1, 1)}
    top = contacts.preview_top(table, 2).collect()
    assert [(r.rank_no, int(r.id)) for r in top] == [(1, 1), (2, 1)]


def test_constraint_violations(spark, stage):
    got = sorted((r.file_name[-9:], r.line_no, r.rule) for r in contacts.constraint_violations(spark, stage).collect())
    assert got == [("ch_2-1.csv"[-9:], 3, "id_not_integer"), ("ch_2-1.csv"[-9:], 4, "id_missing"),
                   ("ch_3-2.csv"[-9:], 2, "field_count"), ("ch_3-2.csv"[-9:], 3, "field_count")]
