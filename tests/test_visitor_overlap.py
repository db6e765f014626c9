"""Which visitor files repeat each other's records. All visitors are made up for the test."""

from stagecraft.plans import visitors

from .conftest import write_files

HEADER = "id,first_name,last_name,catch_phrase,timestamp"


def test_files_that_repeat_records(spark, tmp_path):
    root = write_files(tmp_path, {
        "v/guest_data1.csv": [HEADER, "1,Ann,Lee,hello,2024-01-02", "2,Bob,,hi,3/4/2024", "3,Bob,,hi,2024-03-04", "4,,,,"],
        # the same again with new ids, dates written otherwise
        "v/guest_data1_retry.csv": [HEADER, "8,Ann,Lee,hello,1/2/2024", "9,Bob,,hi,2024-03-04"],
        "v/guest_data2.csv": [HEADER, "1,ann,Lee,hello,2024-01-02", "2,Bob,,hi,2024-03-04", "3,Cy,Dee,yo,"],
        "v/guest_data3.csv": [HEADER, "4,,,,", "5,Ann,Lee,hello ,2024-01-02"],
        "v/guest_data4.csv": [HEADER],
        "v/other.csv": [HEADER, "1,Ann,Lee,hello,2024-01-02"]})
    assert {tuple(r) for r in visitors.file_overlap(spark, root).collect()} == {
        ("v/guest_data1.csv", "v/guest_data1_retry.csv", 2, 2, 2), ("v/guest_data1.csv", "v/guest_data2.csv", 1, 2, 3),
        ("v/guest_data1_retry.csv", "v/guest_data2.csv", 1, 2, 3)}
