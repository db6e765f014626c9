"""Jobs whose joins are all shuffled, as those of large tables are."""

import pytest

from stagecraft.plans import catalog


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up employees, each with two deals: one moves in version 1 and loses a deal in version 2."""
    rows = {
        "staff": spark.range(1, 41).selectExpr("id AS employee_id", "'Ann' AS first_name", "'Lee' AS last_name", "'Sales' AS dept"),
        "staff_edits": spark.sql("SELECT 1L AS edit_id, 1L AS version, 6L AS employee_id, 'UPDATE' AS action, 'dept' AS field, 'Ops' AS new_value"),
        "deals": spark.range(1, 81).selectExpr("id AS deal_id", "1 + id % 40 AS employee_id", "CAST(id AS DECIMAL(10,2)) AS sale_amount"),
        "deal_changes": spark.sql("SELECT 1L AS change_id, 2L AS version, 'DELETE' AS action, 5L AS deal_id, CAST(NULL AS BIGINT) AS employee_id, "
                                  "CAST(NULL AS DECIMAL(10,2)) AS sale_amount"),
    }
    for name, df in rows.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.unionOutputPartitioning": "true"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield str(tmp_path)
    for key, value in before.items():
        spark.conf.set(key, value)


def test_view_feed(spark, tables):
    feed = catalog.consume_view_changes(spark, tables).select("version", "deal_id", "action", "department").collect()
    assert sorted(map(tuple, feed)) == [(1, 5, "DELETE", "Sales"), (1, 5, "INSERT", "Ops"), (1, 45, "DELETE", "Sales"),
                                        (1, 45, "INSERT", "Ops"), (2, 5, "DELETE", "Ops")]


def test_archive_of_deleted_rows(spark, tables):
    archive = catalog.deleted_rows_audit(spark, tables).select("version", "deal_id", "is_update", "sale_amount").collect()
    assert sorted(map(tuple, archive)) == [(1, 5, True, 5), (1, 45, True, 45), (2, 5, False, 5)]


def test_net_view_changes(spark, tables):
    changes = catalog.join_view_changes(spark, tables).select("id", "deal_id", "action", "is_update").collect()
    assert list(map(tuple, changes)) == [(6, 5, "DELETE", False)]


def test_pending_changes(spark, tables):
    assert list(map(tuple, catalog.pending_sales_impact(spark, tables).collect())) == [("Ops", 1, 0, -5)]
