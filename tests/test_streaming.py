"""Streams: exactly-once output across runs, restarts and split input."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stagecraft.operators import history as H
from stagecraft.plans import deals as D
from stagecraft.plans import milk
from stagecraft.plans import staff as S
from stagecraft.streaming import changes as C
from stagecraft.streaming import milk as MS

from .conftest import as_bag, data_dir


def _append_parts(df, path, parts):
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def test_milk_rules_stream_processes_each_row_once_across_runs(spark, tmp_path):
    src = milk.read_milk(spark, data_dir("sf0.001"))
    split = src.withColumn("_part", F.pmod(F.xxhash64("file_name"), F.lit(3)))
    source, out, ck = str(tmp_path / "milk"), str(tmp_path / "out"), str(tmp_path / "ck")
    _append_parts(split.where("_part < 2"), source, 2)
    first = MS.rules_incremental(spark, source, out, ck, max_files=1).count()
    again = MS.rules_incremental(spark, source, out, ck, max_files=1).count()  # nothing new
    assert first == again
    _append_parts(split.where("_part = 2").withColumn("_part", F.lit(0)), source, 1)
    final = MS.rules_incremental(spark, source, out, ck, max_files=1)
    strip = F.regexp_replace("task_used", r"at\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$", "at")
    batch = milk.update_rules(src, "T").withColumn("task_used", F.regexp_replace("task_used", "atT$", "at"))
    assert as_bag(final.withColumn("task_used", strip).collect()) == as_bag(batch.collect())


def _write_split_log(spark, df, path, cuts):
    """Write a change log as several files, cut at the given versions."""
    lo = 0
    for hi in cuts:
        df.where((F.col("version") > lo) & (F.col("version") <= hi)).coalesce(1).write.mode("append").parquet(path)
        lo = hi


def test_staff_replay_and_view_feed_survive_restarts(spark, tmp_path):
    d = data_dir("sf0.001")
    tables = tmp_path / "tables"
    staff, deals = S.read_staff(spark, d), D.read_deals(spark, d)
    edits, changes = S.read_edits(spark, d), D.read_changes(spark, d)
    staff.write.parquet(str(tables / "staff.parquet"))
    deals.write.parquet(str(tables / "deals.parquet"))
    latest = max(H.max_version(edits), H.max_version(changes))
    _write_split_log(spark, edits, str(tables / "staff_edits.parquet"), [latest // 3])
    _write_split_log(spark, changes, str(tables / "deal_changes.parquet"), [latest // 3])

    job, feed_job = str(tmp_path / "replay"), str(tmp_path / "feed")
    C.replay_staff_edits(spark, str(tables), job, max_files=1)
    C.consume_view_changes(spark, str(tables), feed_job, latest // 3, max_files=1)
    before = C.read_feed(spark, feed_job).count()
    assert C.pending_changes(spark, str(tables), feed_job).count() == 0  # everything logged is delivered
    C.consume_view_changes(spark, str(tables), feed_job, latest // 3, max_files=1)  # nothing new: nothing delivered
    assert C.read_feed(spark, feed_job).count() == before
    # the rest of both logs arrives, then the jobs restart from their checkpoints
    edits.where(F.col("version") > latest // 3).write.mode("append").parquet(str(tables / "staff_edits.parquet"))
    changes.where(F.col("version") > latest // 3).write.mode("append").parquet(str(tables / "deal_changes.parquet"))
    pending = C.pending_changes(spark, str(tables), feed_job)
    assert pending.agg(F.min("version")).first()[0] > latest // 3  # peeking consumes nothing
    table = C.replay_staff_edits(spark, str(tables), job, max_files=1)
    assert as_bag(table.collect()) == as_bag(S.staff_as_of(staff, edits, latest).collect())
    feed = C.consume_view_changes(spark, str(tables), feed_job, latest, max_files=1)
    want = D.view_change_feed(D.view_history(staff, edits, deals, changes))
    assert as_bag(feed.collect()) == as_bag(want.collect())
    assert as_bag(pending.collect()) == as_bag(want.where(F.col("version") > latest // 3).collect())
    archive = C.archive_deletes(spark, feed_job, str(tmp_path / "archive"))
    again = C.archive_deletes(spark, feed_job, str(tmp_path / "archive"))
    assert archive.count() == again.count() == want.where("action = 'DELETE'").count()
    assert archive.select("id", "deal_id", "version").distinct().count() == archive.count()


def test_view_feed_waits_for_the_slower_log(spark, tmp_path):
    d, tables, job = data_dir("sf0.001"), tmp_path / "tables", str(tmp_path / "feed")
    staff, deals = S.read_staff(spark, d), D.read_deals(spark, d)
    edits, changes = S.read_edits(spark, d), D.read_changes(spark, d)
    latest = max(H.max_version(edits), H.max_version(changes))
    for name, df in (("staff", staff), ("deals", deals), ("staff_edits", edits)):
        df.write.parquet(str(tables / f"{name}.parquet"))
    log = str(tables / "deal_changes.parquet")
    half = latest // 2
    changes.where(F.col("version") <= half).write.parquet(log)
    C.consume_view_changes(spark, str(tables), job, half)
    C.archive_deletes(spark, job, str(tmp_path / "archive"))
    changes.where(F.col("version") > half).write.mode("append").parquet(log)
    # a delivery that ended before its mark: made-up leftovers under the folder the next run writes
    C.read_feed(spark, job).withColumn("version", F.lit(half + 1).cast("long")).write.parquet(f"{job}/feed/b{half + 1:010d}")
    assert C.read_feed(spark, job).where(F.col("version") > half).isEmpty()
    feed = C.consume_view_changes(spark, str(tables), job, latest)
    want = D.view_change_feed(D.view_history(staff, edits, deals, changes))
    assert as_bag(feed.collect()) == as_bag(want.collect())
    archive = C.archive_deletes(spark, job, str(tmp_path / "archive"))
    assert as_bag(archive.select("id", "deal_id", "version").collect()) == as_bag(
        want.where("action = 'DELETE'").select("id", "deal_id", "version").collect())

    changes.limit(1).write.mode("append").parquet(log)  # a repeat of a known row
    assert C.consume_view_changes(spark, str(tables), job, latest).count() == feed.count()
    changes.limit(1).withColumn("change_id", F.lit(-1).cast("long")).write.mode("append").parquet(log)
    with pytest.raises(StreamingQueryException, match="were delivered"):
        C.consume_view_changes(spark, str(tables), job, latest)
