"""Change logs consumed as streams, exactly once across runs and restarts.

Staff edits are merged into a small state: the last edit of each employee's
field and the deletes. It gives the same table however the log is cut into
batches, and the table is written after each of them.

The view's change feed needs both logs, and one may arrive ahead of the other.
So each log is first copied by a stream of its own, and only versions that the
caller declares closed (complete in both logs) are delivered, one at a time. The
consumer keeps the current row of every employee and deal that ever changed, so
a run reads only the log rows that came since the last one. Each delivery has a
folder named for its version. The next version's folder, or a mark at the end of
a run, says that it is complete: a run that crashes repeats one version at most,
and overwrites the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators import history as H
from stagecraft.plans import deals as D
from stagecraft.plans import staff as S
from stagecraft.sources.tables import stream_table, table_path

LOGS = ("staff_edits", "deal_changes")
FEED_SCHEMA = ("id bigint, deal_id bigint, name string, department string, sale_amount decimal(10,2), "
               "action string, is_update boolean, row_id string, version bigint")
ARCHIVE_SCHEMA = ("id bigint, deal_id bigint, name string, department string, sale_amount decimal(38,0), "
                  "row_id string, action string, is_update boolean, version bigint, deleted_at timestamp")


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/b{batch_id:010d}"


def _mark(spark: SparkSession, folder: str, done: int) -> None:
    spark.range(done, done + 1, 1, 1).toDF("done").write.mode("overwrite").parquet(_batch_dir(folder, done))


def _marked(spark: SparkSession, folder: str) -> int | None:
    """The largest number marked as done, if any."""
    try:
        return spark.read.schema("done bigint").parquet(f"{folder}/b*").agg(F.max("done")).first()[0]
    except AnalysisException:  # no mark yet
        return None


def _consume(spark: SparkSession, tables_dir: str, name: str, checkpoint: str, max_files: int | None,
             each: Callable[[DataFrame, int], None]) -> None:
    """Hand every new file of a log to ``each``, batch by batch, then return."""
    (stream_table(spark, table_path(tables_dir, name), max_files).writeStream.foreachBatch(each)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def _last_edits(edits: DataFrame) -> DataFrame:
    """The last edit of each employee's field and the last delete: all that a
    later table depends on."""
    row = F.struct(*[F.col(c) for c in edits.columns])
    return (edits.groupBy(S.KEY, "action", F.lower(F.trim(F.col("field"))).alias("_field"))
            .agg(F.max_by(row, F.struct("version", "edit_id")).alias("_row")).select("_row.*"))


def replay_staff_edits(spark: SparkSession, tables_dir: str, job_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep a written staff table current from the edit log read as a stream.

    Each batch is merged into the state of the batch before it, and the table is
    written anew to ``job_dir/table/b<batch>``.
    """
    staff = S.read_staff(spark, tables_dir)
    state = f"{job_dir}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(_batch_dir(state, batch_id - 1)))
        _last_edits(batch).write.mode("overwrite").parquet(_batch_dir(state, batch_id))
        edits = spark.read.schema(batch.schema).parquet(_batch_dir(state, batch_id))
        S.staff_as_of(staff, edits, H.max_version(edits)).write.mode("overwrite").parquet(
            _batch_dir(f"{job_dir}/table", batch_id))
        _mark(spark, f"{job_dir}/written", batch_id)

    _consume(spark, tables_dir, "staff_edits", f"{job_dir}/checkpoint", max_files, merge)
    last = _marked(spark, f"{job_dir}/written")
    # without a mark the log has no files yet
    return staff if last is None else spark.read.schema(staff.schema).parquet(_batch_dir(f"{job_dir}/table", last))


def _delivered(spark: SparkSession, job_dir: str) -> int:
    """The last version delivered in full."""
    marked = _marked(spark, f"{job_dir}/delivered") or 0
    try:
        begun = (spark.read.format("binaryFile").load(f"{job_dir}/feed/b*")
                 .select(F.regexp_extract("path", r"/feed/b(\d+)/", 1).cast("bigint").alias("version"))
                 .distinct().orderBy(F.desc("version")).limit(2).collect())
    except AnalysisException:  # nothing delivered yet
        return marked
    # the newest folder may have been cut off
    return max([marked, *[r.version for r in begun[1:]]])


class _State:
    """A base table's current rows: itself, but for the keys that a log changed.
    Those rows are kept apart, with ``_here`` false for keys that are gone."""

    def __init__(self, base: DataFrame, key: str, folder: str, version: int | None):
        self.base, self.key, self.folder = base, key, folder
        self.changed = None if version is None else base.sparkSession.read.parquet(_batch_dir(folder, version))

    def rows(self) -> DataFrame:
        if self.changed is None:
            return self.base
        kept = self.base.join(self.changed.select(self.key), self.key, "left_anti")
        return kept.unionByName(self.changed.where("_here").drop("_here"))

    def save(self, log: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Write the rows as ``log`` leaves them at ``version``."""
        keys = log.select(self.key).distinct()
        now = apply(self.rows().join(keys, self.key, "left_semi"), log).withColumn("_here", F.lit(True))
        changed = keys.join(now, self.key, "left").withColumn("_here", F.coalesce("_here", F.lit(False)))
        if self.changed is not None:
            changed = changed.unionByName(self.changed.join(keys, self.key, "left_anti"))
        changed.write.mode("overwrite").parquet(_batch_dir(self.folder, version))


def _state_tables(spark: SparkSession, tables_dir: str, job_dir: str) -> tuple[_State, _State, int]:
    """The consumer's employees and deals, and the version they stand at."""
    version = _marked(spark, f"{job_dir}/state/saved")
    staff = S.read_staff(spark, tables_dir).select(*D.EMPLOYEE_COLUMNS)
    deals = D.read_deals(spark, tables_dir).select(D.DEAL_KEY, *D.DEAL_VALUES)
    return (_State(staff, S.KEY, f"{job_dir}/state/staff", version),
            _State(deals, D.DEAL_KEY, f"{job_dir}/state/deals", version), version or 0)


def consume_view_changes(spark: SparkSession, tables_dir: str, job_dir: str, closed: int,
                         max_files: int | None = None, step: int = 1) -> DataFrame:
    """Deliver the view's change feed up to version ``closed``, each change once.

    ``closed`` is the largest version of which both logs hold every row; later
    versions wait for a later run. Versions are delivered in order, ``step`` at a
    time: each delivery is written and complete before the next begins. A new log
    row of a version already delivered ends the run with an error; repeats of
    known rows change nothing. Returns the whole feed delivered so far.
    """
    done = _delivered(spark, job_dir)
    logged = {}
    for name in LOGS:
        schema, folder = spark.read.parquet(table_path(tables_dir, name)).schema, f"{job_dir}/log/{name}"

        def keep(batch: DataFrame, batch_id: int, name: str = name, schema=schema, folder: str = folder) -> None:
            late = batch.where(F.col("version") <= done)
            if done and not late.isEmpty():
                known = spark.read.schema(schema).parquet(f"{folder}/b*").where(F.col("version") <= done)
                if not late.subtract(known).isEmpty():
                    raise ValueError(f"{name} has new rows for versions up to {done}, which were delivered")
            batch.write.mode("overwrite").parquet(_batch_dir(folder, batch_id))

        _consume(spark, tables_dir, name, f"{job_dir}/checkpoint/{name}", max_files, keep)
        logged[name] = spark.read.schema(schema).parquet(f"{folder}/b*")
    if closed > done:
        staff, deals, since = _state_tables(spark, tables_dir, job_dir)
        edits, changes = (logged[name].where(F.col("version").between(since + 1, closed)) for name in LOGS)
        ready = f"{job_dir}/ready/after={done}"
        (D.view_change_feed_between(staff.rows(), edits, deals.rows(), changes, done, closed)
         .withColumn("_step", F.least(done + step * F.ceil((F.col("version") - done) / step), F.lit(closed)))
         .hint("rebalance", "_step").write.mode("overwrite").partitionBy("_step").parquet(ready))
        steps = spark.read.schema(f"{FEED_SCHEMA}, _step bigint").parquet(ready)
        for (last,) in steps.select("_step").distinct().orderBy("_step").collect():
            spark.read.schema(FEED_SCHEMA).parquet(f"{ready}/_step={last}").write.mode("overwrite").parquet(
                _batch_dir(f"{job_dir}/feed", last))
        _mark(spark, f"{job_dir}/delivered", closed)
        staff.save(edits, lambda rows, log: S.staff_as_of(rows, log, closed), closed)
        deals.save(changes, lambda rows, log: D.deals_as_of(rows, log, closed), closed)
        _mark(spark, f"{job_dir}/state/saved", closed)
    return read_feed(spark, job_dir)


def read_feed(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every change delivered so far; a delivery that was cut off isn't part of it."""
    done = _delivered(spark, job_dir)
    try:
        return spark.read.schema(FEED_SCHEMA).parquet(f"{job_dir}/feed/b*").where(F.col("version") <= done)
    except AnalysisException:  # nothing delivered yet
        return spark.createDataFrame([], FEED_SCHEMA)


def archive_deletes(spark: SparkSession, job_dir: str, archive_dir: str) -> DataFrame:
    """Append the DELETE rows of newly delivered versions to the archive,
    stamped with the archive time. With nothing new, nothing is appended. As
    for the feed, an append that was cut off is overwritten by the next run."""
    delivered = _delivered(spark, job_dir)
    done = _marked(spark, f"{archive_dir}/archived") or 0
    if delivered > done:
        pending = read_feed(spark, job_dir).where(F.col("version") > done)
        D.archive_rows(pending, F.current_timestamp()).write.mode("overwrite").parquet(
            f"{archive_dir}/rows/after={done}")
        _mark(spark, f"{archive_dir}/archived", delivered)
    elif not done:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return (spark.read.schema(f"{ARCHIVE_SCHEMA}, after bigint").parquet(f"{archive_dir}/rows")
            .where(F.col("version") <= max(done, delivered)).drop("after"))


def _pending(spark: SparkSession, tables_dir: str, job_dir: str) -> tuple[list[DataFrame], int, int]:
    """The consumer's tables, the log rows that they lack, and which versions wait."""
    staff, deals, since = _state_tables(spark, tables_dir, job_dir)
    edits, changes = (read(spark, tables_dir).where(F.col("version") > since) for read in (S.read_edits, D.read_changes))
    return ([staff.rows(), edits, deals.rows(), changes], _delivered(spark, job_dir),
            max(since, H.max_version(edits), H.max_version(changes)))


def pending_changes(spark: SparkSession, tables_dir: str, job_dir: str) -> DataFrame:
    """Peek at the view changes not yet delivered by the consumer in
    ``job_dir``: versions after the last delivered one, up to the latest in
    the logs. Reading them consumes nothing; the next run delivers them."""
    tables, done, latest = _pending(spark, tables_dir, job_dir)
    return D.view_change_feed_between(*tables, done, latest)


def pending_net_changes(spark: SparkSession, tables_dir: str, job_dir: str) -> DataFrame:
    """As :func:`pending_changes`, but what all pending versions change together."""
    tables, done, latest = _pending(spark, tables_dir, job_dir)
    return D.net_view_changes(*tables, done, latest)
