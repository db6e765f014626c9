"""Exact row numbering without funnelling rows through one task.

Two numberings are needed:

* Record numbers inside files. A file scan splits big files into several
  tasks; each split is read in file order. A row's number is its index in
  its split plus the rows of the earlier splits of the same file. Only a
  small per-split table (one row per split) is aggregated and joined back,
  so no data row is shuffled and a huge file never lands in one task.
* A global order over a whole table. The table is range partitioned on the
  sort key, sorted within partitions and checkpointed (this pins the
  partition boundaries, which sampling would otherwise redraw on
  re-execution). Each row's number is its index in its partition plus the
  sizes of all earlier partitions - again a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_within_files(df: DataFrame, file_col: str = "file_name", block_col: str = "_block",
                        name: str = "line_no") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its file.

    ``df`` must come straight from a file scan (no shuffle in between), with
    ``block_col`` holding ``_metadata.file_block_start``. Filters before this
    call are fine: numbering then counts only the surviving rows.
    """
    tagged = df.withColumn("_mono", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, block_col).agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(splits.select(file_col, block_col, "_first", "_before"),
                        [file_col, block_col])
            .withColumn(name, F.col("_mono") - F.col("_first") + F.col("_before") + 1)
            .drop("_mono", "_first", "_before", block_col))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique tie-breaker) so the
    numbering is repeatable. The result is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one row per partition: a size bound that does not grow with the data
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_idx") + F.col("_offset") + 1)
            .drop("_part", "_idx", "_offset"))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, name: str,
                          partitions: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over all rows whose ``order_col`` is
    strictly smaller (NULL when there is none).

    ``order_col`` must be unique. Computed as a distributed prefix scan: range
    buckets, a tiny per-bucket prefix, then a running max within each bucket.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    per_part = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_carry", F.max("_pmax").over(before)).select("_part", "_carry")
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(per_part), "_part")
            .withColumn(name, F.greatest(F.max(value_col).over(inside), F.col("_carry")))
            .drop("_part", "_carry"))


def running_sums(df: DataFrame, key: str, order_col: str, values: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of the same ``key``
    up to and including this one, by ``order_col``.

    Pairs of key and order must be unique; NULL is a key of its own. Range
    buckets may cut a key with many rows anywhere: each bucket sums its own rows,
    and the sums of a key's earlier buckets are added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key, order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part", key).agg(*[F.sum(v).alias(v) for v in values])
               .select(F.col("_part").alias("_at"), F.col(key).alias("_of"),
                       F.count(F.lit(1)).over(before).alias("_earlier"),
                       *[F.sum(v).over(before).alias(f"_before_{v}") for v in values])
               .where(F.col("_earlier") > 0).drop("_earlier"))
    inside = Window.partitionBy("_part", key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    # a bucket continues one key at most, so there are fewer of these rows than buckets
    joined = ranged.join(F.broadcast(carried), (F.col("_part") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_of")), "left")
    sums = {v: F.sum(v).over(inside) + F.coalesce(F.col(f"_before_{v}"), F.lit(0)) for v in values}
    return joined.select(*[sums[c].alias(c) if c in sums else F.col(c) for c in df.columns])
