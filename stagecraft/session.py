"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; it is only filled in here for local sessions that lack it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and a fixed session zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files once nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "stagecraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="stagecraft-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared root."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared root for one run's output."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/stagecraft/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_unions(spark: SparkSession) -> None:
    """Have Spark shuffle a union by key again before it is joined or grouped.

    Otherwise Spark takes a union of tables that lie by the same key to lie by it
    too. That can cease to hold when a large query's plan is changed while it runs,
    and its joins then fail on unequal numbers of partitions. The setting stays,
    as results are computed after the functions that build them return.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
