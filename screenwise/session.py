"""Session construction and the shared working folder.

Jobs that write snapshots or cut lineage do so under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own.  Jobs that update a table publish the new
version there, where the next run finds it.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "screenwise") -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written snapshots.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a local
    session gets a fresh private folder; a cluster session must name one,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="screenwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job; the writer creates it.

    Each run writes to its own folder, so a snapshot that another query is
    still reading is never overwritten.
    """
    return checkpoint_root(spark).rstrip("/") + f"/screenwise/{name}/{uuid.uuid4().hex}"


def _publications(spark: SparkSession, name: str) -> str:
    return checkpoint_root(spark).rstrip("/") + f"/screenwise/published/{name}"


def publish(spark: SparkSession, tables_dir: str, name: str, path: str) -> None:
    """Record that ``path`` holds a new version of table ``name`` of ``tables_dir``.

    The record is written after the data, so readers only ever find whole versions.
    """
    entry = spark.range(1, numPartitions=1).select(
        F.lit(tables_dir.rstrip("/")).alias("tables_dir"), F.lit(path).alias("path"),
        F.lit(time.time_ns()).alias("published_at"))
    entry.write.mode("append").json(_publications(spark, name))


def published_paths(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Folders of every published version of a table, oldest first (one per run of a job)."""
    try:
        log = spark.read.schema("tables_dir string, path string, published_at long").json(_publications(spark, name))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing published yet
    rows = log.filter(F.col("tables_dir") == tables_dir.rstrip("/")).orderBy("published_at").collect()
    return [r["path"] for r in rows]
