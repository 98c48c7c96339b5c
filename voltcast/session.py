"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "voltcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Session time zone is UTC so that instants format identically everywhere; local
    wall-clock times are carried as TIMESTAMP_NTZ. Adaptive execution is on so that
    small dimension sides are broadcast only after their runtime size is known and
    skewed shuffle partitions are split. Checkpoints that cut lineage inside a job are
    removed once nothing refers to them, so a long-lived session does not fill the
    shared checkpoint folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


@functools.cache
def _private_dir() -> str:
    return tempfile.mkdtemp(prefix="voltcast-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; jobs write their snapshots,
    logs and stream checkpoints below it. Only a local session may leave it unset; it
    then gets one private folder for the life of the process.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = _private_dir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, unique to this run."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "voltcast", *parts)


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job that writes tables."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a reused intermediate in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors (unlike a local one) and keeps
    later plans from recomputing a long lineage once per use.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def busy_partitions(spark: SparkSession) -> int:
    """Partitions for work that takes long on few bytes: at least two per core, or the shuffle setting."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * spark.sparkContext.defaultParallelism, configured)


def spread(texts: DataFrame) -> DataFrame:
    """Deal out rows that are small to read but slow to parse; otherwise each file is one task."""
    return texts.repartition(busy_partitions(texts.sparkSession))
