"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "ridewise") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions from runtime sizes,
    skew-join splitting is on, and timestamps are handled in UTC so that parsed
    text never shifts.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster names shared storage that every executor can reach.  Only when none
    is configured (a local run or a test) a fresh local folder is made and set; on a cluster,
    where other machines could not read it, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="ridewise-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared work folder."""
    return f"{work_dir(spark)}/ridewise-runs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table that several steps of a job read, so that it is computed once, and read it back."""
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local tools (pandas, os) can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
