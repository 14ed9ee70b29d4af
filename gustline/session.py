"""Session helpers: UTC pinning and the shared working folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gustline") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def pin_utc(spark: SparkSession) -> None:
    """All jobs read and write timestamps as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the folder named by ``spark.checkpoint.dir``. A local session may leave it
    unset: it gets a temporary folder, registered as its checkpoint folder so that later
    calls find it. A cluster session must name one, because its executors and its driver
    see each other's files nowhere else.
    """
    context = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not configured:
        master = context.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="gustline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of a job under the shared root."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
