"""Session settings and the shared working folder.

Library functions use the caller's session.  ``build_session`` is a
convenience for scripts and tests; on a cluster the caller's own session
(with its own ``spark.checkpoint.dir``) is used instead.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries and runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text scoring is CPU-heavy per byte: keep small shuffles split across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "postmood", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Day and hour buckets are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and models.

    Uses ``spark.checkpoint.dir`` from the session.  Only a local master may
    leave it unset: a fresh local folder is then registered as the checkpoint
    directory.  On a cluster each machine would write to its own disk, so an
    unset folder is an error there.
    """
    context = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or context.getConf().get("spark.checkpoint.dir", None))
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not re.match(r"local(\[[^\]]*\])?$", context.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all "
                           "executors share; checkpoints, stores and models are kept there.")
    local = tempfile.mkdtemp(prefix="postmood-")
    context.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the working folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
