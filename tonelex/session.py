"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from runtime
# sizes (broadcast when a side turns out small, split skewed partitions) and
# coalesces the many small shuffle partitions of the tiny test scales.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tonelex",
                  extra: dict | None = None, driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    In local mode the driver is also the only executor, so its memory is
    the one that matters.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, which is then also set
    as the checkpoint folder.  A cluster session without it is an error:
    machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tonelex-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's output inside the work folder.

    With ``fresh`` the folder name carries a unique suffix, so a run never
    sees files of an earlier run.
    """
    base = work_dir(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return os.path.join(base, f"{name}{suffix}") if "://" not in base else f"{base}/{name}{suffix}"
