"""Session settings and the shared work folder.

Jobs that write tables take their output folder as an argument.  The job
functions that run straight from a folder of source tables write under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors (HDFS, S3, ...).  A fresh sub-folder is taken for every run, so
runs never overwrite each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock and adaptive execution with
# partition coalescing and skew splitting.  Partitioned writes ask for dynamic
# partition overwrite per write, so other writes in the session are unaffected.
# A JSON object that repeats a member is still valid JSON; the last one counts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(app: str = "cohortlake", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session settings the jobs rely on."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  In local mode, where every
    task runs in this process, a new temporary folder is taken when the
    setting is absent, and it becomes the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cohortlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the shared root."""
    return os.path.join(shared_root(spark), "cohortlake", job, uuid.uuid4().hex)
