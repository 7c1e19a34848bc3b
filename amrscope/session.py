"""Spark session helpers.

Jobs never create their own session; they take one.  These helpers are for
command-line runs and tests, and for finding the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions, so hot keys do not pin one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "amrscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; a job that needs to cut lineage or keep
    streaming progress writes below it.  It is an error to run such a job
    without the setting, because a machine-local folder does not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, purpose: str) -> str:
    """A new folder for a job's side outputs (score tables, importances,
    saved models): below ``amrscope.output.dir`` when set, else below the
    shared checkpoint folder."""
    root = spark.conf.get("amrscope.output.dir", None)
    base = root.rstrip("/") if root else f"{checkpoint_root(spark)}/outputs"
    return f"{base}/{purpose}-{uuid.uuid4().hex}"
