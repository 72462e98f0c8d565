"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "harvestar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Jobs write their tables, markers and checkpoints below it, so every executor sees them.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return found.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint folder, for one run of one job."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
