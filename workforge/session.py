"""Spark session settings and the per-run workspace on shared storage."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# SQL settings every pipeline run relies on: UTC wall clock, strict ANSI casts and
# adaptive query execution (partition coalescing and skew-join splitting at run time).
RUNTIME_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "workforge",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the pipeline's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def run_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's stored tables, under the cluster's checkpoint folder.

    Every call returns a new folder, so runs never see each other's leftovers. A local
    session without that setting gets a new folder; a cluster needs the setting.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="workforge-")
        log.warning("spark.checkpoint.dir is unset; using %s, which suits a single machine only", root)
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return f"{root.rstrip('/')}/workforge/{label}-{uuid.uuid4().hex[:12]}"
