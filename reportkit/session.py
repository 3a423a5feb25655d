"""Spark session settings and the shared working folder.

Jobs that persist intermediate tables (streaming state, merged histories, iterative
graph steps) write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors and survives the loss of any of them, unlike
a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime sizes
# (broadcast only when the measured side is small, sort-merge otherwise), splits skewed
# shuffle partitions of hot keys, and coalesces small partitions after a shuffle.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys, per-key aggregates) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reportkit", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    Only a local-mode session without the setting gets a fresh folder of its own;
    a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="reportkit-ckpt-")
    sc.setCheckpointDir(folder)
    current = sc.getCheckpointDir()
    return (current or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A named folder under the shared checkpoint folder.

    With ``fresh=True`` the name gets a unique suffix, so each run writes to a folder
    nobody else uses and no earlier output has to be deleted.
    """
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return os.path.join(base, "reportkit", f"{name}{suffix}")
