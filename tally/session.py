"""Session settings and output locations shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date and time arithmetic, and
# adaptive execution so that shuffle partitions coalesce and skewed joins split.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def _rdd_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the conf.
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a folder every executor can reach).
    In local mode, when it is unset, a fresh folder is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _rdd_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tally-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the conf.
        pass
    return root


def output_dir(spark: SparkSession, name: str, path: str | None = None) -> str:
    """Where a job writes: ``path`` when given, else a new folder under the checkpoint root."""
    if path:
        return path.rstrip("/")
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
