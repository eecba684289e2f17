"""Locations a job may write scratch data to, taken from the running session.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage intermediate results use the
cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.  It is only filled in when
the session has none: then a folder under the session's warehouse directory is used, which
is shared storage on a cluster (never a machine-local temporary folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, falling back to ``<warehouse>/_qadump_checkpoints``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_qadump_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps any folder the session already names."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/qadump-{purpose}-{uuid.uuid4().hex[:12]}"
