"""Where a job writes: step tables, capture stores, checkpoints and replay scratch.

All writes go beneath one shared folder so that every executor sees them. The folder
is the session's ``spark.checkpoint.dir`` when it is set (the cluster's shared
checkpoint location). A local session without it uses a ``_rowtrail`` folder inside its
``spark.sql.warehouse.dir``; on a cluster that may be a folder on one machine's disk, so
there the setting is required. Each run takes a fresh sub-folder, so two runs never
share or clear each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session writes job data under."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/") + "/_rowtrail"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rowtrail"


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (created on first write)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")
