"""Session settings the jobs rely on, and where they may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Names the folder of the model registry that training adds to and scoring reads.
REGISTRY_SETTING = "spark.tickwise.registry"


def registry_folder(spark: SparkSession, path: str | None = None) -> str | None:
    """The model registry: ``path``, or else the one that the session's setting names, or None."""
    return path or spark.conf.get(REGISTRY_SETTING, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write tables, stream checkpoints and reliable RDD checkpoints under
    it. It must be a folder every executor can reach (HDFS, S3, a shared
    mount); a machine-local temporary folder would lose data on executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a fresh local folder is shared by
        # every task. On a cluster the setting must name a shared folder.
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or "
            "checkpoints need a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickwise/{job}/{run_id or uuid.uuid4().hex}"
