"""Shared output folders for jobs that write intermediate or final tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="hourweave-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a small, reused intermediate table to the shared checkpoint folder and cut its lineage.

    Jobs that compare many curves reference the same curve table several
    times; without a cut every reference re-plans (and may recompute) the
    whole chain from the raw tables.  The checkpoint is reliable storage, so a
    lost executor does not force a recomputation from scratch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
