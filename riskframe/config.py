"""Session-level helpers: where shared intermediate tables and checkpoints go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory). Jobs that cut lineage or write work tables put them
    below this folder so that every executor can reach them. Only a local
    session without the setting gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
            )
        # A single-machine session has one file system, so a fresh scratch folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="riskframe-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/riskframe/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
