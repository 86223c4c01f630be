"""Session-level helpers: where jobs put the state they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so that
    every executor can read them and a lost executor loses nothing."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fragstack/{job}-{uuid.uuid4().hex}"
