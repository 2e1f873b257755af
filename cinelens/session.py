"""Where jobs keep their durable working state.

Streaming checkpoints, versioned snapshots and job outputs that a query
reads back all live under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor or a restarted driver can
reach them. The setting is read from the session; a folder of our own is
created only when the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that keep state"
            )
        root = tempfile.mkdtemp(prefix="cinelens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/cinelens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back.

    What follows reads the table instead of computing it again, also after an
    executor is lost, and joins know its size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
