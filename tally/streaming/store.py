"""Where streaming and incremental jobs keep their state.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder; each job gets its own sub-folder. The
folder is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; streaming and incremental jobs need a shared folder")
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's checkpoint, state and outputs."""
    return f"{checkpoint_root(spark)}/tally-{name}-{uuid.uuid4().hex}"
