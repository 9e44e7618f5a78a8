"""Where jobs keep intermediate and output tables.

Everything goes under the session's checkpoint folder, which on a cluster must
be shared storage every executor can reach. It is read from the session; a
local session without one gets a fresh temporary folder, a cluster session
without one is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for job ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "shelfwise", name, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a DataFrame reading it.

    Used where later steps must see exactly the same rows in the same
    partitions (partition ids, iterative algorithms); unlike a cache, the copy
    survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
