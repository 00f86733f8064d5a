"""Session-level settings the jobs rely on.

Jobs that cut lineage or keep streaming progress write under the folder that
the session names in ``spark.checkpoint.dir``.  All executors must share it, so
there is no fallback to a folder of one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("this job keeps data between its steps: start the session with spark.checkpoint.dir set "
                           "to a folder that the driver and all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/segkit/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the folders that ``scratch_path`` gave out in this process; returns how many there were.

    Call it once the results are no longer needed: DataFrames returned by jobs may
    still read these folders.
    """
    jvm, conf, n = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        n += bool(path.getFileSystem(conf).delete(path, True))
    return n
