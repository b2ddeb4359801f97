"""Session-level settings the jobs rely on.

Jobs never create a session.  Stored tables, stream checkpoints and scratch
folders live under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be reachable from every executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set with
    ``SparkContext.setCheckpointDir``).  Raises when neither is set, because a
    machine-local fallback would silently break on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that store tables or streams"
        )
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, unique per call."""
    return f"{shared_root(spark)}/strata/{label}/{run_id()}"


def measured(frame: DataFrame, label: str) -> DataFrame:
    """Store a frame in a new shared folder and read it back.

    Spark then plans joins with the frame's real size: it broadcasts a small
    one without shuffling the large side first, and shuffles both otherwise.
    """
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
