"""Working folders of a job.

Jobs that materialize intermediate results (checkpoints, staging, stream
progress, stored warehouse tables) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; each run takes a fresh sub-folder so concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a fresh folder of this run and read back.

    For results used several times: a lost executor costs only the tasks it was
    running, and joins with the result can be split by adaptive execution.
    """
    folder = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
