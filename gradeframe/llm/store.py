"""Where intermediate results live while a job runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_shared_folder(spark: SparkSession) -> None:
    """Point the context at the folder that the session names for checkpoints.

    A local session without one gets a new temporary folder; a cluster has no
    such fallback, because its machines do not see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="gradeframe-llm-")
    context.setCheckpointDir(folder)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps
    neither repeat its work nor lose it with an executor."""
    use_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder for one run, under the shared one; it does not exist yet."""
    use_shared_folder(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
