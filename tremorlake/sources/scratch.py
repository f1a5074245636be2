"""Scratch directories on shared storage that survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tremorlake/{prefix}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch directory and read them back. The files are deleted on application exit.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    the actual table size for choosing between broadcast and shuffle joins.
    """
    path = work_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    Location(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
