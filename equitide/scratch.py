"""Materialise intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from equitide.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="equitide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def observe_row_count(
    df: DataFrame, only: Column | None = None
) -> tuple[DataFrame, Observation]:
    """Attach a row count metric, available as ``observation.get["rows"]`` after the first action."""
    observation = Observation()
    row_count = F.count(F.lit(1)) if only is None else F.count_if(only)
    return df.observe(observation, row_count.alias("rows")), observation


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    df, observation = observe_row_count(df)
    return checkpoint(df), observation.get["rows"]


def parked(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet, which takes far less space than ``checkpoint``."""
    path = f"{create_scratch_dir(df.sparkSession, 'parked')}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
