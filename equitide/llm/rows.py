"""Row keys and helpers for joining results back to documents without needlessly shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from equitide.scratch import checkpoint, create_scratch_dir

ROW_KEY = ["row_hash", "id_hash"]

BROADCAST_BYTES_SETTING = "spark.equitide.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64


def row_key(
    id_col: Column | str = "doc_id", content_col: Column | str = "text"
) -> list[Column]:
    """Return the two non-null ``ROW_KEY`` columns. Content distinguishes rows that share an id."""
    return [
        F.xxhash64(id_col, content_col).alias("row_hash"),
        F.xxhash64(id_col).alias("id_hash"),
    ]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest each row in a ``document`` struct to avoid name collisions."""
    return documents.select(*row_key(), F.struct("*").alias("document"))


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is within the threshold.

    ``extra_bytes`` is the size of a row's strings and arrays.
    """
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    observation = Observation()
    df = checkpoint(
        df.observe(observation, F.sum(F.lit(extra_bytes) + ROW_BYTES).alias("bytes"))
    )
    return F.broadcast(df) if (observation.get["bytes"] or 0) <= int(threshold) else df


def written(df: DataFrame, label: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back to enable column pruning."""
    path = f"{create_scratch_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
