"""Structured Streaming helpers for reading input files and writing micro-batches to the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from equitide.sources.store import Store, Transaction
from equitide.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of Parquet files, discovered recursively under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own transaction.

    ``every`` is the trigger interval. If omitted, the query processes available data and stops.

    Spark checkpoints a batch as complete only after its transaction commits. Stopping between the
    two replays the batch, so ``process_batch`` must be idempotent.
    """

    def commit_batch(batch: DataFrame, _: int) -> None:
        with store.transaction(job_name) as run:
            process_batch(run, batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{store.root.location}/_bookmarks/{job_name}"
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_path)
