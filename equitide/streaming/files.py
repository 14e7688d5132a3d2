"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equitide.concurrency import map_concurrently
from equitide.functions.hashing import change_hash
from equitide.ingest import feeds, staging
from equitide.ingest.gate import PRICE_VALIDATOR, STATEMENT_VALIDATOR, FeedValidator
from equitide.operators.keys import union_all
from equitide.sources.store import JOB_LOG, Snapshot, Store, Table, Transaction
from equitide.sources.tables import PRICE_KEY
from equitide.sources.uploads import with_bodies
from equitide.streaming.runner import start

RAW_PRICES = Table("staging.raw_prices")
GATED_LOADS = {
    PRICE_VALIDATOR: staging.load_checked_prices,
    STATEMENT_VALIDATOR: staging.load_checked_financials,
}


def gate_stream(
    uploads: DataFrame,
    store: Store,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each price or statement file and route it to staging or quarantine exactly once.

    Dates after ``as_of`` fail validation. Omit it for a stream that runs for days, so that each
    micro-batch uses its own processing date.
    """

    def route_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = with_bodies(batch_df)

        def route_feed(validator: FeedValidator) -> None:
            if validator.check(txn, batch_df, as_of or txn.started_at.date()):
                GATED_LOADS[validator](txn, validator.accepted(txn, batch_df))

        map_concurrently(txn.spark, route_feed, GATED_LOADS)

    return start(uploads, store, "file_gate", route_batch, every)


def file_destinations(snapshot: Snapshot) -> DataFrame:
    """Return the destination (staging or quarantine) of each file validated so far."""
    destination = (
        F.when(F.col("is_valid"), "STAGING")
        .otherwise("QUARANTINE")
        .alias("destination")
    )
    return union_all(
        snapshot.read(validator.verdict_table).select(
            "file_path",
            F.lit(validator.feed.name).alias("feed"),
            destination,
            "record_count",
        )
        for validator in GATED_LOADS
    )


def bookmark_stream(
    uploads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Stage all rows from unprocessed price files, without validation, and add a record hash.

    ``run_number`` identifies the stream run that staged a row. Each run is recorded in the job log.
    """
    job_name = "bookmark_ingest"
    with store.job(job_name):
        snapshot = store.snapshot()
        is_this_job = F.col("job_name") == job_name
        run_number = 1 + (
            snapshot.read(JOB_LOG).filter(is_this_job).count()
            if snapshot.has(JOB_LOG)
            else 0
        )
    derived_columns = {
        "record_hash": change_hash([*PRICE_KEY, "close_price"]),
        "run_number": F.lit(run_number),
    }

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        staging.stage_files(
            txn,
            with_bodies(batch_df),
            feeds.PRICES,
            RAW_PRICES,
            derived=derived_columns,
        )

    return start(uploads, store, job_name, stage_batch, every)
