"""Queries that run each ingest job on a data directory's uploads, using a temporary store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.dates import UPLOADS_AS_OF
from equitide.ingest import entry_points, marks, staging
from equitide.ingest.entry_points import Ingest
from equitide.scratch import checkpoint
from equitide.sources.store import Store
from equitide.sources.tables import InputTables

# The last date of the price history; uploads continue from there.
HISTORY_HIGH_WATER_MARK = date(2024, 6, 28)


def _run_ingest_job(
    store: Store, data_dir: str, job_name: str, job: Ingest
) -> DataFrame:
    landing_dir = InputTables(store.spark, data_dir).location("landing_files")
    snapshot = job.run(
        store.spark, job_name, landing_dir, store.root.location, UPLOADS_AS_OF
    )
    return snapshot.read(job.table).drop(*staging.LINEAGE_COLUMNS)


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results per price file. Invalid files are quarantined with an alert."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "validate_price_files", entry_points.CHECK_PRICES
    )


def validate_financial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results per statement file. Invalid files are quarantined with an alert."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "validate_financial_files", entry_points.CHECK_STATEMENTS
    )


def daily_prices_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded prices newer than the history and return them with the new high-water mark."""
    store = Store.temporary(spark)
    with store.transaction("set_mark") as run:
        marks.set_mark(run, staging.STAGED_PRICES, HISTORY_HIGH_WATER_MARK)
    staged = _run_ingest_job(store, data_dir, "daily_prices_etl", entry_points.PRICES)
    high_water_mark = marks.read_high_water_mark(
        store.snapshot(), staging.STAGED_PRICES
    )
    return staged.withColumn("high_water_mark", F.lit(high_water_mark))


def quarterly_financials_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded statements with a hash for detecting restatements."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "quarterly_financials_etl", entry_points.STATEMENTS
    )


def financials_long_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long-format statements (one metric per row) to one wide row per filing."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "financials_long_pivot", entry_points.LONG_STATEMENTS
    )


def daily_flows_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded institutional flows with net flows per investor category."""
    store = Store.temporary(spark)
    return _run_ingest_job(store, data_dir, "daily_flows_etl", entry_points.FLOWS)


def corporate_actions_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded corporate actions with their free-text details."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "corporate_actions_etl", entry_points.CORPORATE_ACTIONS
    )


def index_constituents_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploaded index membership periods."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "index_constituents_etl", entry_points.INDEX_CONSTITUENTS
    )


def exchange_quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten exchange JSON payloads to one price row per security and day."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "exchange_quotes_ingest", entry_points.QUOTES
    )


def category_flows_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot market-wide flow reports to wide format and reconcile their reported net flows."""
    store = Store.temporary(spark)
    return _run_ingest_job(
        store, data_dir, "category_flows_ingest", entry_points.MARKET_FLOWS
    )


def macro_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union macro uploads of both formats into one staging table, deduplicated by key."""
    store = Store.temporary(spark)
    return _run_ingest_job(store, data_dir, "macro_feed_union", entry_points.MACRO)


def high_water_mark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-water marks and row counts per daily price load, and store the final mark."""
    runs = checkpoint(
        marks.simulate_incremental_loads(
            InputTables(spark, data_dir)["daily_prices"], "price_date"
        )
    )
    high_water_mark, rows_loaded = runs.agg(
        F.max("mark_after"), F.sum("rows_loaded")
    ).first()
    if high_water_mark:
        with Store.temporary(spark).transaction("high_water_mark_replay") as run:
            marks.set_mark(run, staging.STAGED_PRICES, high_water_mark, rows_loaded)
    return runs
