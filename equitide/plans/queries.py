"""Run each multi-stage job on a data directory with a temporary store and return its output."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.dates import AS_OF, UPLOADS_AS_OF
from equitide.functions.numeric import safe_divide
from equitide.market import Market
from equitide.operators.keys import union_all
from equitide.plans import daily_run, metered_load, serving
from equitide.sources.literals import single_row_df
from equitide.sources.store import Store
from equitide.sources.tables import (
    FILING_KEY,
    FLOW_KEY,
    INSTITUTIONAL_AMOUNTS,
    PRICE_KEY,
    InputTables,
)
from equitide.warehouse import dimensions, macro_fact

# Load cutoffs for five consecutive daily runs; the last two have no cutoff.
RUN_CUTOFFS = (date(2024, 6, 27), date(2024, 6, 28), date(2024, 6, 29), None, None)


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds into one store and return monthly control totals for the published tables."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    daily_run.run_warehouse(
        store, inputs, inputs.location("landing_files"), UPLOADS_AS_OF
    )
    return daily_run.control_totals(store.snapshot())


def etl_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, output and dropped record counts and throughput for each price load stage."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    metered_load.load_prices_with_metrics(
        store, inputs["daily_prices"], inputs["security_master"]
    )
    metrics_df = store.read(metered_load.STAGE_METRICS)
    return metrics_df.drop(
        "job_name", "job_run_id", "start_time", "status", "error_message"
    )


def index_member_factsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index member's ratios, returns, market cap percentile and sector return."""
    snapshot = serving.ensure_analyst_tables(
        Store.temporary(spark), Market(spark, data_dir), AS_OF
    )
    return serving.all_member_factsheets(snapshot, AS_OF)


def recent_returns_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 90 days of published returns per security, numbered newest first."""
    snapshot = serving.ensure_returns_table(
        Store.temporary(spark), Market(spark, data_dir)
    )
    return serving.all_returns_extracts(snapshot, AS_OF, days=90)
