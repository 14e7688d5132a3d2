"""Run each warehouse job on a data directory against a temporary store and return its output.

Incremental jobs run an initial load followed by an incremental load, as they would in production.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.concurrency import map_concurrently
from equitide.dates import AS_OF, UPLOADS_AS_OF
from equitide.functions.calendar import start_of_day
from equitide.market import Market, records
from equitide.market.adjustment import adjusted_columns
from equitide.operators.keys import union_with_table_name, semi_join, union_all
from equitide.scratch import checkpoint
from equitide.sources.store import Snapshot, Store
from equitide.sources.tables import CORE_AMOUNTS, FILING_KEY, PRICE_KEY, SCHEMAS
from equitide.warehouse import (
    date_dimension,
    dimensions,
    reloads,
    upkeep,
)

# Records loaded before this date form the initial load; the rest form the incremental load.
INCREMENT_START = date(2024, 1, 1)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")

# Exchange notices in the order issued, each as (closed dates, opened dates).
CALENDAR_NOTICES = (
    (
        ("2021-03-17", "2022-04-21", "2023-11-09", "2024-03-25", "2024-11-01"),
        ("2023-10-02", "2024-03-09"),
    ),
    (("2024-10-31",), ("2024-03-25",)),
)
# First and last trading days in the price history.
PRICE_HISTORY = (date(2019, 1, 1), date(2024, 6, 28))

# The fastest-growing tables, mapped to their date columns.
LARGE_TABLES = {
    "daily_prices": "price_date",
    "institutional_flows": "flow_date",
    "quarterly_financials": "reporting_period_end",
}


def _loaded_before(cutoff: date = INCREMENT_START) -> Column:
    return F.col("load_timestamp") < start_of_day(cutoff)


def _merge_in_two_batches(
    source_df: DataFrame, job_name: str, merge: Callable
) -> Snapshot:
    store = Store.temporary(source_df.sparkSession)
    for batch_filter in (_loaded_before(), ~_loaded_before()):
        with store.transaction(job_name) as run:
            merge(run, source_df.filter(batch_filter))
    return store.snapshot()


def _create_store_with_securities(market: Market) -> Store:
    store = Store.temporary(market.spark)
    with store.transaction("dim_security") as run:
        dimensions.build_security_dimension(run, market["security_master"])
    return store


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from 2000 to 2030, flagging dates that have prices."""
    with Store.temporary(spark).transaction("dim_date") as run:
        date_dimension.build_date_dimension(
            run, Market(spark, data_dir)["daily_prices"]
        )
    return run.read(date_dimension.DIM_DATE)


def trading_calendar_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exchange's holiday notices to the calendar and reconcile it with price data."""
    prices = Market(spark, data_dir)["daily_prices"]
    store = Store.temporary(spark)
    with store.transaction("dim_date") as run:
        date_dimension.build_date_dimension(run, prices)
    for notice in CALENDAR_NOTICES:
        closed, opened = ([date.fromisoformat(day) for day in days] for days in notice)
        with store.job("update_calendar") as run:
            date_dimension.apply_calendar_list(run, closed, opened)
    return date_dimension.reconcile_with_prices(
        run.read(date_dimension.DIM_DATE), prices, *PRICE_HISTORY
    )


def trading_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trading and non-trading days that have prices in each fiscal year."""
    prices = Market(spark, data_dir)["daily_prices"]
    return date_dimension.calendar_summary(date_dimension.date_dimension(prices))


def dim_security_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 security dimension from security master snapshots."""
    return _create_store_with_securities(Market(spark, data_dir)).read(
        dimensions.DIM_SECURITY
    )


def dim_security_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest master rows into the mid-2023 dimension and report each version's status."""
    snapshots = Market(spark, data_dir).snapshots
    store = Store.temporary(spark)
    is_initial = F.col("snapshot_date") < date(2023, 7, 1)
    table = dimensions.DIM_SECURITY
    tracked_cols = ["security_name", "sector", "market_cap_category"]
    with store.transaction("dim_security") as initial_run:
        initial_run.replace(
            table,
            dimensions.security_dimension(snapshots.filter(is_initial), tracked_cols),
        )
    with store.transaction("dim_security_changes") as merge_run:
        dimensions.apply_security_changes(merge_run, snapshots.filter(~is_initial))
    return dimensions.with_merge_status(
        merge_run.read(table), initial_run.read(table)
    ).drop("security_key")


def dim_sector_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector and industry dimension, with counts of listed securities."""
    with Store.temporary(spark).transaction("dim_sector") as run:
        dimensions.build_sector_dimension(
            run, Market(spark, data_dir)["security_master"]
        )
    return run.read(dimensions.DIM_SECTOR)


def dim_index_constituents_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index membership dimension, merging overlapping intervals into disjoint ones."""
    market = Market(spark, data_dir)
    with _create_store_with_securities(market).transaction(
        "dim_index_constituents"
    ) as run:
        dimensions.build_index_dimension(run, market["index_constituents"])
    return run.read(dimensions.DIM_INDEX_CONSTITUENTS)


def security_hub_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the security master into a Data Vault hub and satellite, and return them joined."""
    with Store.temporary(spark).transaction("security_hub_satellite") as run:
        dimensions.build_hub_and_satellite(
            run, Market(spark, data_dir)["security_master"]
        )
    return run.read(dimensions.SECURITY_HUB).join(
        run.read(dimensions.SECURITY_SATELLITE), "hub_key"
    )


def security_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes between consecutive security master snapshots."""
    with Store.temporary(spark).transaction("security_change_log") as run:
        dimensions.build_change_log(run, Market(spark, data_dir)["security_master"])
    return run.read(dimensions.CHANGE_LOG)


def reload_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the dates affected by the incremental load and report the outcome per date."""
    raw_prices = Market(spark, data_dir)["daily_prices"]
    store = Store.temporary(spark)
    late_prices = raw_prices.filter(~_loaded_before())
    table = reloads.LATEST_PRICES
    with store.transaction("load_prices") as initial_run:
        initial_run.replace(
            table, records.get_latest_prices(raw_prices.filter(_loaded_before()))
        )
    with store.transaction("reload_price_dates") as reload_run:
        reloads.reload_dates(reload_run, raw_prices, late_prices)
    return reloads.build_reload_report(
        initial_run.read(table), reload_run.read(table), late_prices
    )


def insert_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insert-only price table from two batches that overlap on rows loaded in 2022."""
    market = Market(spark, data_dir)
    store = Store.temporary(spark)
    non_null_prices = market["daily_prices"].filter(
        "price_date IS NOT NULL AND close_price IS NOT NULL"
    )
    valid_prices = semi_join(
        non_null_prices, market["security_master"], ["security_id"]
    )
    batch_filters = (
        _loaded_before(date(2023, 1, 1)),
        ~_loaded_before(date(2022, 1, 1)),
    )
    for batch_number, batch_filter in enumerate(batch_filters, start=1):
        batch = valid_prices.filter(batch_filter).select(
            *PRICE_KEY, "row_id", "close_price", "volume"
        )
        with store.transaction("insert_new_prices") as run:
            reloads.insert_new(
                run, batch.withColumn("batch_number", F.lit(batch_number))
            )
    return store.read(reloads.FIRST_PRICES)


def cluster_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price history clustered by date and security, and return a monthly summary."""
    with Store.temporary(spark).transaction("cluster_price_table") as run:
        run.replace(upkeep.CLUSTERED_PRICES, Market(spark, data_dir)["daily_prices"])
    return upkeep.summarize_prices_by_month(run.read(upkeep.CLUSTERED_PRICES))


def retention_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each zone's retention policy and report the retained and archived row counts."""
    market = Market(spark, data_dir)

    def apply_policy(policy: upkeep.Retention) -> DataFrame:
        return upkeep.prune(run, market[policy.table_name], policy, AS_OF)

    with Store.temporary(spark).transaction("retention_prune") as run:
        return union_all(
            map_concurrently(spark, apply_policy, upkeep.RETENTION).values()
        )


def landing_file_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing files by lifecycle action and store the list to archive or delete."""
    plan = checkpoint(
        upkeep.build_lifecycle_plan(
            Market(spark, data_dir)["landing_files"], UPLOADS_AS_OF
        )
    )
    with Store.temporary(spark).transaction("landing_file_lifecycle") as run:
        run.replace(upkeep.LIFECYCLE_PLAN, plan.filter(F.col("action") != "KEEP"))
    return upkeep.summarize_lifecycle_plan(plan)


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data skew on ``security_id`` for each large table."""
    market = Market(spark, data_dir)
    return upkeep.measure_key_skew({name: market[name] for name in LARGE_TABLES})


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, file count and size in bytes of every input table."""
    market = Market(spark, data_dir)
    return upkeep.measure_table_sizes({name: market[name] for name in SCHEMAS})


def storage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each large table's rows by age-based storage tier: hot, warm or cold."""
    market = Market(spark, data_dir)
    tier_counts = {
        name: upkeep.count_rows_by_storage_tier(market[name], date_col, AS_OF)
        for name, date_col in LARGE_TABLES.items()
    }
    return union_with_table_name(tier_counts)
