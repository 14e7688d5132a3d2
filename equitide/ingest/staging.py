"""Load CSV uploads into staging tables, processing each file exactly once.

Every staging table has a ledger of processed and failed files. The rows, ledger and high-water
mark are committed atomically, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.flows import INSTITUTIONS, net_flows
from equitide.functions.hashing import change_hash
from equitide.functions.logic import (
    any_null,
    first_matching_label,
    null_as_false,
    matching_labels,
)
from equitide.ingest import feeds, marks
from equitide.quality import conditions
from equitide.scratch import checkpoint
from equitide.sources.csv_feeds import CsvFeed
from equitide.sources.store import Table, Transaction
from equitide.sources.tables import CORE_AMOUNTS, FILING_KEY
from equitide.sources.uploads import feed_files

STAGED_PRICES = Table("staging.daily_prices")
STAGED_FINANCIALS = Table("staging.quarterly_financials")
# Validated files have separate tables and ledgers. Only these are published.
CHECKED_PRICES = Table("staging.checked_prices")
CHECKED_FINANCIALS = Table("staging.checked_financials")
STAGED_FLOWS = Table("staging.institutional_flows")
STAGED_ACTIONS = Table("staging.corporate_actions")
STAGED_CONSTITUENTS = Table("staging.index_constituents")

# Metadata stored in addition to the feed's fields, its derived columns and ``source_file``.
LINEAGE_COLUMNS = (
    "line_number",
    "line_count",
    "received_at",
    "job_name",
    "run_id",
    "load_timestamp",
)


def get_ledger_table(table: Table) -> Table:
    """Return the ledger of processed and failed files for a staging table."""
    return Table(f"{table.name}_files")


def get_quarantine_table(table: Table) -> Table:
    """Return the table that holds a staging table's quarantined rows, each with a ``reason``."""
    return Table(table.name.replace("staging.", "quarantine.unusable_"))


def find_new_files(
    run: Transaction, uploads: DataFrame, feed_name: str, table: Table
) -> DataFrame:
    """Return the feed's files that are not yet in the staging table's ledger."""
    files = feed_files(uploads, feed_name)
    ledger = get_ledger_table(table)
    return (
        files.join(run.read(ledger), "file_path", "left_anti")
        if run.has(ledger)
        else files
    )


def quarantine_invalid_rows(
    run: Transaction, table: Table, df: DataFrame, errors: Mapping[str, Column]
) -> DataFrame:
    """Quarantine invalid rows that are not already quarantined, and return the valid rows."""
    quarantine = get_quarantine_table(table)
    reason = first_matching_label(errors)
    invalid_rows = df.withColumn("reason", reason).filter(F.isnotnull("reason"))
    if run.has(quarantine):
        invalid_rows = invalid_rows.subtract(
            run.read(quarantine).select(*invalid_rows.columns)
        )
    run.append(quarantine, invalid_rows)
    return df.filter(reason.isNull())


def stage_files(
    run: Transaction,
    uploads: DataFrame,
    feed: CsvFeed,
    table: Table,
    *,
    wanted: Column | None = None,
    errors: Mapping[str, Column] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> int:
    """Append the rows of new files that match the ``wanted`` filter, and return the row count.

    If any matching row meets an ``errors`` condition, its whole file fails and is not staged.
    """
    ledger = get_ledger_table(table)
    files = find_new_files(run, uploads, feed.name, table)
    row_filter = F.col("line_number").isNotNull() & (
        F.lit(True) if wanted is None else wanted
    )
    flags = {
        code: F.bool_or(row_filter & error) for code, error in (errors or {}).items()
    }
    records = checkpoint(feed.records(files).drop("in_header", "text"))
    file_statuses = (
        records.groupBy("file_path")
        .agg(
            F.count_if(row_filter).alias("row_count"),
            matching_labels(flags).alias("reasons"),
        )
        .withColumn(
            "status", F.when(F.size("reasons") == 0, "PROCESSED").otherwise("FAILED")
        )
    )
    run.append(ledger, run.stamped(file_statuses))

    if errors:
        failed_files = run.written(ledger).filter(F.col("status") == "FAILED")
        records = records.join(failed_files, "file_path", "left_anti")
    staged = records.filter(row_filter).select(
        *feed.columns,
        *[value.alias(name) for name, value in (derived or {}).items()],
        F.col("file_path").alias("source_file"),
        "line_number",
        "received_at",
    )
    return run.append(table, run.stamped(staged, "load_timestamp"))


def load_prices(run: Transaction, uploads: DataFrame, as_of: date) -> int:
    """Stage the prices past the high-water mark, or all if there is none, and advance the mark."""
    high_water_mark = marks.read_high_water_mark(run, STAGED_PRICES)
    price_date = F.col("price_date")
    errors = {
        "NULL_FIELD": any_null(["security_id", "close_price"]),
        "NON_POSITIVE": conditions.non_positive_price(),
        "FUTURE_DATE": price_date > as_of,
    }
    is_new = price_date > high_water_mark if high_water_mark else price_date.isNotNull()
    count = stage_files(
        run, uploads, feeds.PRICES, STAGED_PRICES, wanted=is_new, errors=errors
    )
    if count:
        latest_date = run.written(STAGED_PRICES).agg(F.max(price_date)).first()[0]
        marks.set_mark(run, STAGED_PRICES, latest_date, count)
    return count


def load_checked_prices(run: Transaction, uploads: DataFrame) -> int:
    """Stage all rows of validated price files, including backfills and corrections."""
    return stage_files(run, uploads, feeds.PRICES, CHECKED_PRICES)


def load_checked_financials(run: Transaction, uploads: DataFrame) -> int:
    """Stage validated statement files."""
    return load_financials(run, uploads, CHECKED_FINANCIALS)


def load_financials(
    run: Transaction, uploads: DataFrame, table: Table = STAGED_FINANCIALS
) -> int:
    """Stage statements with a change-detection hash and count balance sheet mismatches."""
    count = stage_files(
        run,
        uploads,
        feeds.FINANCIALS,
        table,
        errors={
            "NULL_KEY": any_null(FILING_KEY),
            "PUBLISHED_EARLY": conditions.published_before_period_end(),
        },
        derived={
            "hash_diff": change_hash(CORE_AMOUNTS),
            "is_imbalanced": null_as_false(conditions.balance_sheet_mismatch()),
        },
    )
    run.counts["unbalanced_sheets"] = run.written(table).filter("is_imbalanced").count()
    return count


def load_flows(run: Transaction, uploads: DataFrame) -> int:
    """Stage institutional flows with net flows per investor category."""
    return stage_files(
        run, uploads, feeds.FLOWS, STAGED_FLOWS, derived=net_flows(*INSTITUTIONS)
    )


def load_corporate_actions(run: Transaction, uploads: DataFrame) -> int:
    """Stage corporate actions with their free-text details intact."""
    return stage_files(run, uploads, feeds.CORPORATE_ACTIONS, STAGED_ACTIONS)


def load_index_constituents(run: Transaction, uploads: DataFrame) -> int:
    """Stage index membership periods."""
    return stage_files(run, uploads, feeds.INDEX_CONSTITUENTS, STAGED_CONSTITUENTS)
