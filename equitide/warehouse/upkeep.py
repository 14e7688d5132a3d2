"""Table maintenance: clustering, compaction, retention, file lifecycle, skew and size reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.logic import first_matching_label
from equitide.functions.numeric import percent, safe_divide
from equitide.ingest.staging import STAGED_FLOWS
from equitide.operators.keys import union_with_table_name
from equitide.sources.folders import list_input_files
from equitide.sources.store import JOB_LOG, Table, Transaction
from equitide.warehouse.facts import PRICE_FACT
from equitide.warehouse.vault import METRIC_VAULT

CLUSTERED_PRICES = Table(
    "integration.price_history",
    "price_date",
    clustered_by=("price_date", "security_id", "row_id"),
)
LIFECYCLE_PLAN = Table("control.landing_lifecycle_plan")

# Lifecycle rule for each landing zone, as (action, minimum file age in days).
LIFECYCLE = {
    "raw": ("ARCHIVE", 90),
    "processed": ("DELETE", 180),
    "quarantine": ("ARCHIVE", 30),
}
# Age threshold in years for each lower-cost storage tier.
TIERS = {"COLD": 5, "WARM": 2}


@dataclass(frozen=True)
class Retention:
    """Retention policy for a zone's table: rows expire when ``dated_by`` is over ``period`` old."""

    zone: str
    table_name: str
    dated_by: str
    period: str
    identified_by: str = "row_id"

    @property
    def table(self) -> Table:
        return Table(f"{self.zone}.retained_{self.table_name}")

    @property
    def archive(self) -> Table:
        return Table(f"archive.{self.table_name}")

    def cutoff(self, as_of: date) -> Column:
        return _retention_cutoff(as_of, self.period)


def _retention_cutoff(as_of: date, period: str) -> Column:
    return (F.lit(as_of) - F.expr(f"INTERVAL {period}")).cast("date")


RETENTION = (
    Retention("staging", "institutional_flows", "load_timestamp", "7 DAYS"),
    Retention("integration", "quarterly_financials", "reporting_period_end", "2 YEARS"),
    Retention("presentation", "daily_prices", "price_date", "5 YEARS"),
    Retention("audit", "query_audit_log", "query_timestamp", "7 YEARS", "query_id"),
)
# The same retention periods for a persistent store. Vaults used to rebuild facts never expire.
STORED_RETENTION = (
    (STAGED_FLOWS, "load_timestamp", "7 DAYS"),
    (METRIC_VAULT, "reporting_period_end", "2 YEARS"),
    (PRICE_FACT, "price_date", "5 YEARS"),
    (JOB_LOG, "start_time", "7 YEARS"),
)


def expire(
    run: Transaction, table: Table, date_col: str, period: str, as_of: date
) -> int:
    """Move a stored table's expired rows to ``archive`` and return the number of rows moved.

    If the table is partitioned by ``date_col``, only the partition with the cutoff is rewritten.
    """
    last_expired_date = run.spark.range(1).select(
        _retention_cutoff(as_of, period)
    ).first()[0] - timedelta(1)
    archive = Table(f"archive.{table.name.replace('.', '_')}")
    row_date = F.col(date_col).cast("date")
    if table.split_by == date_col:
        expired_df = run.read_between(table, None, last_expired_date)
        if archived_count := run.append(archive, expired_df):
            run.replace_between(table, expired_df.limit(0), None, last_expired_date)
    elif archived_count := run.append(
        archive, run.read(table).filter(row_date <= last_expired_date)
    ):
        run.replace(
            table,
            run.read(table).filter(row_date.isNull() | (row_date > last_expired_date)),
        )
    return archived_count


def prune(run: Transaction, df: DataFrame, policy: Retention, as_of: date) -> DataFrame:
    """Archive expired rows, overwrite the table with the retained rows and report both counts.

    Rows with a null date are retained, and no row is archived twice.
    """
    row_date = F.col(policy.dated_by)
    cutoff = policy.cutoff(as_of)
    typed_cutoff = cutoff.cast(df.schema[policy.dated_by].dataType)
    expired_df = df.filter(row_date < typed_cutoff)
    if run.has(policy.archive):
        expired_df = expired_df.join(
            run.read(policy.archive), policy.identified_by, "left_anti"
        )
    archived_count = run.append(policy.archive, expired_df)
    run.replace(policy.table, df.filter(row_date.isNull() | (row_date >= typed_cutoff)))
    return run.read(policy.table).agg(
        F.lit(policy.zone).alias("zone"),
        F.lit(policy.table_name).alias("table_name"),
        cutoff.alias("cutoff_date"),
        F.count("*").alias("rows_kept"),
        F.lit(archived_count).cast("long").alias("rows_expired"),
        F.min(row_date).cast("date").alias("oldest_kept"),
    )


def compact(run: Transaction, table: Table, max_writes: int = 20) -> None:
    """Compact partitions fragmented by many small appends, without changing their data."""
    fragmented = {
        partition
        for partition, writes in run.writes_per_part(table).items()
        if writes > max_writes
    }
    if fragmented:
        run.replace(table, run.read(table, fragmented).hint("rebalance"), fragmented)


def summarize_prices_by_month(prices: DataFrame) -> DataFrame:
    """Return monthly counts, date ranges and checksums for validating a rewritten price table."""
    return prices.groupBy(F.trunc("price_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("security_id").alias("security_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("close_price").alias("close_sum"),
    )


def build_lifecycle_plan(uploads: DataFrame, as_of: date) -> DataFrame:
    """Return each file's size, age and action (KEEP, ARCHIVE or DELETE) without applying it."""
    path_parts = F.split("file_path", "/")
    action_exprs = [
        F.when((F.col("zone") == zone) & (F.col("age_days") >= min_age_days), action)
        for zone, (action, min_age_days) in LIFECYCLE.items()
    ]
    return (
        uploads.groupBy("file_path")
        .agg(
            F.max(F.octet_length("body")).cast("long").alias("bytes"),
            F.datediff(F.lit(as_of), F.min("received_at").cast("date")).alias(
                "age_days"
            ),
        )
        .withColumns({"zone": F.get(path_parts, 0), "feed": F.get(path_parts, 1)})
        .withColumn("action", F.coalesce(*action_exprs, F.lit("KEEP")))
    )


def summarize_lifecycle_plan(plan: DataFrame) -> DataFrame:
    """Return the file count, total size and maximum age per zone, feed and action."""
    return plan.groupBy("zone", "feed", "action").agg(
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("age_days").alias("oldest_age_days"),
    )


def measure_key_skew(
    tables: Mapping[str, DataFrame], key: str = "security_id"
) -> DataFrame:
    """Measure each table's data skew from its row counts per value of ``key``."""
    keys_df = union_with_table_name(
        {name: df.select(key).dropna() for name, df in tables.items()}
    )
    rows_per_key = F.col("count")
    skew = F.col("skew_ratio")
    return (
        keys_df.groupBy("table_name", key)
        .count()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("key_count"),
            F.sum(rows_per_key).alias("row_count"),
            F.min(rows_per_key).alias("min_rows"),
            F.max(rows_per_key).alias("max_rows"),
            F.min(F.struct(-rows_per_key, key))[key].alias(f"top_{key}"),
            percent(F.max(rows_per_key), F.sum(rows_per_key)).alias("top_share_pct"),
            safe_divide(F.max(rows_per_key), F.min(rows_per_key)).alias("skew_ratio"),
        )
        .withColumn(
            "advice",
            first_matching_label({"HIGH": skew > 2, "MEDIUM": skew > 1.5}, "OK"),
        )
    )


def measure_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, files and bytes of tables read directly from files. Scans no data columns."""

    def measure_size(df: DataFrame) -> DataFrame:
        file_stats = list_input_files(df).agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("length")).alias("total_bytes"),
        )
        return file_stats.select(df.agg(F.count("*")).scalar().alias("row_count"), "*")

    sizes = union_with_table_name(
        {name: measure_size(df) for name, df in tables.items()}
    )
    return sizes.withColumn("bytes_per_row", safe_divide("total_bytes", "row_count"))


def count_rows_by_storage_tier(df: DataFrame, date_col: str, as_of: date) -> DataFrame:
    """Count rows per age-based storage tier. Rows with a null date are classified as HOT."""
    row_date = F.col(date_col)
    tier_conditions = {
        tier: row_date < F.add_months(F.lit(as_of), -12 * years)
        for tier, years in TIERS.items()
    }
    return df.groupBy(first_matching_label(tier_conditions, "HOT").alias("tier")).agg(
        F.count("*").alias("row_count"),
        F.min(row_date).alias("first_date"),
        F.max(row_date).alias("last_date"),
    )
