"""Dimensions built from security master snapshots.

``snapshots`` always has one row per security and snapshot date. Intervals are half-open.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.calendar import global_date_window
from equitide.functions.logic import first_matching_label, null_as_false
from equitide.market.records import deduplicate_master_snapshots
from equitide.operators.keys import top_n_per_key
from equitide.operators.ordered import OrderedGroups, with_row_number
from equitide.operators.versions import distinct_versions
from equitide.sources.store import Snapshot, Table, Transaction
from equitide.sources.tables import SECURITY_ATTRIBUTES

DIM_SECURITY = Table("presentation.dim_security")
DIM_SECTOR = Table("presentation.dim_sector")
DIM_INDEX_CONSTITUENTS = Table("presentation.dim_index_constituents")
SECURITY_HUB = Table("integration.hub_security")
SECURITY_SATELLITE = Table("integration.sat_security")
CHANGE_LOG = Table("control.security_change_log")

# Each security has at most one row per snapshot date, so there are no hot keys.
SNAPSHOT_GROUPS = OrderedGroups(["security_id"], ["snapshot_date"])
INTERVAL = ("valid_from", "valid_to", "is_current")


def with_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a sequential surrogate key. ``order_by`` must be unique for keys to be deterministic."""
    return with_row_number(df, order_by, key_col).select(key_col, *df.columns)


def security_dimension(
    snapshots: DataFrame, tracked_cols: Sequence[str] = SECURITY_ATTRIBUTES
) -> DataFrame:
    """Return SCD Type 2 versions for each security's first snapshot and each tracked change.

    Surrogate keys are chronological, so rebuilding with newer snapshots preserves existing keys.
    """
    versions = distinct_versions(
        snapshots, SNAPSHOT_GROUPS, tracked_cols, "snapshot_date"
    )
    versions = versions.select("security_id", *tracked_cols, *INTERVAL)
    return with_surrogate_key(versions, "security_key", ["valid_from", "security_id"])


def build_security_dimension(run: Transaction, master_df: DataFrame) -> int:
    """Rebuild the security dimension from the full security master."""
    return run.replace(
        DIM_SECURITY, security_dimension(deduplicate_master_snapshots(master_df))
    )


def current_keys(store_snapshot: Snapshot) -> DataFrame:
    """Return the ``security_key`` of each security's current version."""
    return (
        store_snapshot.read(DIM_SECURITY)
        .filter("is_current")
        .select("security_id", "security_key")
    )


def apply_security_changes(run: Transaction, snapshots: DataFrame) -> None:
    """Merge each security's latest row in ``snapshots`` into the stored SCD Type 2 dimension.

    Rows that match the current version or are not newer than it are ignored, so the merge is
    idempotent. New versions get surrogate keys above the existing maximum.
    """
    stored = run.read(DIM_SECURITY)
    tracked_cols = [name for name in stored.columns if name in SECURITY_ATTRIBUTES]
    attributes = F.struct(*tracked_cols)
    current_versions = stored.filter("is_current").select(
        "security_id",
        F.col("valid_from").alias("open_since"),
        attributes.alias("open_state"),
    )
    is_change = (F.col("snapshot_date") > F.col("open_since")) & (
        attributes != F.col("open_state")
    )
    incoming = (
        top_n_per_key(snapshots, ["security_id"], [F.desc("snapshot_date")])
        .join(current_versions, "security_id", "left")
        .filter(F.col("open_since").isNull() | is_change)
        .select(
            "security_id", *tracked_cols, F.col("snapshot_date").alias("valid_from")
        )
    )
    max_key = stored.agg(F.zeroifnull(F.max("security_key"))).scalar()
    numbered = with_surrogate_key(
        incoming, "security_key", ["valid_from", "security_id"]
    )
    new_versions = numbered.withColumns(
        {
            "security_key": F.col("security_key") + max_key,
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )
    if new_versions.isEmpty():
        return
    end_dates = new_versions.select(
        "security_id", F.col("valid_from").alias("closed_on")
    )
    existing_versions = (
        stored.join(end_dates, "security_id", "left")
        .withColumn("valid_to", F.coalesce("valid_to", "closed_on"))
        .withColumn("is_current", F.isnull("valid_to"))
        .select(*stored.columns)
    )
    run.replace(DIM_SECURITY, existing_versions.unionByName(new_versions))


def with_merge_status(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add each version's merge status as ``effect``: NEW, CHANGED, CLOSED or UNTOUCHED."""
    previously_current = before.filter("is_current").select(
        "security_id", F.col("valid_from").alias("since")
    )
    conditions = {
        "NEW": F.col("since").isNull(),
        "CHANGED": F.col("valid_from") > F.col("since"),
        "CLOSED": (F.col("valid_from") == F.col("since")) & ~F.col("is_current"),
    }
    status = first_matching_label(conditions, default="UNTOUCHED").alias("effect")
    return after.join(previously_current, "security_id", "left").select(
        *after.columns, status
    )


def build_hub_and_satellite(
    run: Transaction,
    master_df: DataFrame,
    tracked_cols: Sequence[str] = ("security_name", "sector"),
) -> None:
    """Write a hub of business keys and a satellite of attribute history, linked by ``hub_key``."""
    securities = master_df.groupBy("security_id").agg(
        F.min("load_timestamp").alias("first_loaded")
    )
    run.replace(
        SECURITY_HUB,
        with_surrogate_key(securities, "hub_key", ["first_loaded", "security_id"]),
    )
    versions = distinct_versions(
        deduplicate_master_snapshots(master_df),
        SNAPSHOT_GROUPS,
        tracked_cols,
        "snapshot_date",
    )
    satellite = versions.join(run.read(SECURITY_HUB), "security_id")
    run.replace(
        SECURITY_SATELLITE,
        satellite.select("hub_key", *tracked_cols, "valid_from", "valid_to"),
    )


def change_counts(snapshots: DataFrame) -> DataFrame:
    """Count inserts, updates and deletes in each snapshot relative to the previous one."""
    security_window = Window.partitionBy("security_id").orderBy("snapshot_date")
    attributes = F.struct(*SECURITY_ATTRIBUTES)
    counts_by_last_seen = (
        snapshots.select(
            "snapshot_date",
            F.lag("snapshot_date").over(security_window).alias("last_seen"),
            (F.lag(attributes).over(security_window) != attributes).alias("is_updated"),
        )
        .groupBy("snapshot_date", "last_seen")
        .agg(F.count("*").alias("size"), F.count_if("is_updated").alias("updated"))
    )
    # Only the group with the latest last_seen date can have been in the previous snapshot.
    snapshot_counts = counts_by_last_seen.groupBy("snapshot_date").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("last_seen", "size", "updated")).alias("recent"),
    )
    date_window = global_date_window("snapshot_date")
    is_consecutive = F.col("recent.last_seen") == F.col("previous_date")
    matched_count = F.when(is_consecutive, F.col("recent.size")).otherwise(0)
    update_count = F.when(is_consecutive, F.col("recent.updated")).otherwise(0)
    return snapshot_counts.withColumn(
        "previous_date", F.lag("snapshot_date").over(date_window)
    ).select(
        "snapshot_date",
        "previous_date",
        (F.col("size") - matched_count).alias("insert_count"),
        update_count.alias("update_count"),
        (F.lag("size", 1, 0).over(date_window) - matched_count).alias("delete_count"),
        (matched_count - update_count).alias("unchanged_count"),
    )


def build_change_log(run: Transaction, master_df: DataFrame) -> int:
    """Rebuild the snapshot change log from the full security master."""
    return run.replace(
        CHANGE_LOG, change_counts(deduplicate_master_snapshots(master_df))
    )


def sector_dimension(snapshots: DataFrame) -> DataFrame:
    """Return all sector and industry pairs, marking those with a listed security as active."""
    security_window = Window.partitionBy("security_id").orderBy("snapshot_date")
    is_listed_now = F.lead("snapshot_date").over(security_window).isNull() & F.isnull(
        "delisting_date"
    )
    industries = (
        snapshots.withColumn("is_listed_now", is_listed_now)
        .dropna(subset="sector")
        .groupBy("sector", "industry")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.count_if("is_listed_now").alias("listed_securities"),
            F.bool_or("is_listed_now").alias("is_active"),
        )
    )
    return with_surrogate_key(
        industries, "sector_key", ["first_seen", "sector", "industry"]
    )


def build_sector_dimension(run: Transaction, master_df: DataFrame) -> int:
    """Rebuild the sector dimension from the full security master."""
    return run.replace(
        DIM_SECTOR, sector_dimension(deduplicate_master_snapshots(master_df))
    )


def stays(memberships: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent index membership intervals (gaps and islands).

    ``is_current`` is derived from the dates, not the provider's flag. The weight comes from the
    latest source interval. If present, ``from_upload`` is true when any source interval has it set.
    """
    upload_aggs = [
        F.bool_or(name).alias(name)
        for name in memberships.columns
        if name == "from_upload"
    ]
    key_cols = ["index_name", "security_id"]
    end_date = F.coalesce("exit_date", F.lit(date.max))
    intervals = (
        memberships.filter(end_date > F.col("effective_date"))
        .groupBy(*key_cols, "effective_date")
        .agg(
            F.max(end_date).alias("ends"), F.max("weight").alias("weight"), *upload_aggs
        )
    )
    window = Window.partitionBy(*key_cols).orderBy("effective_date")
    max_previous_end = F.max("ends").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_entry", ~null_as_false(F.col("effective_date") <= max_previous_end)
        )
        .withColumn("stay", F.count_if("is_entry").over(window))
        .groupBy(*key_cols, "stay")
        .agg(
            F.min("effective_date").alias("effective_date"),
            F.nullif(F.max("ends"), F.lit(date.max)).alias("exit_date"),
            F.max_by("weight", "effective_date").alias("weight"),
            *upload_aggs,
        )
        .drop("stay")
        .withColumn("is_current", F.isnull("exit_date"))
    )


def index_dimension(memberships: DataFrame, security_keys: DataFrame) -> DataFrame:
    """Return membership intervals for known securities, merged so that fact joins never fan out."""
    merged = stays(memberships)
    key_cols = ["index_name", "security_id", "security_key"]
    value_cols = [name for name in merged.columns if name not in key_cols]
    return merged.join(security_keys, "security_id").select(*key_cols, *value_cols)


def build_index_dimension(run: Transaction, memberships: DataFrame) -> int:
    """Rebuild the index membership dimension using keys from the stored security dimension."""
    return run.replace(
        DIM_INDEX_CONSTITUENTS, index_dimension(memberships, current_keys(run))
    )
