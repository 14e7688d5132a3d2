"""Registry that tracks quarantined price rows and the later records that resolve them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.logic import any_null, first_matching_label
from equitide.operators.keys import join_null_safe, semi_join
from equitide.quality import conditions
from equitide.scratch import checkpoint
from equitide.sources.literals import literal
from equitide.sources.store import Table, Transaction
from equitide.sources.tables import OHLC_COLUMNS, PRICE_KEY

QUARANTINE_REGISTRY = Table("quarantine.price_register", "load_timestamp")
# Row IDs are unique, so each block holds at most 2**BLOCK_BITS rows.
BLOCK_BITS = 16


def quarantine_reason(as_of: date) -> Column:
    """Return the first matching quarantine reason for a price row, or null if it is valid."""
    return first_matching_label(
        {
            "NULL_FIELD": any_null([*PRICE_KEY, *OHLC_COLUMNS, "volume"]),
            "FUTURE_DATE": F.col("price_date") > as_of,
            "OLD_DATE": F.col("price_date") < conditions.EARLIEST_PRICE_DATE,
            "NON_POSITIVE": conditions.non_positive_price(),
            "EXTREME_PRICE": conditions.extreme_price(),
            "HIGH_BELOW_LOW": conditions.high_below_low(),
            "CLOSE_OUTSIDE_RANGE": conditions.close_outside_range(),
        }
    )


def with_resolution(invalid: DataFrame, valid: DataFrame) -> DataFrame:
    """Add ``status`` and the ID and load timestamp of the next valid row with the same key.

    Search the invalid row's own block of IDs first, then the first valid row of each later block.
    This avoids skew: no task scans all records for a key, however often it was polled.
    """

    def min_following(value: Column, order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*PRICE_KEY, *partition_cols).orderBy(
            F.desc(order_col)
        )
        return F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    candidates = semi_join(
        valid.select(*PRICE_KEY, "row_id", "load_timestamp"), invalid, PRICE_KEY
    )
    combined = invalid.unionByName(candidates, allowMissingColumns=True)
    combined = checkpoint(
        combined.withColumn("block", F.shiftright("row_id", BLOCK_BITS))
    )
    correction = F.when(F.isnull("reason"), F.struct("row_id", "load_timestamp"))
    blocks = combined.groupBy(*PRICE_KEY, "block").agg(
        min_following(F.min(correction), "block").alias("beyond")
    )
    df = combined.withColumn("near", min_following(correction, "row_id", "block"))
    resolution = F.coalesce("near", "beyond")
    return join_null_safe(
        df.filter(F.isnotnull("reason")), blocks, [*PRICE_KEY, "block"]
    ).select(
        *invalid.columns,
        F.when(resolution.isNull(), "OPEN").otherwise("RESOLVED").alias("status"),
        resolution["row_id"].alias("resolved_by"),
        resolution["load_timestamp"].alias("resolved_at"),
    )


def update_quarantine_registry(
    txn: Transaction, raw_prices: DataFrame, as_of: date
) -> None:
    """Register invalid ``raw_prices`` rows as is and mark entries resolved by later valid rows.

    Pass the full history, or incremental batches in load order. No entry is removed or reopened.
    """
    validated = raw_prices.withColumn("reason", quarantine_reason(as_of))
    pending = validated.filter(F.isnotnull("reason"))
    valid = validated.filter(F.isnull("reason"))
    if not txn.has(QUARANTINE_REGISTRY):
        txn.replace(QUARANTINE_REGISTRY, with_resolution(checkpoint(pending), valid))
        return
    registry = txn.read(QUARANTINE_REGISTRY)
    open_entries = registry.filter(F.col("status") == "OPEN")
    pending = pending.join(registry, "row_id", "left_anti")
    pending = checkpoint(pending.unionByName(open_entries.select(*pending.columns)))
    updates = with_resolution(pending, valid).select(*registry.columns)
    txn.upsert(QUARANTINE_REGISTRY, updates.subtract(open_entries), ["row_id"])


def with_entry_age(registry: DataFrame, as_of: date) -> DataFrame:
    """Return each entry with the days from load to resolution, or to ``as_of`` if still open."""
    end_date = F.coalesce(F.col("resolved_at").cast("date"), literal(as_of))
    return registry.select(
        "row_id",
        *PRICE_KEY,
        "source_file",
        "reason",
        "status",
        "resolved_by",
        "resolved_at",
        F.datediff(end_date, F.col("load_timestamp").cast("date")).alias("days_open"),
    )
