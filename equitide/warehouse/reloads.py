"""Idempotent price loads without a vault: reload affected dates, or insert only new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.logic import first_matching_label
from equitide.market.records import get_latest_prices, filter_valid_prices
from equitide.operators.keys import earliest_per_key
from equitide.sources.store import Table, Transaction
from equitide.sources.tables import PRICE_KEY

LATEST_PRICES = Table("integration.latest_prices", "price_date")
FIRST_PRICES = Table("integration.first_prices", "price_date")


def get_affected_dates(late_prices: DataFrame) -> DataFrame:
    """Return the distinct dates that have a valid price in ``late_prices``."""
    return filter_valid_prices(late_prices).select("price_date").distinct()


def reload_dates(
    run: Transaction, raw_prices: DataFrame, late_prices: DataFrame
) -> None:
    """Rebuild only the dates affected by ``late_prices`` from the full ``raw_prices`` history."""
    # Safe to broadcast: with one row per date, the size is bounded by the calendar.
    affected = raw_prices.join(
        F.broadcast(get_affected_dates(late_prices)), "price_date", "left_semi"
    )
    run.upsert(LATEST_PRICES, get_latest_prices(affected), ["price_date"])


def build_reload_report(
    before: DataFrame, after: DataFrame, late_prices: DataFrame
) -> DataFrame:
    """Report whether each date was KEPT, ADDED or REPLACED, with its row counts and a checksum."""
    before_stats = before.groupBy("price_date").agg(F.count("*").alias("rows_before"))
    after_stats = after.groupBy("price_date").agg(
        F.count("*").alias("rows_after"), F.sum("close_price").alias("close_sum")
    )
    affected_dates = get_affected_dates(late_prices).withColumn("touched", F.lit(True))
    outcome = first_matching_label(
        {"KEPT": F.isnull("touched"), "ADDED": F.isnull("rows_before")}, "REPLACED"
    )
    date_stats = after_stats.join(before_stats, "price_date", "left").join(
        affected_dates, "price_date", "left"
    )
    return date_stats.select(
        "price_date",
        outcome.alias("outcome"),
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        "close_sum",
    )


def insert_new(run: Transaction, batch: DataFrame) -> int:
    """Append the earliest record for each security and date that is not already in the table."""
    new_rows = earliest_per_key(batch, PRICE_KEY)
    if run.has(FIRST_PRICES):
        existing = run.read_near(FIRST_PRICES, batch)
        new_rows = new_rows.join(existing, list(PRICE_KEY), "left_anti")
    return run.append(FIRST_PRICES, new_rows)
