"""Predefined quality checks for a data directory. Quarantine and logs use a temporary store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.concurrency import map_concurrently
from equitide.dates import AS_OF, UPLOADS_AS_OF
from equitide.ingest import feeds
from equitide.market import Market
from equitide.operators.keys import union_with_table_name, semi_join
from equitide.quality import audits, engine, review, suites
from equitide.quality.outputs import quarantine
from equitide.scratch import checkpoint
from equitide.sources.store import Store
from equitide.sources.tables import FILING_KEY, FLOW_KEY, PERIOD_KEY, PRICE_KEY
from equitide.sources.uploads import feed_files

# Maximum string length of each warehouse column.
LENGTH_LIMITS = {
    "security_master": {
        "security_id": 50,
        "security_name": 200,
        "isin": 12,
        "exchange_code": 10,
        "sector": 100,
        "industry": 100,
        "market_cap_category": 20,
    },
    "daily_prices": {"security_id": 50, "data_source": 50, "source_file": 500},
}

# Each feed's natural key and the value column used to detect conflicting duplicates.
NATURAL_KEYS = {
    "daily_prices": (PRICE_KEY, "close_price"),
    "institutional_flows": (FLOW_KEY, "fii_buy_value"),
    "quarterly_financials": (FILING_KEY, "revenue"),
}


def dq_engine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each price rule for each source file."""
    market = Market(spark, data_dir)
    rules = suites.price_rules(market["corporate_actions"])
    with Store.temporary(spark).transaction("dq_engine_run") as txn:
        outcome = engine.check(
            txn, "daily_prices", market["daily_prices"], rules, ["source_file"]
        )
    return outcome.results.drop("unit", "message")


def dq_financial_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged statement and violated accounting, date or range rule."""
    source = "quarterly_financials"
    rules = suites.statement_rules(AS_OF)
    with Store.temporary(spark).transaction("dq_financial_rules") as txn:
        outcome = engine.check(txn, source, Market(spark, data_dir)[source], rules)
    status = engine.rule_severity(rules).alias("status")
    return outcome.findings.select("row_id", "rule_name", status, *PERIOD_KEY)


def dq_flow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with null, orphaned or duplicate keys, or a missing or negative buy/sell side."""
    market = Market(spark, data_dir)
    source = "institutional_flows"
    rules = suites.flow_rules(market["security_master"])
    with Store.temporary(spark).transaction("dq_flow_rules") as txn:
        outcome = engine.check(txn, source, market[source], rules)
    return outcome.results.select("rule_name", "status", "failed_count", "total_count")


def price_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row completeness and validity profile of the full price history."""
    return audits.price_profile(Market(spark, data_dir)["daily_prices"], AS_OF)


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct securities and security-days per year and overall."""
    return audits.approximate_coverage(Market(spark, data_dir)["daily_prices"])


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's security IDs missing from the security master and quarantine their rows."""
    market = Market(spark, data_dir)
    table_names = (*NATURAL_KEYS, "corporate_actions", "index_constituents")

    def audit_table(name: str) -> DataFrame:
        orphans = checkpoint(
            audits.orphan_counts(market[name], market["security_master"])
        )
        rejected_df = semi_join(market[name], orphans, ["security_id"])
        quarantine(txn, name, rejected_df, "ReferentialIntegrity")
        return orphans

    with Store.temporary(spark).transaction("dq_orphan_references") as txn:
        return union_with_table_name(map_concurrently(spark, audit_table, table_names))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys, flag conflicts and quarantine all rows with those keys."""
    market = Market(spark, data_dir)

    def audit_table(name: str) -> DataFrame:
        keys, value_col = NATURAL_KEYS[name]
        duplicates = checkpoint(audits.duplicate_keys(market[name], keys, value_col))
        quarantine(
            txn, name, semi_join(market[name], duplicates, keys), "DuplicateCheck"
        )
        publication_date = (
            F.col("publication_date") if "publication_date" in keys else F.lit(None)
        )
        return duplicates.select(
            "security_id",
            F.col(keys[1]).alias("key_date"),
            publication_date.cast("date").alias("publication_date"),
            *duplicates.columns[len(keys) :],
        )

    with Store.temporary(spark).transaction("dq_duplicate_keys") as txn:
        return union_with_table_name(map_concurrently(spark, audit_table, NATURAL_KEYS))


def dq_unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price moves above 50% with no matching corporate action and quarantine their rows."""
    market = Market(spark, data_dir)
    jumps = checkpoint(
        audits.unexplained_price_jumps(market.prices, market["corporate_actions"])
    )
    with Store.temporary(spark).transaction("dq_unexplained_price_jumps") as txn:
        rejected_df = market["daily_prices"].join(jumps, "row_id", "left_semi")
        quarantine(txn, "daily_prices", rejected_df, "PriceChange")
    return jumps.drop("row_id")


def dq_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five days in each security's price and flow series."""
    market = Market(spark, data_dir)
    date_cols = {"daily_prices": "price_date", "institutional_flows": "flow_date"}
    return union_with_table_name(
        {name: audits.date_gaps(market[name], col) for name, col in date_cols.items()}
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and warehouse length violations in security master and price string columns."""
    market = Market(spark, data_dir)
    return union_with_table_name(
        {
            name: audits.text_column_profile(market[name], limits)
            for name, limits in LENGTH_LIMITS.items()
        }
    )


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and type mismatches for each price file."""
    files = feed_files(Market(spark, data_dir)["landing_files"], feeds.PRICES.name)
    return audits.column_type_report(files, feeds.PRICES)


def dq_daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that priced and listed security counts match within tolerance on each trading day."""
    market = Market(spark, data_dir)
    return audits.daily_record_counts(
        market["daily_prices"], market.master, date(2019, 1, 1), AS_OF
    )


def quarantine_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined price row with its resolving record, if any, and days open."""
    with Store.temporary(spark).transaction("quarantine_review") as txn:
        review.update_quarantine_registry(
            txn, Market(spark, data_dir)["daily_prices"], UPLOADS_AS_OF
        )
    return review.with_entry_age(txn.read(review.QUARANTINE_REGISTRY), UPLOADS_AS_OF)
