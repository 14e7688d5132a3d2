"""Filter and deduplicate raw feed records.

Feeds contain duplicates and corrections, and one frequently polled security can heavily skew a
table. These functions reduce duplicates before the shuffle. The result has at most one row per
security and date, so the number of dates bounds the size of any per-security window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.logic import any_null
from equitide.operators.keys import top_n_per_key, latest_per_key
from equitide.sources.tables import (
    ACTION_KEY,
    OHLC_COLUMNS,
    FILING_KEY,
    FLOW_KEY,
    PERIOD_KEY,
    PRICE_KEY,
)


def filter_valid_prices(raw_df: DataFrame) -> DataFrame:
    """Keep price records that have a security, a date and a positive close."""
    return raw_df.filter(~any_null(PRICE_KEY) & (F.col("close_price") > 0))


def get_latest_prices(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid unadjusted bar for each security and date."""
    bars = filter_valid_prices(raw_df).select(
        "row_id", *PRICE_KEY, *OHLC_COLUMNS, "volume", "turnover"
    )
    return latest_per_key(bars, PRICE_KEY)


def get_latest_actions(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each corporate action."""
    return latest_per_key(raw_df, ACTION_KEY, "action_id")


def get_latest_flows(raw_df: DataFrame) -> DataFrame:
    """Return the latest flow record for each security and date."""
    return latest_per_key(raw_df.filter(~any_null(FLOW_KEY)), FLOW_KEY)


def current_filings(raw_df: DataFrame) -> DataFrame:
    """Return each filing's latest version. A restated period has one filing per publication."""
    return latest_per_key(raw_df, FILING_KEY)


def current_statements(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of the most recent filing for each security and period."""
    return top_n_per_key(
        raw_df, PERIOD_KEY, [F.desc("publication_date"), F.desc("row_id")]
    )


def deduplicate_master_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the latest security master record for each security and snapshot date."""
    return latest_per_key(raw_df, ["security_id", "snapshot_date"])


def current_master(raw_df: DataFrame) -> DataFrame:
    """Return each security's latest master record, even if later snapshots omit the security."""
    return top_n_per_key(
        raw_df, ["security_id"], [F.desc("snapshot_date"), F.desc("row_id")]
    )


def filter_known_securities(df: DataFrame, master: DataFrame) -> DataFrame:
    """Keep rows whose security is in the master. Expects one row per security and date.

    An inner join reuses the shuffle of the per-security windows. A semi join would be pushed
    below them and add another shuffle.
    """
    return df.join(master.select("security_id").distinct(), "security_id")
