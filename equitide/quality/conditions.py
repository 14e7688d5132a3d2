"""Predicates for implausible prices and statements, shared by the quality gate, loads and audits.

Comparisons with null are never true, so a missing value fails only the null checks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from equitide.functions.logic import any_of
from equitide.functions.numeric import exceeds_pct_difference
from equitide.sources.tables import OHLC_COLUMNS

# Validation thresholds.
EARLIEST_PRICE_DATE = date(2000, 1, 1)
EARLIEST_PERIOD = date(1990, 1, 1)
MAX_PRICE = 1_000_000
MAX_AMOUNT = 10**12
MAX_PRICE_MOVE_PCT = 50
MAX_IMBALANCE_PCT = 1
MAX_GAP_DAYS = 5

# Amount columns required in every financial statement file.
REQUIRED_AMOUNTS = ("revenue", "ebitda", "net_income", "total_assets", "total_equity")


def non_positive_price() -> Column:
    return any_of(F.col(name) <= 0 for name in OHLC_COLUMNS)


def extreme_price() -> Column:
    return any_of(F.col(name) > MAX_PRICE for name in OHLC_COLUMNS)


def high_below_low() -> Column:
    return F.col("high_price") < F.col("low_price")


def close_outside_range() -> Column:
    close = F.col("close_price")
    return (close < F.col("low_price")) | (close > F.col("high_price"))


def price_jump(
    close: Column, prev_close: Column, limit_pct: float = MAX_PRICE_MOVE_PCT
) -> Column:
    return (prev_close > 0) & exceeds_pct_difference(close, prev_close, limit_pct)


def published_before_period_end() -> Column:
    return F.col("publication_date") < F.col("reporting_period_end")


def balance_sheet_mismatch(tolerance_pct: float = MAX_IMBALANCE_PCT) -> Column:
    """Flag rows where assets differ from liabilities plus equity by more than the tolerance."""
    liabilities_and_equity = F.col("total_liabilities") + F.col("total_equity")
    return exceeds_pct_difference(
        liabilities_and_equity, F.col("total_assets"), tolerance_pct
    )


def extreme_amount() -> Column:
    return any_of(F.abs(name) > MAX_AMOUNT for name in REQUIRED_AMOUNTS)


def negative_balance() -> Column:
    return (F.col("total_assets") < 0) | (F.col("total_equity") < 0)
