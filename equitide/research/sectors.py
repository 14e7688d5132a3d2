"""Sector aggregates. Rows with a null sector form their own group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.calendar import CALENDAR_END, CALENDAR_START, is_trading_day
from equitide.functions.numeric import zero_if_negligible
from equitide.operators.quantiles import SKETCH_ACCURACY
from equitide.research.returns import with_daily_change


def with_daily_change_and_sector(
    adjusted_prices: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Add ``daily_change`` and ``sector``, dropping securities not in the security master."""
    return with_daily_change(adjusted_prices).join(
        security_master.select("security_id", "sector"), "security_id"
    )


def daily_aggregates(
    adjusted_prices: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Compute security count, price, volume and return statistics per sector and trading day.

    Price changes are fractions rather than percentages, matching the price fact table.
    """
    return aggregate_daily_changes(
        with_daily_change_and_sector(adjusted_prices, security_master)
    )


def aggregate_daily_changes(daily_changes: DataFrame) -> DataFrame:
    """Compute daily sector aggregates from prices that have ``daily_change`` and ``sector``."""
    day = F.col("price_date")
    return (
        daily_changes.filter(
            day.between(CALENDAR_START, CALENDAR_END) & is_trading_day(day)
        )
        .groupBy("price_date", "sector")
        .agg(
            F.count("*").alias("security_count"),
            F.avg("adjusted_close").alias("avg_close_price"),
            F.sum("adjusted_volume").alias("total_volume"),
            zero_if_negligible(F.avg("daily_change")).alias("avg_price_change_pct"),
            zero_if_negligible(F.stddev_samp("daily_change")).alias(
                "price_change_stddev"
            ),
        )
    )


def return_quantiles(
    adjusted_prices: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Estimate p5, median and p95 daily returns per sector and year from one mergeable sketch."""
    quantiles = {"p05_return": 0.05, "median_return": 0.5, "p95_return": 0.95}
    estimates = F.percentile_approx(
        "daily_change", list(quantiles.values()), SKETCH_ACCURACY
    )
    return (
        with_daily_change_and_sector(adjusted_prices, security_master)
        .dropna(subset="daily_change")
        .groupBy("sector", F.year("price_date").alias("year"))
        .agg(
            F.count("*").alias("return_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def revenue_by_period(
    statements: DataFrame, security_master: DataFrame, since: date
) -> DataFrame:
    """Sum revenue per sector and reporting period. Restatements must already be deduplicated."""
    return (
        statements.filter(F.col("reporting_period_end") >= since)
        .join(security_master.select("security_id", "sector"), "security_id")
        .groupBy("sector", "reporting_period_end")
        .agg(
            F.count("*").alias("company_count"), F.sum("revenue").alias("total_revenue")
        )
    )
