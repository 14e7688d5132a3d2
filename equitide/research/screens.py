"""Market-wide rankings and screens as of the latest trading date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.numeric import as_double, zero_if_negligible, percent_change
from equitide.market import Market
from equitide.operators.keys import top
from equitide.operators.ordered import with_ntile
from equitide.research.fundamentals import latest_trends
from equitide.research.returns import (
    HORIZONS,
    ROLLING_DAYS,
    price_history,
    with_daily_change,
)
from equitide.scratch import checkpoint


def latest_momentum(market: Market) -> DataFrame:
    """Compute six-month return and volatility on the latest price date of any known security.

    Only each security's latest values are needed, so this aggregates instead of computing
    rolling metrics for every row.
    """
    window = price_history()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_from_latest = F.col("age")
    recent_change = F.when(rows_from_latest < ROLLING_DAYS, F.col("daily_change"))

    def get_close_at(offset: int) -> Column:
        return F.max(F.when(rows_from_latest == offset, F.col("adjusted_close")))

    latest_metrics = (
        with_daily_change(market.adjusted)
        .withColumn("age", F.count("*").over(full_window) - F.row_number().over(window))
        .groupBy("security_id")
        .agg(
            F.max("price_date").alias("price_date"),
            percent_change(
                get_close_at(0), get_close_at(HORIZONS["return_6m_pct"])
            ).alias("return_6m_pct"),
            F.stddev_samp(recent_change).alias("volatility_20d"),
        )
        .withColumn("return_6m_pct", zero_if_negligible(F.col("return_6m_pct")))
    )
    known_securities = checkpoint(market.known(latest_metrics))
    is_latest = (
        F.col("price_date") == known_securities.agg(F.max("price_date")).scalar()
    )
    return known_securities.filter(is_latest & F.col("return_6m_pct").isNotNull())


def top_performers(market: Market, limit: int = 20) -> DataFrame:
    """Return the top securities by six-month return on the latest trading date."""
    securities = market.master.select("security_id", "security_name", "sector")
    performers = securities.join(latest_momentum(market), "security_id")
    return top(performers, limit, [F.desc("return_6m_pct"), "security_id"])


def margin_momentum_screen(
    market: Market, category: str = "MIDCAP", limit: int = 50
) -> DataFrame:
    """Screen a market cap category for year-on-year margin gains and positive six-month returns."""
    securities = market.master.filter(F.col("market_cap_category") == category)
    margins = latest_trends(market.statements).select(
        "security_id",
        "ebitda_margin_pct",
        F.col("margin_4q_ago_pct").alias("previous_margin_pct"),
    )
    return (
        securities.select("security_id", "security_name")
        .join(margins, "security_id")
        .join(
            latest_momentum(market).select("security_id", "return_6m_pct"),
            "security_id",
        )
        .filter("ebitda_margin_pct > previous_margin_pct AND return_6m_pct > 0")
        .orderBy(F.desc("return_6m_pct"), "security_id")
        .limit(limit)
    )


def market_cap_rankings(
    prices: DataFrame, statements: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Rank listed securities into percentiles by latest close times latest book equity."""
    latest_prices = prices.groupBy("security_id").agg(
        F.max_by("close_price", "price_date").alias("close_price"),
        F.max("price_date").alias("price_as_of_date"),
    )
    latest_equity = statements.groupBy("security_id").agg(
        F.max_by("total_equity", "reporting_period_end").alias("total_equity"),
        F.max("reporting_period_end").alias("equity_as_of_date"),
    )
    listed = (
        security_master.filter(F.col("delisting_date").isNull())
        .select("security_id", "sector")
        .join(latest_prices, "security_id", "left")
        .join(latest_equity, "security_id", "left")
        .withColumn("_exact", F.col("close_price") * F.zeroifnull("total_equity"))
        .withColumns(
            {"_unpriced": F.isnull("_exact"), "approx_market_cap": as_double("_exact")}
        )
    )
    ranked = with_ntile(
        listed, ["_unpriced", "_exact", "security_id"], 100, "market_cap_percentile"
    )
    return ranked.drop("_unpriced", "_exact")
