"""Predefined research reports over a data directory, each with standard parameters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from equitide.dates import AS_OF
from equitide.market import Market
from equitide.research import (
    analyst_functions,
    corporate_actions,
    factors,
    fundamentals,
    indices,
    macro,
    returns,
    screens,
    sectors,
)
from equitide.sources.tables import PRICE_KEY

MACRO_STUDY_START = date(2020, 1, 1)


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over seven horizons, 20-day volatility and average volume per price row."""
    market = Market(spark, data_dir)
    return market.known(returns.rolling_returns(market.adjusted))


def return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each security's one-month return against all securities on each date."""
    market = Market(spark, data_dir)
    return returns.return_percentiles(market.adjusted, market["daily_prices"])


def security_beta_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's market beta, volatility and annualised return."""
    return returns.beta_and_risk(Market(spark, data_dir, through=AS_OF).adjusted)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a security stayed at least 10% below its running peak."""
    return returns.drawdown_episodes(Market(spark, data_dir, through=AS_OF).adjusted)


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjusted monthly OHLCV bars with a volume-weighted average price."""
    return returns.monthly_bars(Market(spark, data_dir).adjusted)


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing year's adjusted and unadjusted daily bars for all known securities."""
    market = Market(spark, data_dir)
    return analyst_functions.all_price_series(
        market, date(2023, 7, 1), AS_OF, "ADJUSTED,UNADJUSTED"
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, returns on capital, leverage and year-on-year growth per statement."""
    market = Market(spark, data_dir)
    return fundamentals.financial_ratios(market.statements, market.master)


def earnings_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free cash flow, EPS and year-on-year EPS growth per statement."""
    market = Market(spark, data_dir)
    return market.known(fundamentals.earnings_growth(market.statements))


def improving_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest year-on-year gains in operating margin since 2023."""
    market = Market(spark, data_dir)
    trends = market.known(fundamentals.with_trends(market.statements))
    return fundamentals.improving_margins(trends, since=date(2023, 1, 1))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published version of each restated period and what changed."""
    return fundamentals.restatement_history(
        Market(spark, data_dir)["quarterly_financials"]
    )


def known_then_vs_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time revenue as of 30 April 2023 with the latest reported revenue."""
    raw_financials = Market(spark, data_dir)["quarterly_financials"]
    return fundamentals.point_in_time_vs_latest_revenue(
        raw_financials, then=date(2023, 4, 30)
    )


def financials_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time financial statements as of the start of 15 January 2024."""
    return analyst_functions.all_financials_as_of(
        Market(spark, data_dir), date(2024, 1, 15)
    )


def financial_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, EBITDA and net income for 2020 to 2023 as of the start of 2024."""
    return analyst_functions.all_financial_metric_series(
        Market(spark, data_dir),
        metrics="revenue,ebitda,net_income",
        start_date=date(2020, 1, 1),
        end_date=date(2023, 12, 31),
        as_of=date(2024, 1, 1),
    )


def revenue_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-year revenue CAGR as of the start of 2024, flagging broad index constituents."""
    return analyst_functions.all_revenue_cagr(
        Market(spark, data_dir), years=10, as_of=date(2024, 1, 1), index="APEX_BROAD"
    )


def current_index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current constituents of every index with their current attributes."""
    market = Market(spark, data_dir)
    return indices.current_constituents(market["index_constituents"], market.master)


def index_constituents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index constituents at each quarter end since 2019, free of survivorship bias."""
    market = Market(spark, data_dir)
    quarter_ends = [
        date(year, month, day)
        for year in range(2019, AS_OF.year + 1)
        for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
        if date(year, month, day) <= AS_OF
    ]
    return indices.constituents_on(
        market["index_constituents"], market.snapshots, quarter_ends
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broad index's twenty best six-month performers, held and rebalanced monthly."""
    market = Market(spark, data_dir)
    return indices.momentum_backtest(
        market.adjusted,
        market["index_constituents"],
        "APEX_BROAD",
        start=date(2019, 1, 31),
        end=date(2024, 5, 31),
    )


def fii_flow_during_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly foreign investor flows while APEX_LEADERS was at least 10% below its peak."""
    return analyst_functions.fii_flow_during_drawdowns(
        Market(spark, data_dir), "APEX_LEADERS", AS_OF
    )


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best six-month performers on the latest trading date."""
    return screens.top_performers(Market(spark, data_dir, through=AS_OF))


def margin_momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for midcaps with an improving operating margin and positive six-month momentum."""
    return screens.margin_momentum_screen(Market(spark, data_dir, through=AS_OF))


def stock_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen technology and financial stocks by ROE, revenue growth and six-month return."""
    return analyst_functions.stock_screen(
        Market(spark, data_dir),
        prices_through=AS_OF,
        min_roe=15,
        min_revenue_growth=10,
        min_return_6m=5,
        sectors=["Technology", "Financial Services"],
        known_on=date.max,
    )


def market_cap_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listed securities into percentiles by approximate market cap."""
    market = Market(spark, data_dir, through=AS_OF)
    return screens.market_cap_rankings(market.prices, market.statements, market.master)


def sector_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute security count, price, volume and return statistics per sector and trading day."""
    market = Market(spark, data_dir)
    return sectors.daily_aggregates(market.adjusted, market.master)


def sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by sector and reporting period since 2019."""
    market = Market(spark, data_dir)
    return sectors.revenue_by_period(
        market.statements, market.master, since=date(2019, 1, 1)
    )


def sector_performance_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sector returns over the last five years while the policy rate was above 6%."""
    market = Market(spark, data_dir)
    return analyst_functions.sector_performance_when(market, "REPO_RATE", ">", 6, AS_OF)


def approx_sector_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily returns per sector and year."""
    market = Market(spark, data_dir)
    return sectors.return_quantiles(market.adjusted, market.master)


def action_factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each corporate action's stated adjustment factor against one derived from its terms."""
    market = Market(spark, data_dir)
    return corporate_actions.factor_audit(market.actions, market.prices)


def rights_ex_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the theoretical ex-rights price of every rights issue."""
    market = Market(spark, data_dir)
    return corporate_actions.rights_ex_prices(market.actions, market.prices)


def adjustment_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that adjusted prices are continuous across every ex-date."""
    market = Market(spark, data_dir)
    return corporate_actions.continuity_audit(market.adjusted, market.actions)


def macro_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last published policy rate, CPI and exchange rate onto each price row."""
    market = Market(spark, data_dir)
    closes = market.prices.select(*PRICE_KEY, "close_price")
    indicators = {"repo_rate": "REPO_RATE", "cpi": "CPI", "usd_inr": "USD_INR"}
    filled = macro.with_point_in_time_indicators(
        closes, market["macro_indicators"], indicators
    )
    return filled.drop("repo_rate_date", "usd_inr_date")


def macro_rate_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each security's one-month return with the policy rate."""
    market = Market(spark, data_dir)
    releases = market["macro_indicators"]
    return macro.rate_vs_returns(
        market.adjusted, releases, "REPO_RATE", MACRO_STUDY_START
    )


def macro_sector_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's mean daily return with the mean exchange rate by month."""
    market = Market(spark, data_dir)
    return macro.sector_returns_by_month(
        market.adjusted,
        market.master,
        market["macro_indicators"],
        "USD_INR",
        MACRO_STUDY_START,
    )


def equity_risk_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market's earnings yield with the ten-year bond yield at each period end."""
    market = Market(spark, data_dir)
    return macro.equity_risk_premium(
        market.statements, market.prices, market["macro_indicators"], MACRO_STUDY_START
    )


def macro_yoy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial release, latest revision and year-on-year change of monthly indicators."""
    return macro.yoy_revisions(Market(spark, data_dir)["macro_indicators"])


def index_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily return and level from point-in-time constituents and weights."""
    market = Market(spark, data_dir, through=AS_OF)
    return indices.daily_levels(market.adjusted, market["index_constituents"])


def factor_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly returns of value and quality quintiles using point-in-time data."""
    market = Market(spark, data_dir, through=AS_OF)
    start_date = date(2019, 1, 31)
    end_date = date(2024, 5, 31)
    return factors.quintile_backtest(
        market.adjusted, market.filings, start_date, end_date
    )
