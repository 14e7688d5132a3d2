"""Return and risk metrics computed from adjusted prices with one row per security and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equitide.functions.calendar import last_trading_day_of_month
from equitide.functions.numeric import (
    round_for_comparison,
    zero_if_negligible,
    percent_change,
    safe_divide,
    has_variation,
)
from equitide.operators.ordered import apply_to_ordered_groups
from equitide.sources.tables import PRICE_KEY

# Return horizons in trading days, applied as row offsets per security regardless of calendar gaps.
HORIZONS = {
    "return_1d_pct": 1,
    "return_1w_pct": 5,
    "return_1m_pct": 21,
    "return_3m_pct": 63,
    "return_6m_pct": 126,
    "return_1y_pct": 252,
    "return_3y_pct": 756,
}
TRADING_DAYS_PER_YEAR = 252
ROLLING_DAYS = 20


def price_history() -> WindowSpec:
    """Return a per-security window ordered by date. Derived windows share one shuffle and sort."""
    return Window.partitionBy("security_id").orderBy("price_date")


def with_returns(
    prices: DataFrame,
    horizons: Sequence[str] = tuple(HORIZONS),
    close_col: str = "adjusted_close",
) -> DataFrame:
    """Add a percentage return column per horizon, null where the history is too short."""
    close = F.col(close_col).cast("double")
    lagged = {
        name: F.lag(close_col, HORIZONS[name]).over(price_history())
        for name in horizons
    }
    changes = {
        name: percent_change(close, F.col(name).cast("double")) for name in horizons
    }
    cleaned = {name: zero_if_negligible(F.col(name)) for name in horizons}
    return prices.withColumns(lagged).withColumns(changes).withColumns(cleaned)


def with_daily_change(adjusted_prices: DataFrame) -> DataFrame:
    """Add ``daily_change``: the adjusted close divided by the previous one, minus 1."""
    prev_close = F.lag("adjusted_close").over(price_history())
    return adjusted_prices.withColumn(
        "daily_change", F.try_divide("adjusted_close", prev_close) - 1
    )


def rolling_returns(adjusted_prices: DataFrame) -> DataFrame:
    """Compute returns for every horizon, plus volatility and mean volume over a 20-row window.

    Returns are percentages; volatility is computed on daily returns expressed as fractions.
    """
    rolling_window = price_history().rowsBetween(1 - ROLLING_DAYS, Window.currentRow)
    metrics = with_returns(adjusted_prices).select(
        *PRICE_KEY,
        F.col("adjusted_close").alias("close_price"),
        *HORIZONS,
        F.stddev_samp("return_1d_pct").over(rolling_window).alias("volatility_20d"),
        F.avg("adjusted_volume").over(rolling_window).alias("avg_volume_20d"),
    )
    return metrics.withColumn(
        "volatility_20d", zero_if_negligible(F.col("volatility_20d") / 100)
    )


def return_percentiles(adjusted_prices: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Compute the percent rank (0 to 1) of each one-month return within its date.

    Each date has one row per security. ``raw_prices`` gives a cheap estimate of whether that is
    too many rows to rank in a single task.
    """
    returns = (
        with_returns(adjusted_prices, ["return_1m_pct"])
        .dropna(subset="return_1m_pct")
        .select(
            *PRICE_KEY,
            "return_1m_pct",
            round_for_comparison("return_1m_pct").alias("_ranked_by"),
        )
    )
    return apply_to_ordered_groups(
        returns,
        ["price_date"],
        ["_ranked_by", "security_id"],
        lambda df, date_groups: date_groups.percent_rank(df, "percentile").drop(
            "_ranked_by"
        ),
        sized_by=raw_prices,
    )


def beta_and_risk(adjusted_prices: DataFrame, min_observations: int = 60) -> DataFrame:
    """Compute equal-weighted market beta, volatility and annualised return from log returns."""
    prev_close = F.lag("adjusted_close").over(price_history())
    returns = adjusted_prices.select(
        *PRICE_KEY, F.log(F.try_divide("adjusted_close", prev_close)).alias("own")
    ).dropna(subset="own")
    # Safe to broadcast: there is only one row per date.
    market_returns = F.broadcast(
        returns.groupBy("price_date").agg(F.avg("own").alias("market"))
    )
    beta = safe_divide(F.covar_samp("own", "market"), F.var_samp("market"))
    return (
        returns.join(market_returns, "price_date")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("return_count"),
            F.when(has_variation("market"), beta).alias("beta"),
            F.stddev_samp("own").alias("volatility"),
            (100 * F.expm1(TRADING_DAYS_PER_YEAR * F.avg("own"))).alias(
                "annualized_return_pct"
            ),
        )
        .filter(F.col("return_count") >= min_observations)
    )


def drawdown_episodes(
    adjusted_prices: DataFrame, threshold_pct: float = -10.0
) -> DataFrame:
    """Find each run of consecutive prices whose drawdown is at or below ``threshold_pct``."""
    running_window = price_history().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_drawdown = F.col("is_down")
    return (
        adjusted_prices.select(
            *PRICE_KEY,
            "adjusted_close",
            F.max("adjusted_close").over(running_window).alias("peak"),
            F.lead("price_date").over(price_history()).isNull().alias("is_last"),
        )
        .withColumn("drawdown", percent_change("adjusted_close", "peak"))
        .withColumn("is_down", round_for_comparison("drawdown") <= threshold_pct)
        # Gaps and islands: the running count of non-drawdown rows is constant within an episode.
        .withColumn("episode", F.count_if(~in_drawdown).over(running_window))
        .filter(in_drawdown)
        .groupBy("security_id", "episode")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            F.count("*").alias("price_days"),
            F.min("drawdown").alias("max_drawdown_pct"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("episode")
    )


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Return each security's last price in every calendar month."""
    next_date = F.col("_next_date")
    return (
        prices.withColumn("_next_date", F.lead("price_date").over(price_history()))
        .filter(next_date.isNull() | (next_date > F.last_day("price_date")))
        .drop("_next_date")
    )


def monthly_bars(adjusted_prices: DataFrame) -> DataFrame:
    """Build adjusted monthly OHLCV bars with a volume-weighted average price."""
    volume = F.when(F.col("adjusted_volume") > 0, F.col("adjusted_volume"))
    # Bitmask: bit n is set if the security has a price on day n of the month.
    day_bit = F.expr("shiftleft(1L, dayofmonth(price_date))")
    has_last_day = F.bit_get("_days", F.dayofmonth("last_trading_day")) == 1
    return (
        adjusted_prices.groupBy(
            "security_id", F.trunc("price_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("price_days"),
            F.min_by("adjusted_open", "price_date").alias("open_price"),
            F.max("adjusted_high").alias("high_price"),
            F.min("adjusted_low").alias("low_price"),
            F.max_by("adjusted_close", "price_date").alias("close_price"),
            F.sum(volume).alias("volume"),
            safe_divide(F.sum(volume * F.col("adjusted_close")), F.sum(volume)).alias(
                "vwap"
            ),
            F.bit_or(day_bit).alias("_days"),
        )
        .withColumn("last_trading_day", last_trading_day_of_month(F.col("month_start")))
        .withColumn("is_complete", has_last_day)
        .drop("_days")
    )


def monthly_holdings(adjusted_prices: DataFrame) -> DataFrame:
    """Return each security's month-end prices with their one-month forward returns.

    ``rebalance_date`` is the calendar month end. ``earning`` is the forward return in percent,
    or 0 if the following month has no price.
    """
    next_close = F.lead(F.struct("price_date", "adjusted_close")).over(price_history())
    is_next_month = F.trunc("_next.price_date", "month") == F.date_add(
        "rebalance_date", 1
    )
    forward_return = F.when(
        is_next_month, percent_change("_next.adjusted_close", "adjusted_close")
    )
    return (
        month_end_prices(adjusted_prices)
        .withColumns({"rebalance_date": F.last_day("price_date"), "_next": next_close})
        .withColumn("earning", forward_return.otherwise(0.0))
        .drop("_next")
    )
