"""Adjust prices for splits, bonus issues and dividends so they are comparable over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.numeric import as_double


def build_factor_intervals(actions: DataFrame) -> DataFrame:
    """Split each security's history at its ex-dates and compute a factor for each interval.

    ``step_factor`` applies from ``step_from`` (inclusive, unbounded if null) to ``step_until``
    (exclusive). It is the product of the factors of all later actions. Null and non-positive
    factors are ignored.
    """
    newest_first = Window.partitionBy("security_id").orderBy(
        F.desc("ex_date"), "action_type"
    )
    intervals = actions.filter(F.col("adjustment_factor") > 0).select(
        "security_id",
        F.lead("ex_date").over(newest_first).alias("step_from"),
        F.col("ex_date").alias("step_until"),
        F.product(as_double("adjustment_factor"))
        .over(newest_first)
        .alias("step_factor"),
    )
    # When actions share an ex-date, only the last row's running product includes all of them.
    return intervals.filter(~F.col("step_from").eqNullSafe(F.col("step_until")))


def with_cumulative_factor(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``cumulative_factor``, the product of all factors with an ex-date after the price date.

    Intervals do not overlap, so each price matches at most one. Unlike a running product over the
    prices, the join allows date filters to be pushed down to the scan.
    """
    intervals = build_factor_intervals(actions).withColumnRenamed(
        "security_id", "issuer"
    )
    join_condition = F.expr(
        "issuer = security_id AND price_date < step_until"
        " AND (step_from IS NULL OR step_from <= price_date)"
    )
    joined = prices.join(intervals, join_condition, "left")
    factor = F.coalesce("step_factor", F.lit(1.0))
    return joined.withColumn("cumulative_factor", factor).drop(*intervals.columns)


def adjusted_columns() -> dict[str, Column]:
    """Return expressions that adjust the raw OHLCV columns by ``cumulative_factor``."""
    factor = F.col("cumulative_factor")
    prices = {
        f"adjusted_{field}": as_double(f"{field}_price") * factor
        for field in ("open", "high", "low", "close")
    }
    return {**prices, "adjusted_volume": F.try_divide(as_double("volume"), factor)}


def adjust(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the cumulative factor and adjusted OHLCV columns, leaving the raw columns unchanged."""
    return with_cumulative_factor(prices, actions).withColumns(adjusted_columns())
