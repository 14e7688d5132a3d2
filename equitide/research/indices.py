"""Point-in-time index membership, and the index levels and momentum backtest built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.calendar import (
    global_date_window,
    interval_contains,
    dates_in_interval,
)
from equitide.functions.numeric import EPSILON, as_double, zero_if_negligible
from equitide.operators.keys import top_n_per_key
from equitide.research.returns import (
    HORIZONS,
    monthly_holdings,
    price_history,
    with_daily_change,
)

MEMBER_KEY = ("index_name", "security_id")


def current_constituents(constituents: DataFrame, master: DataFrame) -> DataFrame:
    """Return the constituents that the provider flags as current, with their latest attributes."""
    attributes = ["security_name", "sector", "industry", "market_cap_category"]
    newest_first = [F.desc("effective_date"), F.desc_nulls_last("weight")]
    return (
        top_n_per_key(constituents.filter("is_current"), MEMBER_KEY, newest_first)
        .join(master.select("security_id", *attributes), "security_id")
        .select(*MEMBER_KEY, *attributes, "effective_date", "weight")
    )


def membership(constituents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return membership intervals, split at each change to the security's name or sector.

    Each row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Intervals may
    overlap.
    """
    snapshot_window = Window.partitionBy("security_id").orderBy("snapshot_date")
    attributes = F.struct("security_name", "sector")
    attribute_history = (
        snapshots.withColumn("_before", F.lag(attributes).over(snapshot_window))
        .filter(~attributes.eqNullSafe(F.col("_before")))
        .withColumn("next_date", F.lead("snapshot_date").over(snapshot_window))
    )
    return (
        constituents.select(*MEMBER_KEY, "effective_date", "exit_date")
        .distinct()
        .join(attribute_history, "security_id")
        .select(
            *MEMBER_KEY,
            "security_name",
            "sector",
            "effective_date",
            F.greatest("effective_date", "snapshot_date").alias("valid_from"),
            F.least("exit_date", "next_date").alias("valid_to"),
        )
    )


def constituents_on(
    constituents: DataFrame, snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the constituents of every index on each date, with point-in-time attributes."""
    as_of_date = F.explode(dates_in_interval("valid_from", "valid_to", dates))
    return (
        membership(constituents, snapshots)
        .withColumn("as_of_date", as_of_date)
        .groupBy("as_of_date", *MEMBER_KEY, "security_name", "sector")
        .agg(F.min("effective_date").alias("effective_date"))
    )


def weight_periods(constituents: DataFrame) -> DataFrame:
    """Return each constituent's positive weights over non-overlapping periods.

    Where membership intervals overlap, the latest ``effective_date`` takes precedence, with ties
    broken by the highest weight.
    """
    deduplicated = constituents.groupBy(*MEMBER_KEY, "effective_date", "exit_date").agg(
        F.max("weight").alias("weight")
    )
    boundary_dates = F.explode(F.array_compact(F.array("effective_date", "exit_date")))
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("valid_from")
    periods = (
        deduplicated.select(*MEMBER_KEY, boundary_dates.alias("valid_from"))
        .distinct()
        .withColumn("valid_to", F.lead("valid_from").over(member_window))
    )
    return (
        periods.join(deduplicated, list(MEMBER_KEY))
        .filter(interval_contains("effective_date", "exit_date", F.col("valid_from")))
        .groupBy(*periods.columns)
        .agg(F.max(F.struct("effective_date", "weight"))["weight"].alias("weight"))
        .filter(F.col("weight") > 0)
    )


def daily_levels(
    adjusted_prices: DataFrame, constituents: DataFrame, max_abs_change: float = 0.5
) -> DataFrame:
    """Compute daily index returns and levels (base 100) from point-in-time members and weights.

    An absolute daily change above ``max_abs_change`` is treated as a bad price and excluded.
    Overlapping intervals are resolved before the join to prices, so the joined rows can be summed
    without first being shuffled.
    """
    change = F.col("daily_change")
    weight = as_double("weight")
    growth = F.product(1 + F.col("return_pct") / 100)
    cumulative_window = Window.partitionBy("index_name").orderBy("price_date")
    return (
        with_daily_change(adjusted_prices)
        .filter(F.abs(change) <= max_abs_change + EPSILON)
        .join(weight_periods(constituents), "security_id")
        .filter(interval_contains("valid_from", "valid_to", F.col("price_date")))
        .groupBy("index_name", "price_date")
        .agg(
            F.count("*").alias("member_count"),
            zero_if_negligible(100 * F.sum(weight * change) / F.sum(weight)).alias(
                "return_pct"
            ),
        )
        .withColumn("index_level", 100 * growth.over(cumulative_window))
    )


def momentum_backtest(
    adjusted_prices: DataFrame,
    constituents: DataFrame,
    index_name: str,
    start: date,
    end: date,
    top_n: int = 20,
) -> DataFrame:
    """Hold the index's ``size`` best six-month performers from each month end to the next.

    Members are those of the rebalancing day, so securities that left or failed later are held
    too. A holding without a price in the following month earns nothing.
    """
    close_6m_ago = F.lag("adjusted_close", HORIZONS["return_6m_pct"]).over(
        price_history()
    )
    candidates = (
        monthly_holdings(
            adjusted_prices.withColumn(
                "momentum", F.try_divide("adjusted_close", close_6m_ago)
            )
        )
        .filter(
            F.col("rebalance_date").between(start, end) & F.col("momentum").isNotNull()
        )
        .select("rebalance_date", "security_id", "momentum", "earning")
    )
    members = constituents.filter(F.col("index_name") == index_name).select(
        F.col("security_id").alias("member_id"), "effective_date", "exit_date"
    )
    is_member = [
        F.col("security_id") == F.col("member_id"),
        interval_contains("effective_date", "exit_date", F.col("rebalance_date")),
    ]
    eligible = candidates.join(members.distinct(), is_member, "left_semi")
    growth = F.product(1 + F.col("portfolio_return_pct") / 100)
    return (
        top_n_per_key(
            eligible, ["rebalance_date"], [F.desc("momentum"), "security_id"], top_n
        )
        .groupBy("rebalance_date")
        .agg(
            F.count("*").cast("int").alias("holdings"),
            F.avg("earning").alias("portfolio_return_pct"),
        )
        .withColumn("growth", growth.over(global_date_window("rebalance_date")))
    )
