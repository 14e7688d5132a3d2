"""Compute corporate action price adjustments and audit the stated adjustment factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.logic import null_as_false
from equitide.functions.numeric import as_double, round_for_comparison, safe_divide
from equitide.operators.asof import asof_join
from equitide.research.returns import price_history


def with_prior_close(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``prior_close``, the last unadjusted close before the ex-date, with no lookback limit."""
    closes = prices.select(
        "security_id", "price_date", F.col("close_price").alias("prior_close")
    )
    joined = asof_join(
        actions, closes, ["security_id"], "ex_date", "price_date", strictly_before=True
    )
    return joined.drop("price_date")


def implied_adjustment_factor() -> Column:
    """Return the historical price multiplier implied by an action's terms and ``prior_close``."""
    action_type = F.col("action_type")
    prior_close = F.col("prior_close")
    shares_held = as_double("bonus_ratio_from")
    shares_issued = as_double("bonus_ratio_to")
    return (
        F.when(
            action_type == "SPLIT", F.try_divide("split_ratio_from", "split_ratio_to")
        )
        .when(
            action_type == "BONUS",
            F.try_divide(shares_held, shares_held + shares_issued),
        )
        .when(
            action_type == "DIVIDEND",
            safe_divide(prior_close - F.col("dividend_amount"), prior_close),
        )
        .otherwise(1.0)
    )


def action_label() -> Column:
    """Format an action's terms as a display label, such as ``1:2`` or ``Rs 10.0000``."""

    def format_ratio(prefix: str) -> Column:
        parts = [
            F.col(f"{prefix}_ratio_{suffix}").cast("string")
            for suffix in ("from", "to")
        ]
        return F.concat(parts[0], F.lit(":"), parts[1])

    action_type = F.col("action_type")
    return (
        F.when(action_type == "SPLIT", format_ratio("split"))
        .when(action_type == "BONUS", format_ratio("bonus"))
        .when(
            action_type == "DIVIDEND",
            F.concat(F.lit("Rs "), F.col("dividend_amount").cast("string")),
        )
        .otherwise(F.col("details"))
    )


def factor_audit(
    actions: DataFrame, prices: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare the factor computed from each action's terms with the one stated in the source."""
    abs_difference = F.abs(
        F.round(implied_adjustment_factor() - as_double("adjustment_factor"), 10)
    )
    return with_prior_close(actions, prices).select(
        "action_id",
        "security_id",
        "action_type",
        "ex_date",
        "prior_close",
        implied_adjustment_factor().alias("computed_factor"),
        F.col("adjustment_factor").alias("stated_factor"),
        null_as_false(abs_difference <= tolerance).alias("agrees"),
        action_label().alias("action_details"),
    )


def rights_ex_prices(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the theoretical ex-rights price (``terp``) of each rights issue."""
    shares_held = as_double("rights_ratio_from")
    shares_offered = as_double("rights_ratio_to")
    total_value = (
        as_double("prior_close") * shares_held
        + as_double("rights_price") * shares_offered
    )
    terp = F.when(
        (shares_held > 0) & (shares_offered > 0),
        total_value / (shares_held + shares_offered),
    )
    return (
        with_prior_close(actions.filter(F.col("action_type") == "RIGHTS"), prices)
        .select(
            "action_id",
            "security_id",
            "ex_date",
            "prior_close",
            "rights_price",
            terp.alias("terp"),
        )
        .withColumn("implied_factor", safe_divide("terp", "prior_close"))
    )


def continuity_audit(
    adjusted_prices: DataFrame,
    actions: DataFrame,
    ratio_bounds: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Compute price ratios across each ex-date, flagging adjusted ones outside ``ratio_bounds``."""
    previous_price = F.lag(
        F.struct("price_date", "close_price", "adjusted_close")
    ).over(price_history())
    lagged_prices = adjusted_prices.withColumn("_before", previous_price)
    action_counts = actions.groupBy("security_id", "ex_date").agg(
        F.count("*").alias("action_count")
    )
    return (
        lagged_prices.join(action_counts, "security_id")
        .filter("_before.price_date < ex_date AND ex_date <= price_date")
        .select(
            "security_id",
            "ex_date",
            F.col("_before.price_date").alias("before_date"),
            F.col("price_date").alias("after_date"),
            "action_count",
            safe_divide("close_price", "_before.close_price").alias("raw_ratio"),
            safe_divide("adjusted_close", "_before.adjusted_close").alias(
                "adjusted_ratio"
            ),
        )
        .withColumns(
            {
                "applied_factor": safe_divide("raw_ratio", "adjusted_ratio"),
                "is_suspect": ~round_for_comparison("adjusted_ratio").between(
                    *ratio_bounds
                ),
            }
        )
    )
