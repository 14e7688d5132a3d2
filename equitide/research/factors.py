"""Factor backtests that score securities using point-in-time financial statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.numeric import as_double, zero_if_negligible, safe_divide
from equitide.operators.keys import join_null_safe
from equitide.operators.ordered import apply_to_ordered_groups
from equitide.research.point_in_time import with_latest_statement
from equitide.research.returns import monthly_holdings
from equitide.scratch import checkpoint
from equitide.sources.tables import PRICE_KEY

RANKING_KEY = ("rebalance_date", "factor")


def _factor_scores() -> dict[str, Column]:
    """Return ROE and earnings yield scores, up to a constant scale that does not affect ranking.

    Amounts are scaled to whole numbers first, so that equal ratios give identical doubles and tie.
    """
    income, equity, shares = (
        as_double(F.col(name) * 100)
        for name in ("net_income", "total_equity", "shares_outstanding")
    )
    close = as_double(F.col("close_price") * 10_000)
    return {
        "QUALITY": safe_divide(income, equity),
        "VALUE": safe_divide(income, close * shares),
    }


def quintile_backtest(
    adjusted_prices: DataFrame, filings: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute the mean next-month return per factor quintile; quintile 1 has the lowest scores.

    Every security with a price in the month is included, to avoid survivorship bias. A security
    without a positive denominator has a null score and is excluded from that factor.
    """
    closes = adjusted_prices.select(*PRICE_KEY, "close_price", "adjusted_close")
    holdings = monthly_holdings(closes).filter(
        F.col("rebalance_date").between(start, end)
    )
    scores = _factor_scores()
    scored = checkpoint(
        with_latest_statement(
            holdings, filings, ["net_income", "total_equity", "shares_outstanding"]
        )
        .withColumns(scores)
        .unpivot(
            ["rebalance_date", "security_id", "earning"],
            list(scores),
            "factor",
            "score",
        )
        .filter(F.isnotnull("score"))
    )
    ranked = apply_to_ordered_groups(
        scored,
        RANKING_KEY,
        ["score", "security_id"],
        lambda df, groups: groups.annotate(df, position=True),
    )
    group_sizes = scored.groupBy(*RANKING_KEY).agg(F.count("*").alias("ranked"))
    quintile = F.expr("(5 * _position + ranked - 1) DIV ranked").cast("int")
    return (
        join_null_safe(ranked, group_sizes, RANKING_KEY)
        .groupBy(*RANKING_KEY, quintile.alias("quintile"))
        .agg(
            F.count("*").alias("holdings"),
            zero_if_negligible(F.avg("earning")).alias("mean_return_pct"),
        )
    )
