"""Ratios, growth and restatements from quarterly statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equitide.functions.numeric import percent, percent_change, safe_divide
from equitide.operators.keys import top
from equitide.sources.tables import AMOUNT_TYPE, FILING_KEY, PERIOD_KEY

QUARTERS_PER_YEAR = 4

# Maps each percentage column to its (numerator, denominator) columns.
PERCENTAGE_RATIOS = {
    "gross_margin_pct": ("gross_profit", "revenue"),
    "ebitda_margin_pct": ("ebitda", "revenue"),
    "ebit_margin_pct": ("ebit", "revenue"),
    "net_margin_pct": ("net_income", "revenue"),
    "roa_pct": ("net_income", "total_assets"),
    "roe_pct": ("net_income", "total_equity"),
    "equity_ratio_pct": ("total_equity", "total_assets"),
    "debt_ratio_pct": ("total_liabilities", "total_assets"),
}


def statement_history_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by reporting period."""
    return Window.partitionBy("security_id").orderBy("reporting_period_end")


def with_ratios(filings: DataFrame) -> DataFrame:
    """Add margins, returns on capital and leverage; each is null without a positive denominator."""
    percentages = {
        name: percent(*operands) for name, operands in PERCENTAGE_RATIOS.items()
    }
    return filings.withColumns(
        {
            **percentages,
            "debt_to_equity": safe_divide("total_liabilities", "total_equity"),
        }
    )


def with_trends(statements: DataFrame) -> DataFrame:
    """Add financial ratios and year-on-year comparisons, using a lag of four statements.

    ``statements`` has one row per period, so a restatement never counts as an extra quarter.
    """
    trend_metrics = F.struct("revenue", "net_income", "ebitda_margin_pct")
    return (
        with_ratios(statements)
        .withColumn(
            "_then",
            F.lag(trend_metrics, QUARTERS_PER_YEAR).over(statement_history_window()),
        )
        .withColumns(
            {
                "revenue_yoy_growth_pct": percent_change("revenue", "_then.revenue"),
                "net_income_yoy_growth_pct": percent_change(
                    "net_income", "_then.net_income"
                ),
                "margin_4q_ago_pct": F.col("_then.ebitda_margin_pct"),
            }
        )
        .drop("_then")
    )


def latest_trends(statements: DataFrame) -> DataFrame:
    """Return the latest statement for each security, with its ratios and trends."""
    is_latest = F.lead("reporting_period_end").over(statement_history_window()).isNull()
    return (
        with_trends(statements)
        .withColumn("_last", is_latest)
        .filter("_last")
        .drop("_last")
    )


def financial_ratios(statements: DataFrame, master: DataFrame) -> DataFrame:
    """Return sector, ratios and year-on-year growth per statement for securities in ``master``."""
    return (
        with_trends(statements)
        .join(master.select("security_id", "sector"), "security_id")
        .select(
            "security_id",
            "sector",
            "reporting_period_end",
            "publication_date",
            *PERCENTAGE_RATIOS,
            "debt_to_equity",
            "revenue_yoy_growth_pct",
            "net_income_yoy_growth_pct",
        )
    )


def free_cash_flow() -> Column:
    """Return operating cash flow minus capital expenditure, or null if either is null."""
    return (F.col("operating_cash_flow") - F.col("capital_expenditure")).try_cast(
        AMOUNT_TYPE
    )


def earnings_growth(statements: DataFrame) -> DataFrame:
    """Compute free cash flow, EPS and year-on-year EPS growth, using a lag of four statements."""
    prior_year_eps = F.lag("eps", QUARTERS_PER_YEAR).over(statement_history_window())
    return (
        statements.select(
            *FILING_KEY,
            free_cash_flow().alias("free_cash_flow"),
            safe_divide("net_income", "shares_outstanding").alias("eps"),
        )
        .withColumn("eps_4q_ago", prior_year_eps)
        .withColumn("eps_yoy_growth_pct", percent_change("eps", "eps_4q_ago"))
    )


def improving_margins(trends: DataFrame, since: date, limit: int = 20) -> DataFrame:
    """Return the largest year-on-year EBITDA margin gains for periods from ``since`` onwards."""
    improvement = F.col("ebitda_margin_pct") - F.col("margin_4q_ago_pct")
    gains = trends.select(
        *PERIOD_KEY,
        "ebitda_margin_pct",
        "margin_4q_ago_pct",
        improvement.alias("improvement"),
    ).filter((F.col("reporting_period_end") >= since) & (F.col("improvement") > 0))
    return top(gains, limit, [F.desc("improvement"), *PERIOD_KEY])


def restatement_history(deliveries: DataFrame) -> DataFrame:
    """Return all versions of each reporting period that was published more than once."""
    filings = deliveries.groupBy(*FILING_KEY).agg(
        F.max_by("revenue", "row_id").alias("revenue"),
        F.max_by("net_income", "row_id").alias("net_income"),
        F.count("*").alias("delivery_count"),
    )
    version_window = Window.partitionBy(*PERIOD_KEY).orderBy("publication_date")

    def compute_change(column: str) -> Column:
        difference = F.col(column) - F.lag(column).over(version_window)
        return difference.try_cast(AMOUNT_TYPE).alias(f"{column}_change")

    first_published = F.min("publication_date").over(version_window)
    return (
        filings.select(
            *FILING_KEY,
            F.row_number().over(version_window).alias("version_number"),
            "revenue",
            "net_income",
            compute_change("revenue"),
            compute_change("net_income"),
            F.datediff("publication_date", first_published).alias("days_since_first"),
            "delivery_count",
            F.lead("publication_date").over(version_window).alias("_next"),
        )
        .filter((F.col("version_number") > 1) | F.col("_next").isNotNull())
        .drop("_next")
    )


def point_in_time_vs_latest_revenue(deliveries: DataFrame, then: date) -> DataFrame:
    """Compare revenue published by ``then`` with the latest version to measure look-ahead bias."""
    version = F.struct("publication_date", "row_id", "revenue")
    periods = deliveries.groupBy(*PERIOD_KEY).agg(
        F.max(F.when(F.col("publication_date") <= then, version)).alias("past"),
        F.max(version).alias("present"),
    )
    return periods.filter(F.col("past").isNotNull()).select(
        *PERIOD_KEY,
        F.col("past.publication_date").alias("published_then"),
        F.col("past.revenue").alias("revenue_then"),
        F.col("present.publication_date").alias("published_now"),
        F.col("present.revenue").alias("revenue_now"),
        (F.col("present.revenue") - F.col("past.revenue"))
        .try_cast(AMOUNT_TYPE)
        .alias("revenue_delta"),
        percent_change("present.revenue", "past.revenue").alias("delta_pct"),
    )
