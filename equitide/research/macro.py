"""Join market data with macro indicators, which are subject to publication lags and revisions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.numeric import (
    as_double,
    percent_change,
    safe_divide,
    has_variation,
)
from equitide.research.returns import with_returns
from equitide.research.sectors import with_daily_change_and_sector

OBSERVATION_KEY = ("indicator_name", "indicator_date")


def filter_published(releases: DataFrame) -> DataFrame:
    """Return the releases that have both a value and a publication date."""
    return releases.filter(
        "indicator_value IS NOT NULL AND publication_date IS NOT NULL"
    )


def latest_revisions(releases: DataFrame, indicator: str) -> DataFrame:
    """Return the latest revision of ``indicator``, with at most one row per ``indicator_date``."""
    latest_value = F.max(F.struct("publication_date", "indicator_value"))[
        "indicator_value"
    ]
    return (
        filter_published(releases)
        .filter(F.col("indicator_name") == indicator)
        .groupBy("indicator_date")
        .agg(latest_value.alias("indicator_value"))
    )


def point_in_time_values(releases: DataFrame) -> DataFrame:
    """Return each indicator's point-in-time value from ``known_from`` through ``known_through``.

    The value is the latest revision of the latest period published at the time. The last interval
    is open-ended, with a null ``known_through``.
    """
    publication_window = Window.partitionBy("indicator_name").orderBy("known_from")
    latest_release = F.max(
        F.struct("indicator_date", "publication_date", "indicator_value")
    )
    return (
        filter_published(releases)
        .groupBy("indicator_name", F.col("publication_date").alias("known_from"))
        .agg(latest_release.alias("best"))
        .withColumns(
            {
                "best": F.max("best").over(publication_window),
                "known_through": F.date_sub(
                    F.lead("known_from").over(publication_window), 1
                ),
            }
        )
        .select(
            "indicator_name",
            "known_from",
            "known_through",
            "best.indicator_date",
            "best.indicator_value",
        )
    )


def with_point_in_time_indicators(
    prices: DataFrame, releases: DataFrame, indicators: Mapping[str, str]
) -> DataFrame:
    """Add the point-in-time value and ``<column>_date`` for each ``{column: indicator}`` entry.

    Indicators are forward-filled on a calendar table rather than on the prices. The calendar has
    one row per day, so it is broadcast to avoid shuffling the prices.
    """
    selected_releases = filter_published(releases).filter(
        F.col("indicator_name").isin(*indicators.values())
    )
    last_release_date = selected_releases.agg(F.max("publication_date")).scalar()
    pivot_columns = [
        F.max(F.when(F.col("indicator_name") == indicator, F.col(source))).alias(name)
        for column, indicator in indicators.items()
        for name, source in (
            (column, "indicator_value"),
            (f"{column}_date", "indicator_date"),
        )
    ]
    calendar = (
        point_in_time_values(selected_releases)
        .withColumn("known_through", F.coalesce("known_through", last_release_date))
        .withColumn("_day", F.explode(F.sequence("known_from", "known_through")))
        .groupBy("_day")
        .agg(*pivot_columns)
    )
    return (
        prices.withColumn("_day", F.least("price_date", last_release_date))
        .join(F.broadcast(calendar), "_day", "left")
        .drop("_day")
    )


def rate_vs_returns(
    adjusted_prices: DataFrame,
    releases: DataFrame,
    indicator: str,
    since: date,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each security's one-month return with an indicator on its observation dates."""
    rates = latest_revisions(releases, indicator).select(
        F.col("indicator_date").alias("price_date"),
        as_double("indicator_value").alias("rate"),
    )
    stddev_product = F.stddev_samp("rate") * F.stddev_samp("return_1m_pct")
    correlation = safe_divide(F.covar_samp("rate", "return_1m_pct"), stddev_product)
    return (
        with_returns(adjusted_prices, ["return_1m_pct"])
        .dropna(subset="return_1m_pct")
        # The rates table has at most one row per date, so it is small enough to broadcast.
        .join(F.broadcast(rates.filter(F.col("price_date") >= since)), "price_date")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("rate").alias("avg_rate"),
            F.avg("return_1m_pct").alias("avg_return_pct"),
            F.when(
                has_variation("rate") & has_variation("return_1m_pct"), correlation
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def sector_returns_by_month(
    adjusted_prices: DataFrame,
    master: DataFrame,
    releases: DataFrame,
    indicator: str,
    since: date,
) -> DataFrame:
    """Compute each sector's mean daily return and the indicator mean ``avg_<indicator>`` by month.

    Both sides are aggregated before the join, so days with more price rows do not bias the
    indicator mean.
    """
    monthly_means = (
        latest_revisions(releases, indicator)
        .groupBy(F.trunc("indicator_date", "month").alias("month_start"))
        .agg(F.avg(as_double("indicator_value")).alias(f"avg_{indicator.lower()}"))
    )
    return (
        with_daily_change_and_sector(adjusted_prices, master)
        .filter((F.col("price_date") >= since) & F.col("daily_change").isNotNull())
        .groupBy(F.trunc("price_date", "month").alias("month_start"), "sector")
        .agg(
            F.count("*").alias("change_count"),
            F.avg("daily_change").alias("avg_return"),
        )
        .join(monthly_means, "month_start")
    )


def equity_risk_premium(
    statements: DataFrame, prices: DataFrame, releases: DataFrame, since: date
) -> DataFrame:
    """Compute market earnings yield minus the ten-year bond yield for period ends with prices."""
    period_column = "reporting_period_end"
    eligible_statements = statements.filter(F.col(period_column) >= since).filter(
        "net_income != 0 AND shares_outstanding > 0"
    )
    closes = prices.select(
        "security_id", F.col("price_date").alias(period_column), "close_price"
    )
    bond_yields = latest_revisions(releases, "BOND_10Y_YIELD").toDF(
        period_column, "bond_yield_10y"
    )
    pe_ratio = (
        as_double("close_price")
        * as_double("shares_outstanding")
        / as_double("net_income")
    )
    premium = F.try_divide(F.lit(100.0), "market_pe") - as_double("bond_yield_10y")
    return (
        eligible_statements.join(closes, ["security_id", period_column])
        .groupBy(period_column)
        .agg(F.count("*").alias("company_count"), F.avg(pe_ratio).alias("market_pe"))
        .join(bond_yields, period_column)
        .withColumn("equity_risk_premium", premium)
    )


def yoy_revisions(releases: DataFrame) -> DataFrame:
    """Return the first and latest prints of monthly indicators, with their year-on-year changes."""
    value = F.col("indicator_value")
    # Ties on publication date resolve to the highest value; negate it so that min() does the same.
    first_release = F.min(
        F.struct("publication_date", (-value).alias("negated"), value)
    )
    latest_release = F.max(F.struct("publication_date", value))
    observations = (
        filter_published(releases)
        .filter(F.col("frequency") == "MONTHLY")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count_distinct("publication_date").alias("release_count"),
            first_release["indicator_value"].alias("first_print"),
            latest_release["indicator_value"].alias("latest_print"),
        )
    )
    prior_year_observations = observations.select(
        "indicator_name",
        F.col("indicator_date").alias("year_before"),
        F.col("first_print").alias("first_before"),
        F.col("latest_print").alias("latest_before"),
    )
    revision = (F.col("latest_print") - F.col("first_print")).try_cast("decimal(18,4)")
    return (
        observations.withColumn("year_before", F.add_months("indicator_date", -12))
        .join(prior_year_observations, ["indicator_name", "year_before"], "left")
        .select(
            *observations.columns,
            revision.alias("revision"),
            percent_change("latest_print", "latest_before").alias("yoy_pct"),
            percent_change("first_print", "first_before").alias("first_print_yoy_pct"),
        )
    )
