"""Measure feed freshness as the lag between each record's scheduled time and first arrival."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.numeric import as_double, zero_if_negligible
from equitide.operators.keys import union_with_table_name
from equitide.operators.quantiles import exact_quantiles
from equitide.scratch import checkpoint
from equitide.sources.tables import FILING_KEY, FLOW_KEY, PRICE_KEY, InputTables


@dataclass(frozen=True)
class Schedule:
    """Expected arrival time for a feed's records.

    ``due`` is an offset from the start of the business date, which is the last column of ``key``.
    A record is late if its lag exceeds the ``grace`` period.
    """

    key: tuple[str, ...]
    due: timedelta
    grace: timedelta


SCHEDULES = {
    "daily_prices": Schedule(PRICE_KEY, timedelta(hours=12.5), timedelta(hours=2)),
    "institutional_flows": Schedule(
        FLOW_KEY, timedelta(hours=13.5), timedelta(hours=2)
    ),
    "quarterly_financials": Schedule(
        FILING_KEY, timedelta(hours=24), timedelta(hours=48)
    ),
}
LAG_QUANTILES = {"median_lag_hours": 0.5, "p95_lag_hours": 0.95}


def first_arrivals(raw_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each record's first arrival time and lag. The lag is negative for early arrivals."""
    business_date = F.col(schedule.key[-1])
    lag = (
        F.col("arrived_at") - business_date.cast("timestamp_ntz") - F.lit(schedule.due)
    )
    return (
        raw_df.dropna(subset=list(schedule.key))
        .groupBy(*schedule.key)
        .agg(F.min("load_timestamp").alias("arrived_at"))
        .select(
            business_date.alias("business_date"),
            "arrived_at",
            (as_double(lag.cast("decimal(18,6)")) / 3600).alias("lag_hours"),
            (lag > F.lit(schedule.grace)).alias("is_late"),
        )
    )


def freshness_report(
    inputs: InputTables, schedules: Mapping[str, Schedule] = SCHEDULES
) -> DataFrame:
    """Report total and late counts, exact lag quantiles and last arrival per feed and date."""
    group_keys = ["table_name", "business_date"]
    arrivals = checkpoint(
        union_with_table_name(
            {
                name: first_arrivals(inputs[name], schedule)
                for name, schedule in schedules.items()
            }
        )
    )
    totals = arrivals.groupBy(*group_keys).agg(
        F.count("*").alias("record_count"),
        F.count_if("is_late").alias("late_count"),
        F.max("arrived_at").alias("complete_at"),
    )
    lag_quantiles = exact_quantiles(
        arrivals, group_keys, F.col("lag_hours"), LAG_QUANTILES
    )
    return totals.join(lag_quantiles, group_keys).select(
        *group_keys,
        "record_count",
        "late_count",
        *[zero_if_negligible(F.col(name)).alias(name) for name in LAG_QUANTILES],
        "complete_at",
    )
