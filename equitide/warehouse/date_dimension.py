"""The date dimension, with the fiscal calendar and trading days."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions import calendar
from equitide.functions.logic import first_matching_label
from equitide.market.records import filter_valid_prices
from equitide.sources.literals import date_range, single_row_df
from equitide.sources.store import Table, Transaction

DIM_DATE = Table("presentation.dim_date")
CALENDAR_SUMMARY = Table("control.calendar_summary")
# History of override lists (holidays and special sessions), numbered in the order applied.
CALENDAR_LISTS = Table("control.calendar_lists")
CALENDAR_LIST_SCHEMA = "list_name string, closed array<date>, opened array<date>"


def _adjacent_trading_days() -> dict[str, Column]:
    day = F.col("date_key")

    def nearest_trading_day(order: Column) -> Column:
        window = calendar.global_date_window(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(F.when(F.col("is_trading_day"), day), ignorenulls=True).over(
            window
        )

    return {
        "previous_trading_day": nearest_trading_day(day.asc()),
        "next_trading_day": nearest_trading_day(day.desc()),
    }


def date_dimension(
    prices: DataFrame,
    start: date = calendar.CALENDAR_START,
    end: date = calendar.CALENDAR_END,
) -> DataFrame:
    """Return one row per date with its calendar attributes and whether it has prices."""
    day = F.col("date_key")
    is_month_end = day == F.last_day(day)
    # Shift the date so that the first month of the fiscal year maps to January.
    fiscal_date = F.add_months(day, 1 - calendar.FISCAL_YEAR_START_MONTH)
    price_dates = prices.select(F.col("price_date").alias("priced_on")).distinct()
    days = date_range(prices.sparkSession, start, end)
    days = days.withColumn("is_trading_day", calendar.is_trading_day(day))
    return days.join(price_dates, day == F.col("priced_on"), "left").select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week_of_year"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "EEEE").alias("day_name"),
        calendar.is_weekend(day).alias("is_weekend"),
        "is_trading_day",
        is_month_end.alias("is_month_end"),
        (is_month_end & (F.month(day) % 3 == 0)).alias("is_quarter_end"),
        (is_month_end & (F.month(day) == 12)).alias("is_year_end"),
        F.year(fiscal_date).alias("fiscal_year"),
        F.quarter(fiscal_date).alias("fiscal_quarter"),
        F.month(fiscal_date).alias("fiscal_month"),
        *[column.alias(name) for name, column in _adjacent_trading_days().items()],
        F.col("priced_on").isNotNull().alias("has_prices"),
    )


def calendar_summary(dim_date: DataFrame) -> DataFrame:
    """Count days, trading days and days with prices per fiscal year; the null year is the total."""
    is_trading_day = F.col("is_trading_day")
    has_prices = F.col("has_prices")
    return dim_date.rollup("fiscal_year").agg(
        F.count("*").alias("days"),
        F.count_if(is_trading_day).alias("trading_days"),
        F.count_if(is_trading_day & has_prices).alias("priced_trading_days"),
        F.count_if(~is_trading_day & has_prices).alias("priced_days_off"),
    )


def build_date_dimension(run: Transaction, prices: DataFrame) -> None:
    """Write the date dimension with stored overrides applied, plus a summary for validation."""
    _write(run, date_dimension(prices))


def apply_calendar_list(
    run: Transaction,
    closed: Collection[date] = (),
    opened: Collection[date] = (),
    name: str = "",
) -> None:
    """Apply a list of trading-day overrides to the dimension and save it for future rebuilds.

    Later lists take precedence. Reapplying a list is a no-op; to restore its dates after another
    list has overridden them, apply it under a new ``name``.
    """
    if conflicts := set(closed) & set(opened):
        raise ValueError(
            f"Cannot both close and open {', '.join(map(str, sorted(conflicts)))}"
        )
    days = {"closed": sorted(set(closed)), "opened": sorted(set(opened))}
    entry = single_row_df(run.spark, CALENDAR_LIST_SCHEMA, list_name=name, **days)
    list_count = 0
    if run.has(CALENDAR_LISTS):
        existing = run.read(CALENDAR_LISTS)
        entry = entry.join(existing, entry.columns, "left_anti")
        list_count = existing.count()
    is_new = run.append(
        CALENDAR_LISTS, entry.withColumn("list_number", F.lit(list_count + 1))
    )
    if is_new and run.has(DIM_DATE):
        _write(run, run.read(DIM_DATE))


def reconcile_with_prices(
    dim_date: DataFrame, raw_prices: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare each date's trading status with its count of priced securities and flag mismatches.

    Only dates from ``start`` through ``end`` are flagged. ``is_changed`` marks dates whose status
    differs from the default calendar rules because of an override.
    """
    day = F.col("date_key")
    is_trading_day = F.col("is_trading_day")
    priced_count = F.zeroifnull("priced")
    counts = filter_valid_prices(raw_prices).groupBy(
        F.col("price_date").alias("date_key")
    )
    counts = counts.agg(F.count_distinct("security_id").alias("priced"))
    mismatch = first_matching_label(
        {
            "NO_PRICES": is_trading_day & (priced_count == 0),
            "PRICES_ON_DAY_OFF": ~is_trading_day & (priced_count > 0),
        }
    )
    return dim_date.join(counts, "date_key", "left").select(
        day,
        is_trading_day,
        (is_trading_day != calendar.is_trading_day(day)).alias("is_changed"),
        *_adjacent_trading_days(),
        priced_count.alias("securities_priced"),
        F.when(day.between(start, end), mismatch).alias("mismatch"),
    )


def _apply_overrides(dim_date: DataFrame, calendar_lists: DataFrame) -> DataFrame:
    is_opened = F.array_contains("opened", F.col("date_key"))
    latest_overrides = (
        calendar_lists.withColumn("date_key", F.explode(F.concat("closed", "opened")))
        .groupBy("date_key")
        .agg(F.max_by(is_opened, "list_number").alias("is_opened"))
    )
    return (
        dim_date.join(latest_overrides, "date_key", "left")
        .withColumn("is_trading_day", F.coalesce("is_opened", "is_trading_day"))
        .withColumns(_adjacent_trading_days())
        .select(*dim_date.columns)
    )


def _write(run: Transaction, dim_date: DataFrame) -> None:
    if run.has(CALENDAR_LISTS):
        dim_date = _apply_overrides(dim_date, run.read(CALENDAR_LISTS))
    run.replace(DIM_DATE, dim_date)
    run.report(CALENDAR_SUMMARY, calendar_summary(run.read(DIM_DATE)))
