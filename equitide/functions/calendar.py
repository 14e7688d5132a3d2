"""Exchange trading calendar and date/time helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# National holidays on which the exchange is closed every year, as (month, day).
HOLIDAYS = ((1, 26), (8, 15), (10, 2))
# Config key for additional holidays, such as variable-date ones, as comma-separated ISO dates.
HOLIDAYS_SETTING = "spark.equitide.holidays"
FISCAL_YEAR_START_MONTH = 4
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def is_trading_day(day: Column) -> Column:
    """Check whether ``day`` is a weekday and not a fixed or session-configured holiday."""
    month_and_day = F.month(day) * 100 + F.dayofmonth(day)
    is_open = ~is_weekend(day) & ~month_and_day.isin([m * 100 + d for m, d in HOLIDAYS])
    extra_holidays = (
        SparkSession.active().conf.get(HOLIDAYS_SETTING, "").replace(",", " ").split()
    )
    return (
        is_open & ~day.isin([date.fromisoformat(text) for text in extra_holidays])
        if extra_holidays
        else is_open
    )


def last_trading_day_of_month(day: Column) -> Column:
    """Return the last trading day of the month containing ``day``."""
    last_week = [F.date_sub(F.last_day(day), offset) for offset in range(7)]
    return F.coalesce(
        *[F.when(is_trading_day(candidate), candidate) for candidate in last_week]
    )


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal, which allows predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def since(timestamp_col: str, as_of: date, lookback_days: int) -> Column:
    """Check whether the timestamp is on or after the date ``lookback_days`` before ``as_of``."""
    return F.col(timestamp_col) >= start_of_day(as_of - timedelta(lookback_days))


def window_start(timestamp: Column, minutes: Column | int) -> Column:
    """Return the start of the timestamp's ``minutes``-long tumbling window, aligned to midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    day_start = timestamp.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, day_start)


def in_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether ``day`` is between ``start`` and ``end`` inclusive; None means unbounded."""
    condition = day.isNotNull()
    condition = condition & (day >= start) if start else condition
    return condition & (day <= end) if end else condition


def interval_contains(start: Column | str, end: Column | str, day: Column) -> Column:
    """Check whether ``day`` is in the half-open interval [start, end); a null end is unbounded."""
    start, end = (
        F.col(bound) if isinstance(bound, str) else bound for bound in (start, end)
    )
    return (start <= day) & (end.isNull() | (day < end))


def dates_in_interval(
    start: Column | str, end: Column | str, dates: Sequence[date]
) -> Column:
    """Return an array of the ``dates`` in the row's interval. Explode it to avoid a range join."""
    candidates = F.lit(sorted(set(dates))).cast("array<date>")
    return F.filter(candidates, lambda day: interval_contains(start, end, day))


def global_date_window(order_by: Column | str) -> WindowSpec:
    """Return an unpartitioned window for data already reduced to at most one row per date.

    A single task is enough: there are at most 366 rows per year, regardless of input size.
    """
    return Window.orderBy(order_by)
