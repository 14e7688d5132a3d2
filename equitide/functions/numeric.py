"""Ratio and percent-change helpers that return null instead of raising when undefined."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error from multiplying prices by adjustment factors.
EPSILON = 1e-9


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        _to_column(denominator) > 0, as_double(numerator) / as_double(denominator)
    )


def percent(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is not positive.

    Amounts with two decimal places are scaled to integers before the cast to double, so equal
    ratios give equal results and exactly 15% meets a threshold of 15.
    """
    return safe_divide(
        _to_column(value) * Decimal(10_000), _to_column(total) * Decimal(100)
    )


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is not positive."""
    return percent(_to_column(current) - _to_column(previous), previous)


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to eight decimal places so floating-point error does not affect ties or thresholds.

    Avoids ``round``, which converts every value to a decimal and is many times slower.
    """
    return F.rint(_to_column(value) * 1e8) / 1e8


def has_variation(column: str) -> Column:
    """Check whether a group's values differ. Variance can be nonzero even for equal values."""
    return F.min(column) < F.max(column)


def exceeds_pct_difference(value: Column, base: Column, threshold_pct: float) -> Column:
    """Check whether ``abs(value - base)`` exceeds ``threshold_pct`` percent of ``abs(base)``.

    The comparison is exact for decimals and integers.
    """
    return F.abs(value - base) * 100 > F.abs(base) * F.lit(threshold_pct).cast(
        "decimal(12,6)"
    )
