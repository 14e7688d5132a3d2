"""Exact per-group quantiles, computed without loading a large group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.logic import any_of
from equitide.operators.keys import join_null_safe

SKETCH_ACCURACY = 10_000
# Half-width of the bracket around each quantile, as a multiple of the sketch's maximum rank error.
RANK_ERROR_MARGIN = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the named quantiles per group with non-null values, interpolated like ``percentile``.

    ``percentile`` holds every distinct value of a group in one task's memory. This function first
    uses a sketch to bracket each quantile. Only the counts of values outside the brackets matter,
    so those values are clamped to the bracket bounds and combined before the shuffle. That leaves
    about 0.1% of a group to sort per quantile, from which the exact result is computed.
    """
    values_df = df.select(*keys, value.cast("double").alias("_value")).dropna(
        subset="_value"
    )
    margin = RANK_ERROR_MARGIN / accuracy
    bounds = [
        q
        for p in quantiles.values()
        for q in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    brackets_df = (
        values_df.groupBy(*keys)
        .agg(
            F.percentile_approx("_value", bounds, accuracy).alias("_ends"),
            F.count("*").alias("_n"),
        )
        .filter(F.col("_n") > accuracy)
        .drop("_n")
    )
    counts_df = (
        join_null_safe(values_df, brackets_df, keys, "left")
        .groupBy(*keys, _clamp_to_brackets(len(quantiles)).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    window = Window.partitionBy(*keys)
    cumulative_df = counts_df.withColumns(
        {
            "_through": F.sum("_count").over(window.orderBy("_value")),
            "_total": F.sum("_count").over(window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        *[_interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )


def _clamp_to_brackets(bracket_count: int) -> Column:
    """Clamp values outside all brackets to an adjacent bound; skip groups without brackets."""
    value, bounds = F.col("_value"), F.col("_ends")
    pairs = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(bracket_count)]
    in_bracket = any_of(value.between(low, high) for low, high in pairs)
    clamped = F.greatest(
        F.array_min(bounds), *[F.when(high < value, high) for _, high in pairs]
    )
    return F.when(bounds.isNull() | in_bracket, value).otherwise(clamped)


def _interpolate_quantile(quantile: float) -> Column:
    position = (F.col("_total") - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_through") > index, F.col("_value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
