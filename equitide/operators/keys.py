"""Key-based deduplication, top-N selection, and join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows times columns; about 100 MB of keys, dates and numbers.
MAX_BROADCAST_VALUES = 4_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str = "row_id"
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` (a unique load sequence number) per key.

    Uses an aggregate instead of a window, so duplicates of a skewed key are combined before the
    shuffle and unused columns are pruned.
    """
    return _deduplicate_by_sequence(df, keys, sequence_col, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str = "row_id"
) -> DataFrame:
    """Return the row with the lowest ``sequence_col`` per key."""
    return _deduplicate_by_sequence(df, keys, sequence_col, F.min_by)


def _deduplicate_by_sequence(
    df: DataFrame, keys: Sequence[str], sequence_col: str, agg_fn
) -> DataFrame:
    agg_exprs = [
        agg_fn(name, sequence_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``.

    Spark also applies the limit in each map task, which reduces skewed keys before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def top(df: DataFrame, limit: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``limit`` rows ranked by ``order_by``, with a 1-based ``rank_number``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(limit).select(row_number.alias("rank_number"), "*")
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other_df``, using null-safe equality."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other_df``, using null-safe equality."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this when ``left`` may be skewed and ``right`` is aggregated by the join key. A plain
    join would reuse the aggregate's shuffle, which prevents AQE from splitting skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` rows, assumed to be narrow, fit in memory.

    Without the hint, Spark only detects that a computed join side is small after shuffling both.
    """
    return (
        F.broadcast(df) if row_count * len(df.columns) <= MAX_BROADCAST_VALUES else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_table_name(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding ``table_name`` as the first column."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return union_all(tagged_dfs)
