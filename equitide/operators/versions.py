"""Build SCD Type 2 versions with validity intervals from ordered records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.operators.ordered import OrderedGroups


def with_versions(
    df: DataFrame,
    groups: OrderedGroups,
    tracked_cols: Sequence[str],
    valid_from_col: str,
) -> DataFrame:
    """Add ``version_number``, ``valid_from``, ``valid_to`` and ``is_current``.

    A row starts a new version if it is the first for its key or differs from the previous row in
    any of ``tracked_cols`` (null-safe comparison). Unchanged rows get no version number or
    interval. Intervals are half-open, and empty if the next version's timestamp is not later.
    """
    tracked_values = F.struct(*tracked_cols)
    is_change = F.col("_is_change")
    lagged_df = groups.annotate(df, previous=tracked_values)
    differs_from_previous = ~tracked_values.eqNullSafe(F.col("_previous"))
    flagged_df = lagged_df.withColumn("_is_change", differs_from_previous).drop(
        "_previous"
    )

    # Partition changed and unchanged rows separately so each version ends at the next version.
    change_groups = replace(groups, keys=[*groups.keys, "_is_change"])
    numbered_df = change_groups.annotate(
        flagged_df, following=F.col(valid_from_col), position=True
    )
    is_last = F.col("_following").isNull()
    return numbered_df.select(
        *df.columns,
        F.when(is_change, F.col("_position")).alias("version_number"),
        F.when(is_change, F.col(valid_from_col)).alias("valid_from"),
        F.when(is_change & ~is_last, F.greatest(valid_from_col, "_following")).alias(
            "valid_to"
        ),
        (is_change & is_last).alias("is_current"),
    )


def distinct_versions(
    df: DataFrame,
    groups: OrderedGroups,
    tracked_cols: Sequence[str],
    valid_from_col: str,
) -> DataFrame:
    """Apply ``with_versions`` and drop the unchanged rows."""
    return with_versions(df, groups, tracked_cols, valid_from_col).filter(
        "version_number IS NOT NULL"
    )
