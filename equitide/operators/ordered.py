"""Exact window functions for groups that may be too large for one task.

Spark evaluates each window partition in a single task. ``apply_to_ordered_groups`` estimates group
sizes first and uses a regular window for small groups. Skewed groups are range-partitioned into
evenly sized slices, and the results are combined using a boundary table of about one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.operators.keys import join_null_safe, semi_join, anti_join
from equitide.scratch import checkpoint, checkpoint_and_count

MAX_GROUP_ROWS_SETTING = "spark.equitide.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
# Expected sample size for a group at the row limit; gives an estimation error of about 5%.
PROBE_SAMPLE_ROWS = 400


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions partitioned by ``keys`` and sorted by ``order``, ascending, nulls first."""

    keys: Sequence[str]
    order: Sequence[str]

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: Column | None = None,
        following: Column | None = None,
        position: bool = False,
    ) -> DataFrame:
        """Add the requested window columns: the lag of ``previous`` as ``_previous``, the lead of
        ``following`` as ``_following``, and the 1-based row number as ``_position``.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        window_cols = (
            {"_position": F.row_number().over(window).cast("long")} if position else {}
        )
        if previous is not None:
            window_cols["_previous"] = F.lag(previous).over(window)
        if following is not None:
            window_cols["_following"] = F.lead(following).over(window)
        return df.withColumns(window_cols)

    def percent_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``percent_rank`` by the first order column; the others only distribute tied rows."""
        window = Window.partitionBy(*self.keys).orderBy(self.order[0])
        return df.withColumn(output_col, F.percent_rank().over(window))


class SlicedGroups(OrderedGroups):
    """Equivalent of ``OrderedGroups`` for groups of any size, including a global window."""

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: Column | None = None,
        following: Column | None = None,
        position: bool = False,
    ) -> DataFrame:
        # Range partition bounds come from a random sample, so checkpoint before using them twice.
        slice_cols = {
            "_slice": F.spark_partition_id(),
            "_ordinal": F.monotonically_increasing_id(),
        }
        sliced_df = checkpoint(
            df.orderBy(*self.keys, *self.order).withColumns(slice_cols)
        )

        slice_keys = ["_slice", *self.keys]
        across_slices = Window.partitionBy(*self.keys).orderBy("_slice")
        within_slice = Window.partitionBy(*slice_keys).orderBy("_ordinal")
        boundary_cols = {}
        local_cols = {}
        result_cols = {}
        for name, value, offset_fn, agg_fn in (
            ("_previous", previous, F.lag, F.max_by),
            ("_following", following, F.lead, F.min_by),
        ):
            if value is not None:
                # Wrap in a struct to distinguish a null value from a missing adjacent row.
                wrapped = F.struct(value.alias("value"))
                boundary_cols[f"{name}_link"] = offset_fn(
                    agg_fn(wrapped, "_ordinal")
                ).over(across_slices)
                local_cols[name] = offset_fn(wrapped).over(within_slice)
                result_cols[name] = F.coalesce(name, f"{name}_link")["value"]
        if position:
            boundary_cols["_shift"] = F.sum(F.count("*")).over(across_slices) - F.max(
                "_ordinal"
            )
            result_cols["_position"] = F.col("_ordinal") + F.col("_shift")

        boundary_df = sliced_df.groupBy(*slice_keys).agg(
            *[expr.alias(name) for name, expr in boundary_cols.items()]
        )
        if local_cols:
            # Hash partitioning so few slice IDs would assign several slices to the same task.
            repartitioned_df = sliced_df.repartitionById(
                max(sliced_df.rdd.getNumPartitions(), 1), "_slice"
            )
            sliced_df = repartitioned_df.withColumns(local_cols)
        return (
            join_null_safe(sliced_df, boundary_df, slice_keys)
            .withColumns(result_cols)
            .drop(*slice_cols, *boundary_cols)
        )

    def percent_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        numbered_df = self.annotate(df, position=True)
        tie_keys = [*self.keys, self.order[0]]
        lower_counts_df = numbered_df.groupBy(*tie_keys).agg(
            (F.min("_position") - 1).alias("_lower")
        )
        denominators_df = numbered_df.groupBy(*self.keys).agg(
            (F.count("*") - 1).alias("_others")
        )
        pct_rank = F.coalesce(F.try_divide("_lower", "_others"), F.lit(0.0))
        ranks_df = join_null_safe(lower_counts_df, denominators_df, self.keys).select(
            *tie_keys, pct_rank.alias(output_col)
        )
        return join_null_safe(numbered_df, ranks_df, tie_keys).drop("_position")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the per-group row limit, or None if there are none.

    Group sizes are estimated from a sample. They affect only the query plan, never the result.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, PROBE_SAMPLE_ROWS / limit)
    sizes_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys_df, count = checkpoint_and_count(
        sizes_df.filter(F.col("count") > limit * fraction).drop("count")
    )
    return skewed_keys_df if count else None


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` with ``SlicedGroups`` for skewed keys and ``OrderedGroups`` otherwise.

    If ``df`` is expensive to compute, pass a cheap superset as ``sized_by`` for size estimation.
    """
    skewed_keys_df = find_skewed_keys(df if sized_by is None else sized_by, keys)
    if skewed_keys_df is None:
        return transform(df, OrderedGroups(keys, order_by))
    if sized_by is not None:
        df = checkpoint(df)
    unskewed_df = transform(
        anti_join(df, skewed_keys_df, keys), OrderedGroups(keys, order_by)
    )
    return unskewed_df.unionByName(
        transform(semi_join(df, skewed_keys_df, keys), SlicedGroups(keys, order_by))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order_by`` without a single-partition sort."""
    return (
        SlicedGroups([], order_by)
        .annotate(df, position=True)
        .withColumnRenamed("_position", output_col)
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add a global ``ntile(num_tiles)`` without a single-partition sort."""
    numbered_df = with_row_number(df, order_by, "_number")
    numbered_df = numbered_df.withColumn(
        "_total", numbered_df.agg(F.count("*")).scalar()
    )
    # The first ``_total % num_tiles`` tiles each get one extra row.
    size = f"(_total DIV {num_tiles:d})"
    remainder = f"(_total % {num_tiles:d})"
    tile = F.expr(
        f"""CASE WHEN _number <= {remainder} * ({size} + 1) THEN (_number - 1) DIV ({size} + 1)
            ELSE (_number - 1 - {remainder}) DIV {size} END + 1"""
    )
    return numbered_df.select(*df.columns, tile.cast("int").alias(output_col))
