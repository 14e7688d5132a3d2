"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from equitide.scratch import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node id reachable from it.

    ``input_edges`` has two id columns. No step collects a whole component or adjacency list: minima
    are pre-aggregated, and Spark splits skewed joins on hub nodes. The edge count never grows.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("smaller"),
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("smaller")).distinct())
    while True:
        edges, large_star_changes = _large_star(edges)
        edges, small_star_changes = _small_star(edges)
        if not large_star_changes + small_star_changes:
            return edges.withColumnRenamed("smaller", "component")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``, the minimum id among the node in ``node_col`` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("hub")).agg(
        F.min("smaller").alias("least")
    )
    # Checkpointing discards the aggregate's partitioning, which lets Spark split a skewed join.
    joined = edges.join(
        checkpoint(min_neighbours), F.col(node_col) == F.col("hub"), "left"
    )
    return joined.select(
        "node", "smaller", F.coalesce("least", node_col).alias("least")
    )


def _checkpoint_and_count_changes(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the edges and count those flagged as ``moved``."""
    observation = Observation()
    edges = checkpoint(
        edges.observe(observation, F.count_if("moved").alias("moved")).drop("moved")
    )
    return edges, observation.get["moved"]


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    moved = (F.col("least") != F.col("smaller")).alias("moved")
    edges = _with_min_neighbour(edges, "smaller")
    return _checkpoint_and_count_changes(
        edges.select("node", F.col("least").alias("smaller"), moved)
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    moved = F.col("least") != F.col("smaller")
    node = F.when(moved, F.col("smaller")).otherwise(F.col("node"))
    edges = _with_min_neighbour(edges, "node").select(
        node.alias("node"), F.col("least").alias("smaller"), moved.alias("moved")
    )
    return _checkpoint_and_count_changes(
        edges.groupBy("node", "smaller").agg(F.bool_or("moved").alias("moved"))
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run task-local union-find on edges ``src``-``dst`` and return each node's minimum root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
