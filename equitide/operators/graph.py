"""Breadth-first search over a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.operators.keys import union_all
from equitide.scratch import observe_row_count, create_scratch_dir

# All hops in a pass share a single shuffle or broadcast of the edges and of the visited nodes.
HOPS_PER_PASS = 4


def shortest_path_lengths(
    edges_df: DataFrame, starts_df: DataFrame, *, nearest_only: bool
) -> DataFrame:
    """Compute shortest path lengths from ``starts_df`` (node) along ``edges_df`` (tail, head).

    Returns one (start, node, hops) row per start and reachable node. With ``nearest_only``, returns
    one row per node for its nearest start, breaking ties by the smallest start. The search runs
    until no new nodes are found, so it handles cycles and any depth. Each pass writes only its new
    paths to shared storage. This truncates lineage, limits recomputation after an executor failure
    to one pass, and lets Spark choose join strategies from actual sizes.
    """
    spark = edges_df.sparkSession
    scratch_dir = create_scratch_dir(spark, "search")
    path_keys = ["node"] if nearest_only else ["start", "node"]

    def keep_shortest(df: DataFrame) -> DataFrame:
        shortest_df = df.groupBy(*path_keys).agg(
            F.min(F.struct("hops", "start")).alias("path")
        )
        return shortest_df.select("path.start", "node", "path.hops")

    edges_df = edges_df.select("tail", "head").distinct()
    edges_df.write.parquet(f"{scratch_dir}/edges")
    edges_df = spark.read.schema(edges_df.schema).parquet(f"{scratch_dir}/edges")
    # Spark would otherwise infer this filter for only some hops, preventing exchange reuse.
    edges_df = edges_df.filter("tail IS NOT NULL AND head IS NOT NULL")

    seed_df = starts_df.select(
        F.col("node").alias("start"), "node", F.lit(0).alias("hops")
    ).distinct()
    pass_dirs = [f"{scratch_dir}/starts"]
    seed_df.write.parquet(pass_dirs[0])
    reader = spark.read.schema(seed_df.schema)

    for depth in count(0, HOPS_PER_PASS):
        visited_df = reader.parquet(*pass_dirs)
        levels = [reader.parquet(pass_dirs[-1]).filter(F.col("hops") == depth)]
        for _ in range(HOPS_PER_PASS):
            out_edges_df = levels[-1].join(edges_df, F.col("node") == F.col("tail"))
            reached_df = out_edges_df.selectExpr(
                "start", "head AS node", "hops + 1 AS hops"
            )
            levels.append(
                keep_shortest(reached_df).join(visited_df, path_keys, "left_anti")
            )

        is_frontier = F.col("hops") == depth + HOPS_PER_PASS
        new_df, frontier_metrics = observe_row_count(
            keep_shortest(union_all(levels[1:])), only=is_frontier
        )
        pass_dirs.append(f"{scratch_dir}/beyond-{depth}")
        new_df.write.parquet(pass_dirs[-1])
        if not frontier_metrics.get["rows"]:
            return reader.parquet(*pass_dirs)
