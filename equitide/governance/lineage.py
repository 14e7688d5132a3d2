"""Dataset lineage derived from the log of successful ETL stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.operators.graph import shortest_path_lengths

PUBLISHED_PREFIX = "views/"


def _filter_successful_writes(stages: DataFrame) -> DataFrame:
    return stages.filter("status = 'SUCCESS' AND output_dataset IS NOT NULL")


def links(stages: DataFrame) -> DataFrame:
    """Return an (input, output) lineage edge for each input of each successful write."""
    edges = _filter_successful_writes(stages).selectExpr(
        "explode(input_datasets) AS input", "output_dataset AS output"
    )
    return edges.dropna()


def find_downstream_impact(stages: DataFrame) -> DataFrame:
    """Return datasets at or downstream of a failed quality check, with the nearest failed one."""
    failed_writes = _filter_successful_writes(stages).filter(
        F.array_contains("checks.status", "FAIL")
    )
    origins = failed_writes.selectExpr("output_dataset AS node")
    downstream = shortest_path_lengths(
        links(stages).toDF("tail", "head"), origins, nearest_only=True
    )
    return downstream.selectExpr("node AS dataset", "hops", "start AS nearest_origin")


def find_upstream_sources(
    stages: DataFrame, published_prefix: str = PUBLISHED_PREFIX
) -> DataFrame:
    """Return each published dataset's root sources, i.e. upstream datasets with no inputs.

    The traversal runs upstream from the published datasets. Traversing downstream, a source that
    nearly every run reads would fan out across the whole graph.
    """
    outputs = links(stages).selectExpr("output AS node")
    published = outputs.filter(F.col("node").startswith(published_prefix))
    upstream = shortest_path_lengths(
        links(stages).toDF("head", "tail"), published, nearest_only=False
    )
    sources = upstream.join(outputs, "node", "left_anti")
    return sources.selectExpr("start AS dataset", "node AS source_dataset", "hops")
