"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from equitide.operators.graph import shortest_path_lengths
from equitide.operators.keys import latest_per_key, semi_join, anti_join
from equitide.operators.ordered import (
    OrderedGroups,
    find_skewed_keys,
    apply_to_ordered_groups,
    with_ntile,
)
from equitide.operators.quantiles import exact_quantiles
from tests.building import values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with two skewed keys (one null), many small groups, and tied and null values."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{n % 40}" for n in range(100)]
    rng.shuffle(keys)
    rows = [
        (key, row_id, rng.choice([None, 1, 1, 2, 3])) for row_id, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, row_id long, value int")


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, None)], "key string, row_id long, value int"
    )
    assert values(latest_per_key(df, ["key"]), "row_id", "value") == [(2, None)]


def test_semi_and_anti_joins_are_null_safe(spark, skewed):
    keys_df = spark.createDataFrame([(None,), (None,), ("k1",)], "key string")
    assert semi_join(skewed, keys_df, ["key"]).count() == 63
    assert anti_join(skewed, keys_df, ["key"]).count() == 247


def test_find_skewed_keys_returns_only_groups_above_threshold(skewed, tiny_tasks):
    assert values(find_skewed_keys(skewed, ["key"]), "key") == [None, "hot"]
    assert find_skewed_keys(skewed, ["row_id"]) is None


def test_skew_split_lag_lead_and_position_match_plain_windows(skewed, tiny_tasks):
    def annotate(df, groups):
        return groups.annotate(
            df, previous=F.col("value"), following=F.col("value"), position=True
        )

    expected_df = annotate(skewed, OrderedGroups(["key"], ["row_id"]))
    assert_same_rows(
        apply_to_ordered_groups(skewed, ["key"], ["row_id"], annotate), expected_df
    )


def test_percent_rank_handles_ties_across_skew_splits(skewed, tiny_tasks):
    def rank(df, groups):
        return groups.percent_rank(df, "share")

    order_by = ["value", "row_id"]
    expected_df = rank(skewed, OrderedGroups(["key"], order_by))
    assert_same_rows(
        apply_to_ordered_groups(skewed, ["key"], order_by, rank), expected_df
    )


@pytest.mark.parametrize("size", [3, 14, 310])
def test_with_ntile_matches_builtin_ntile(skewed, tiny_tasks, size):
    df = skewed.filter(F.col("row_id") < size)
    order_by = ["value", "row_id"]
    expected_df = df.withColumn("tile", F.ntile(7).over(Window.orderBy(*order_by)))
    assert_same_rows(with_ntile(df, order_by, 7, "tile"), expected_df)


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_exact_quantiles_match_numpy_even_with_low_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(size=4001),
        "tied": rng.integers(0, 3, 3000),
        "two clusters": np.r_[rng.random(1000), 1e9 + rng.random(1000)],
        None: rng.pareto(1, 51),
        "single": [7],
    }
    rows = [(key, float(value)) for key, samples in groups.items() for value in samples]
    df = spark.createDataFrame(
        [*rows, ("single", None), ("none", None)], "key string, x double"
    )
    quantiles = {"least": 0.0, "median": 0.5, "near": 0.51, "tail": 0.95}
    expected = [
        (key, *map(float, np.quantile(samples, list(quantiles.values()))))
        for key, samples in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], F.col("x"), quantiles, accuracy), expected
    )


def test_shortest_paths_handle_cycles_and_minimize_hops(spark):
    edges = ["ab", "bc", "cd", "da", "dd", "ac", "ac", "zc", "xy"]
    edges_df = spark.createDataFrame(map(tuple, edges), "tail string, head string")
    start_nodes_df = spark.createDataFrame(
        [("z",), ("a",), ("a",), ("q",)], "node string"
    )

    def find_paths(nearest_only: bool) -> list[str]:
        paths_df = shortest_path_lengths(
            edges_df, start_nodes_df, nearest_only=nearest_only
        )
        return [
            f"{start}{node}{hops}"
            for start, node, hops in values(paths_df, "start", "node", "hops")
        ]

    assert find_paths(True) == ["aa0", "ab1", "ac1", "ad2", "qq0", "zz0"]
    assert find_paths(False) == [
        "aa0",
        "ab1",
        "ac1",
        "ad2",
        "qq0",
        "za3",
        "zb4",
        "zc1",
        "zd2",
        "zz0",
    ]


@pytest.mark.parametrize("nearest_only", [False, True])
def test_shortest_paths_match_reference_bfs_on_deep_graph(spark, nearest_only):
    rng = random.Random(6)
    edges = [(node, node + 1) for node in range(40)]
    edges += [
        (node, node + rng.randint(-9, 3)) for node in rng.choices(range(40), k=40)
    ]
    start_nodes = [0, 1, 23]

    expected = []
    for start in start_nodes:
        frontier, visited, hops = {start}, {start}, 0
        while frontier:
            expected += [(hops, start, node) for node in frontier]
            frontier = {head for tail, head in edges if tail in frontier} - visited
            visited, hops = visited | frontier, hops + 1
    if nearest_only:
        expected = {path[2]: path for path in sorted(expected, reverse=True)}.values()

    paths_df = shortest_path_lengths(
        spark.createDataFrame(edges, "tail int, head int"),
        spark.createDataFrame([(start,) for start in start_nodes], "node int"),
        nearest_only=nearest_only,
    )
    assert_same_rows(paths_df.select("hops", "start", "node"), expected)
