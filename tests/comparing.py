"""Helpers for comparing Spark results with the equivalent SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from equitide.equivalent_sql import load_equivalent_sql
from equitide.sources.tables import SCHEMAS

SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, connection.execute(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding."""
    sides = [
        side.collect() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual, expected = (sorted(map(tuple, side), key=_sort_key) for side in sides)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> int:
    """Assert that the query's schema and rows match its equivalent SQL. Return the row count."""
    expected_dtypes, expected_rows = run_sql(load_equivalent_sql(query), data_dir)
    result_df = query(spark, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def check_query(query: Callable, spark: SparkSession, data_dir: str) -> int:
    """Run a query, validate it against its equivalent SQL if any, and return the row count."""
    if load_equivalent_sql(query) is None:
        return len(query(spark, data_dir).collect())
    return assert_matches_sql(query, spark, data_dir)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run(**params)`` to a thread pool for each selected parametrized test in a module.

    Yields futures keyed by test name. Query planning dominates runtime on small data, so
    running queries serially leaves most cores idle.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            t.name: pool.submit(run, **t.callspec.params)
            for t in tests
            if hasattr(t, "callspec")
        }
    finally:
        pool.shutdown(cancel_futures=True)
