"""Catalog of built-in queries, keyed by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "research",
    "quality",
    "governance",
    "language",
    "monitoring",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all query packages, keyed by name."""
    modules = [
        import_module(f"equitide.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
