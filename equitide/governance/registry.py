"""Warehouse metadata registry: queryable tables, allowed joins and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.operators.keys import union_all
from equitide.sources.store import Table, Transaction
from equitide.sources.tables import InputTables

REGISTRY = Table("control.metadata_registry")

# The input tables that feed registered warehouse tables.
COUNTED_SOURCES = (
    "daily_prices",
    "quarterly_financials",
    "institutional_flows",
    "corporate_actions",
    "security_master",
    "index_constituents",
)


def refresh_row_counts(txn: Transaction, inputs: InputTables) -> int:
    """Overwrite the registry, recording each source table's current row count in ``new_estimate``.

    The count also updates ``row_count_estimate``; tables without a source keep their old estimate.
    """
    registry = inputs["metadata_registry"]
    counts = union_all(
        inputs[name].agg(
            F.lit(name).alias("source_table"), F.count("*").alias("new_estimate")
        )
        for name in COUNTED_SOURCES
    )
    refreshed_registry = registry.join(counts, "source_table", "left").select(
        *registry.columns,
        F.col("row_count_estimate").alias("old_estimate"),
        "new_estimate",
    )
    estimate = F.coalesce("new_estimate", "old_estimate")
    return txn.replace(
        REGISTRY, refreshed_registry.withColumn("row_count_estimate", estimate)
    )


def catalog(refreshed_registry: DataFrame) -> DataFrame:
    """Return the queryable tables in a refreshed registry, with their column and row counts."""
    return refreshed_registry.filter("is_queryable").select(
        "table_id",
        "schema_name",
        "table_name",
        "table_type",
        F.zeroifnull(F.array_size(F.array_compact("column_list"))).alias(
            "column_count"
        ),
        "old_estimate",
        "new_estimate",
    )


def get_valid_joins(registry: DataFrame) -> DataFrame:
    """Return the allowed joins between registered tables, in both directions."""
    registered_tables = registry.select(F.col("table_name").alias("child_table"))
    table_pairs = F.array(
        F.array("table_name", "child_table"), F.array("child_table", "table_name")
    )
    return (
        registry.select("table_name", F.inline("relationships"))
        .filter("is_valid")
        .join(registered_tables, "child_table", "left_semi")
        .withColumn("ends", F.explode(table_pairs))
        .selectExpr(
            "ends[0] AS table_name",
            "ends[1] AS related_table",
            "join_condition",
            "temporal_constraint",
        )
        .distinct()
    )


def build_glossary(registry: DataFrame) -> DataFrame:
    """Map each lowercased business term and synonym (``phrase``) to its ``column_name``."""
    synonyms = F.split(F.coalesce("synonyms", F.lit("")), ",")
    return (
        registry.select(F.inline("column_list"))
        .dropna(subset="column_name")
        .select(
            "column_name",
            F.explode(F.array_append(synonyms, F.col("business_term"))).alias("phrase"),
        )
        .withColumn("phrase", F.trim(F.lower("phrase")))
        .filter(F.col("phrase") != "")
        .distinct()
    )
