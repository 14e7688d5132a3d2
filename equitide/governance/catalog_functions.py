"""Catalog lookup functions for query authors, callable from Python and SQL."""

from __future__ import annotations

from equitide.functions.table_function import Parameter, TableFunction, register
from equitide.governance import registry
from equitide.sources.tables import InputTables

VIEWS = {
    "v_registry": lambda tables: tables["metadata_registry"],
    "v_valid_joins": lambda tables: registry.get_valid_joins(
        tables["metadata_registry"]
    ),
    "v_glossary": lambda tables: registry.build_glossary(tables["metadata_registry"]),
}

may_query = TableFunction(
    "may_query",
    [Parameter("in_schema", "STRING"), Parameter("name", "STRING")],
    """
    -- One row on whether a table may be queried. An unknown table may not.
    SELECT count_if(is_queryable) > 0 AS is_queryable
    FROM {v_registry}
    WHERE schema_name = :in_schema AND table_name = :name
    """,
    VIEWS,
)

joins_of = TableFunction(
    "joins_of",
    [Parameter("name", "STRING")],
    """
    -- The tables that a table may be joined with, and how.
    SELECT related_table, join_condition, temporal_constraint
    FROM {v_valid_joins}
    WHERE table_name = :name
    """,
    VIEWS,
)

columns_for_term = TableFunction(
    "columns_for_term",
    [Parameter("term", "STRING")],
    """
    -- The warehouse columns that a business term or one of its synonyms stands for.
    SELECT column_name FROM {v_glossary} WHERE phrase = trim(lower(:term))
    """,
    VIEWS,
)


def register_all(tables: InputTables) -> None:
    """Register the catalog lookup functions and their ``v_`` input views for use in SQL."""
    register((may_query, joins_of, columns_for_term), tables)
