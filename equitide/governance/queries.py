"""Built-in governance reports over the logs and catalog in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitide.governance import lineage, masking, registry, result_cache
from equitide.sources.store import Store
from equitide.sources.tables import InputTables


def query_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged queries that would have hit a 24-hour result cache, and log the hit rate."""
    with Store.temporary(spark).transaction("query_cache_hits") as txn:
        result_cache.simulate_cache(
            txn, InputTables(spark, data_dir)["query_audit_log"]
        )
    return txn.read(result_cache.CACHE_HITS)


def masked_audit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shareable copy of the query log with user names and literal values masked."""
    with Store.temporary(spark).transaction("masked_audit_extract") as txn:
        txn.replace(
            masking.MASKED_LOG,
            masking.mask_query_log(InputTables(spark, data_dir)["query_audit_log"]),
        )
    return txn.read(masking.MASKED_LOG)


def metadata_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the registry's row counts and return the catalog of queryable tables."""
    with Store.temporary(spark).job("metadata_catalog_refresh") as txn:
        registry.refresh_row_counts(txn, InputTables(spark, data_dir))
    return registry.catalog(txn.read(registry.REGISTRY))


def valid_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's allowed joins, in both directions."""
    return registry.get_valid_joins(InputTables(spark, data_dir)["metadata_registry"])


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all datasets derived, directly or transitively, from data that failed a quality check."""
    return lineage.find_downstream_impact(
        InputTables(spark, data_dir)["etl_job_metrics"]
    )


def lineage_upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each published analyst table back to all of its upstream sources."""
    return lineage.find_upstream_sources(
        InputTables(spark, data_dir)["etl_job_metrics"]
    )
