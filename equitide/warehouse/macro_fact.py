"""Macro indicator fact table, holding the initial release and all revisions of each observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitide.ingest.reshaping import STAGED_RELEASES
from equitide.operators.keys import top_n_per_key, semi_join
from equitide.sources.store import Table, Transaction
from equitide.warehouse.increments import take_new_rows

MACRO_FACT = Table("presentation.fact_macro_indicators")
OBSERVATION_KEY = ("indicator_name", "indicator_date")
RELEASE_KEY = (*OBSERVATION_KEY, "publication_date")
# Tie-breaker columns for values published on the same day; the row that sorts highest is kept.
PRECEDENCE = ("from_upload", "received_at", "source_file", "indicator_value")
DESCRIPTIVE_COLUMNS = ("unit", "frequency")


def version_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate by observation and publication date, adding release number and superseded date."""
    order_by = [
        F.desc_nulls_last(name)
        for name in (*PRECEDENCE, *DESCRIPTIVE_COLUMNS, "data_source")
    ]
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("publication_date")
    return top_n_per_key(releases, RELEASE_KEY, order_by).withColumns(
        {
            "release_number": F.row_number().over(window),
            "superseded_on": F.lead("publication_date").over(window),
        }
    )


def merge_releases(run: Transaction, history: DataFrame) -> None:
    """Upsert newly loaded and staged releases, renumbering only the affected observations.

    Uploads use their received date as the publication date and inherit the indicator's most common
    unit and frequency. Earlier publications are never deleted.
    """
    uploads = run.read(STAGED_RELEASES)
    new_history = take_new_rows(run, MACRO_FACT.name, history)
    new_uploads = take_new_rows(run, STAGED_RELEASES.name, uploads)
    if new_history is None and new_uploads is None and run.has(MACRO_FACT):
        return
    indicator_defaults = history.groupBy("indicator_name").agg(
        *[F.mode(name, deterministic=True).alias(name) for name in DESCRIPTIVE_COLUMNS]
    )
    enriched_uploads = (
        (uploads.limit(0) if new_uploads is None else new_uploads)
        .join(indicator_defaults, "indicator_name", "left")
        .withColumn("publication_date", F.col("received_at").cast("date"))
        .select(*history.columns, "source_file", "received_at")
    )
    releases = (
        (history.limit(0) if new_history is None else new_history)
        .unionByName(enriched_uploads, allowMissingColumns=True)
        .dropna(subset=[*RELEASE_KEY, "indicator_value"])
        .withColumn("from_upload", F.isnotnull("source_file"))
    )
    if run.has(MACRO_FACT):
        releases = releases.unionByName(
            semi_join(run.read(MACRO_FACT), releases, OBSERVATION_KEY)[releases.columns]
        )
    run.upsert(MACRO_FACT, version_releases(releases), RELEASE_KEY)
