"""Predefined reports on the natural-language requests in a data directory's query log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from equitide.governance.registry import build_glossary
from equitide.language import intent_model
from equitide.market import Market
from equitide.sources.store import Store
from equitide.sources.tables import InputTables

# Requests on or after this date are held out of training.
HELD_OUT_FROM = date(2024, 6, 24)


def nl_intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the last week's requests with a model trained on earlier ones; log its accuracy."""
    query_log = InputTables(spark, data_dir)["query_audit_log"]
    with Store.temporary(spark).transaction("nl_intent_classifier") as run:
        intent_model.classify_requests(run, query_log, HELD_OUT_FROM)
    return run.read(intent_model.PREDICTIONS).drop("intent_label")
