"""Data quality sinks: quarantine tables and alerts for downstream notification systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.logic import first_matching_label
from equitide.sources.store import Table, Transaction

ALERTS = Table("control.alerts")

# Pass rates, in percent, below which a validation run's alert level is CRITICAL or HIGH.
CRITICAL_PASS_RATE_THRESHOLD = 95
HIGH_PASS_RATE_THRESHOLD = 98


def quarantine_table(source: str) -> Table:
    """Return the quarantine table for a source, partitioned by run and then by rule."""
    return Table(f"quarantine.{source}", split_by="rule_name", part="rule")


def quarantine(
    txn: Transaction, source: str, df: DataFrame, rule_name: str | None = None
) -> int:
    """Quarantine rows as is under ``rule_name``, defaulting to their ``rule_name`` column."""
    tagged_df = df.withColumn("rule_name", F.lit(rule_name)) if rule_name else df
    return txn.append(quarantine_table(source), txn.stamped(tagged_df))


def raise_alerts(
    txn: Transaction,
    df: DataFrame,
    source: str,
    subject: Column,
    level: Column,
    message: Column,
) -> int:
    """Record one alert for each row."""
    alerts = df.select(F.lit(source), subject, level, message)
    return txn.append(
        ALERTS, txn.stamped(alerts.toDF("source", "subject", "level", "message"))
    )


def alert_level(pass_rate: Column, warning_count: Column) -> Column:
    """Return CRITICAL or HIGH based on the pass rate, else MEDIUM if any rule warned, else LOW."""
    levels = {
        "CRITICAL": pass_rate < CRITICAL_PASS_RATE_THRESHOLD,
        "HIGH": pass_rate < HIGH_PASS_RATE_THRESHOLD,
        "MEDIUM": warning_count > 0,
    }
    return first_matching_label(levels, default="LOW")


def must_notify(pass_rate: Column, failed_count: Column) -> Column:
    """Return whether a validation run requires a notification."""
    return (pass_rate < CRITICAL_PASS_RATE_THRESHOLD) | (failed_count > 0)
