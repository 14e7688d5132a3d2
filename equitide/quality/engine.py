"""Evaluate data quality rules on a table, quarantine failed rows, log results and raise alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.concurrency import run_concurrently
from equitide.functions.logic import any_null, matching_labels
from equitide.functions.numeric import percent
from equitide.operators.keys import union_all, anti_join
from equitide.operators.ordered import apply_to_ordered_groups
from equitide.quality.outputs import alert_level, must_notify, quarantine, raise_alerts
from equitide.quality.rules import (
    ERROR,
    FAIL,
    PASS,
    WARNING,
    DuplicateCheck,
    GroupRule,
    RowRule,
    Rule,
    SeriesRule,
    AggregateRule,
)
from equitide.scratch import checkpoint
from equitide.sources.store import Table, Transaction

RULE_LOG = Table("control.data_quality_rule_details")
SUMMARY_LOG = Table("control.data_quality_results")
LOAD_SEQUENCE_COLUMNS = ("row_id", "line_number")
STATUS_COUNTS = {"passed": PASS, "failed": FAIL, "warnings": WARNING, "errors": ERROR}
# SQLSTATE classes for data exceptions and for errors raised explicitly by an expression.
DATA_ERROR_CLASSES = ("22", "P0")


@dataclass(frozen=True)
class ValidationResult:
    """``results`` has one row per scope and rule; ``findings`` one per record and violated rule."""

    results: DataFrame
    findings: DataFrame


def evaluate(
    df: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = ()
) -> ValidationResult:
    """Evaluate the rules independently for each group defined by the ``scope`` columns.

    All rules run together. If one raises an error, each is retried individually; those that cannot
    run get status ERROR and the rest are still evaluated. Cluster failures are raised immediately.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("At least one rule is needed, and each must have its own name")
    try:
        return _evaluate(df, rules, scope, errors={})
    except PySparkException as exc:
        if not _is_rule_error(exc):
            raise
        errors = {
            rule.name: error
            for rule in rules
            if (error := _get_rule_error(rule, df, scope))
        }
        if not errors:
            raise
        return _evaluate(df, rules, scope, errors)


def check(
    txn: Transaction,
    source: str,
    df: DataFrame,
    rules: Sequence[Rule],
    scope: Sequence[str] = (),
) -> ValidationResult:
    """Evaluate the rules, quarantine the rows that fail, log the results and raise alerts."""
    validation = evaluate(df, rules, scope)
    quarantine_rule_names = [rule.name for rule in rules if rule.severity == FAIL]
    rejected_df = validation.findings.filter(
        F.col("rule_name").isin(quarantine_rule_names)
    )

    subject = F.concat_ws("/", *scope) if scope else F.lit(source)
    details_df = validation.results.select(
        F.lit(source).alias("source"),
        subject.alias("subject"),
        *[name for name in validation.results.columns if name not in scope],
    )
    summary_df = summarise(details_df, ["source", "subject"])
    message = F.format_string(
        "Pass rate %.2f%%; failed rules: %s",
        "pass_rate",
        F.array_join("failed_rules", ", "),
    )
    alerts_df = summary_df.filter(must_notify(F.col("pass_rate"), F.col("failed")))
    run_concurrently(
        txn.spark,
        lambda: quarantine(txn, source, rejected_df),
        lambda: txn.append(RULE_LOG, txn.stamped(details_df)),
        lambda: txn.append(SUMMARY_LOG, txn.stamped(summary_df)),
        lambda: raise_alerts(
            txn, alerts_df, source, F.col("subject"), F.col("alert_level"), message
        ),
    )
    return validation


def summarise(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rule results into status counts, pass rate, alert level and failed rule names."""
    status = F.col("status")
    failed_rules = F.collect_set(F.when(status == FAIL, F.col("rule_name")))
    return (
        results.groupBy(*keys)
        .agg(
            F.count("*").alias("total_rules"),
            *[
                F.count_if(status == value).alias(name)
                for name, value in STATUS_COUNTS.items()
            ],
            F.sort_array(failed_rules).alias("failed_rules"),
        )
        .withColumn("pass_rate", percent("passed", "total_rules"))
        .withColumn("alert_level", alert_level(F.col("pass_rate"), F.col("warnings")))
    )


def rule_severity(rules: Sequence[Rule]) -> Column:
    """Map the ``rule_name`` column to the rule's severity."""
    return _lookup_by_rule_name({rule.name: rule.severity for rule in rules})


def _lookup_by_rule_name(mapping: dict[str, str]) -> Column:
    cases = [
        F.when(F.col("rule_name") == name, value) for name, value in mapping.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _is_rule_error(exc: PySparkException) -> bool:
    is_data_error = (exc.getSqlState() or "").startswith(DATA_ERROR_CLASSES)
    return is_data_error or isinstance(exc, AnalysisException)


def _get_rule_error(rule: Rule, df: DataFrame, scope: Sequence[str]) -> str | None:
    try:
        _evaluate(df, [rule], scope, errors={})
    except PySparkException as exc:
        if not _is_rule_error(exc):
            raise
        return f"{type(exc).__name__}: {exc}".splitlines()[0]
    return None


def _evaluate(
    df: DataFrame, rules: Sequence[Rule], scope: Sequence[str], errors: dict[str, str]
) -> ValidationResult:
    runnable_rules = [rule for rule in rules if rule.name not in errors]
    violations = checkpoint(_find_violations(df, runnable_rules, scope))

    def build_counts(rule: Rule) -> Column:
        if rule.name in errors:
            failed, total = F.lit(None), F.lit(None)
        elif isinstance(rule, AggregateRule):
            failed, total = rule.counts(df)
        else:
            failed, total = F.lit(0), F.count("*")
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            failed.cast("long").alias("failed_count"),
            total.cast("long").alias("total_count"),
        )

    rule_counts = df.groupBy(*scope).agg(
        F.array(*map(build_counts, rules)).alias("_rules")
    )
    violation_counts = violations.select(
        *scope, "rule_name", F.lit(1).alias("failed_count")
    )
    failed = F.col("failed_count")
    status = (
        F.when(failed == 0, PASS)
        .when(failed > 0, rule_severity(rules))
        .otherwise(ERROR)
    )
    passed = F.count_if(F.col("status") == PASS).over(Window.partitionBy(*scope))
    results = (
        rule_counts.select(*scope, F.inline("_rules"))
        .unionByName(violation_counts, allowMissingColumns=True)
        .groupBy(*scope, "rule_name")
        .agg(
            F.sum(failed).alias("failed_count"),
            F.sum("total_count").alias("total_count"),
        )
        .select(*scope, "rule_name", status.alias("status"), failed, "total_count")
        .withColumns(
            {
                "pass_rate": F.round(passed * 100 / len(rules), 2),
                "unit": _lookup_by_rule_name({rule.name: rule.unit for rule in rules}),
                "message": _lookup_by_rule_name(errors),
            }
        )
    )
    return ValidationResult(checkpoint(results), violations)


def _find_violations(
    df: DataFrame, rules: Sequence[Rule], scope: Sequence[str]
) -> DataFrame:
    row_conditions = {
        rule.name: rule.is_broken() for rule in rules if isinstance(rule, RowRule)
    }
    violations = [
        _explode_violations(df if row_conditions else df.limit(0), row_conditions)
    ]

    series_rules = [rule for rule in rules if isinstance(rule, SeriesRule)]
    group_rules = [rule for rule in rules if isinstance(rule, GroupRule)]
    for date_col in sorted({rule.dated_by for rule in series_rules}):
        date_col_rules = [rule for rule in series_rules if rule.dated_by == date_col]
        # Duplicates by security and date are adjacent in this sort, so they need no extra pass.
        dup_rules = [
            rule
            for rule in group_rules
            if isinstance(rule, DuplicateCheck)
            and set(rule.keys) == {"security_id", date_col}
        ]
        group_rules = [rule for rule in group_rules if rule not in dup_rules]
        violations.append(_find_series_violations(df, date_col_rules, dup_rules, scope))

    for rule in group_rules:
        violations.append(
            rule.broken_rows(df, scope).withColumn("rule_name", F.lit(rule.name))
        )
    return union_all(
        violation_df.select(*df.columns, "rule_name") for violation_df in violations
    )


def _find_series_violations(
    df: DataFrame,
    rules: Sequence[SeriesRule],
    dup_rules: Sequence[Rule],
    scope: Sequence[str],
) -> DataFrame:
    date_col = rules[0].dated_by
    sequence_cols = [name for name in LOAD_SEQUENCE_COLUMNS if name in df.columns]
    lag_values = F.struct(*sorted({date_col, *(rule.compared for rule in rules)}))
    row_date = F.col(date_col)
    lag_lead_df = apply_to_ordered_groups(
        df.filter(~any_null(["security_id", date_col])),
        [*scope, "security_id"],
        [date_col, *sequence_cols],
        lambda part_df, series: series.annotate(
            part_df, previous=lag_values, following=row_date
        ),
    )
    previous = F.col("_previous")
    is_dup = (previous[date_col] == row_date) | (F.col("_following") == row_date)
    checks = {rule.name: rule.is_broken(previous[rule.compared]) for rule in rules}
    failed_df = _explode_violations(
        lag_lead_df, checks | {rule.name: is_dup for rule in dup_rules}
    )
    for rule in rules:
        if (exempt_df := rule.excused()) is not None:
            exempt_df = exempt_df.withColumn("rule_name", F.lit(rule.name))
            failed_df = anti_join(failed_df, exempt_df, exempt_df.columns)
    return failed_df


def _explode_violations(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return df.withColumn("rule_name", F.explode(matching_labels(conditions)))
