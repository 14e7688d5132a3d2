"""Predefined operational reports on the logs and platform metrics in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitide.dates import AS_OF
from equitide.monitoring import costs, freshness, loads, workload
from equitide.sources.tables import InputTables

MONTHLY_BUDGET_USD = 5_000


def etl_performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly runs, durations, record counts and success rates per job for the last week."""
    return loads.performance_dashboard(
        InputTables(spark, data_dir)["etl_job_metrics"], AS_OF
    )


def data_quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily rule coverage, pass rates and failures per data source for the last month."""
    return loads.quality_dashboard(
        InputTables(spark, data_dir)["etl_job_metrics"], AS_OF
    )


def dq_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged validation run with its alert level."""
    return loads.alert_levels(InputTables(spark, data_dir)["etl_job_metrics"])


def near_zero_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load stages that reported success but wrote less than 10% of their median output."""
    return loads.near_zero_loads(InputTables(spark, data_dir)["etl_job_metrics"])


def query_performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly query counts, exact latency percentiles, aborts and load for the last week."""
    return workload.performance_dashboard(
        InputTables(spark, data_dir)["query_audit_log"], AS_OF
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail query latency per application over the full log."""
    return workload.latency_percentiles(InputTables(spark, data_dir)["query_audit_log"])


def expensive_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 longest-running queries of the last week with their estimated cost."""
    return workload.expensive_queries(
        InputTables(spark, data_dir)["query_audit_log"], AS_OF
    )


def queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait and execution times per workload queue."""
    return workload.queue_waits(InputTables(spark, data_dir)["query_audit_log"])


def longest_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 queries with the longest queue wait times in the last week."""
    return workload.longest_waits(
        InputTables(spark, data_dir)["query_audit_log"], AS_OF
    )


def scaling_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily burst capacity usage and cost for the last month."""
    return workload.burst_costs(InputTables(spark, data_dir)["query_audit_log"], AS_OF)


def hourly_burst_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly burst capacity usage and cost for the last week to identify peak hours."""
    audit_log = InputTables(spark, data_dir)["query_audit_log"]
    return workload.burst_costs(audit_log, AS_OF, days=7, hourly=True)


def cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report platform cost per service for the last 30 days, flagging the five most expensive."""
    return costs.cost_by_service(
        InputTables(spark, data_dir)["platform_metrics"], AS_OF
    )


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket's size, 30-day growth and monthly cost."""
    return costs.storage_growth(InputTables(spark, data_dir)["platform_metrics"], AS_OF)


def cost_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service's daily cost against its baseline and flag anomalies."""
    return costs.cost_anomalies(InputTables(spark, data_dir)["platform_metrics"])


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-date platform spend by day, flagging totals above 80% of the budget."""
    return costs.budget_utilization(
        InputTables(spark, data_dir)["platform_metrics"], MONTHLY_BUDGET_USD
    )


def feed_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival lag against schedule for each day's prices, flows and statements."""
    return freshness.freshness_report(InputTables(spark, data_dir))
