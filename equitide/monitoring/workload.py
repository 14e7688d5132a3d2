"""Latency, queue time and cost reports built from the query log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.calendar import since, window_start
from equitide.operators.keys import top
from equitide.operators.quantiles import SKETCH_ACCURACY, exact_quantiles

# Hourly rates for base warehouse capacity and for burst capacity.
USD_PER_QUERY_HOUR = 1.086
USD_PER_BURST_HOUR = 5.0


def is_aborted() -> Column:
    return F.col("query_status").isin("FAILED", "TIMEOUT")


def _ms_to_seconds(ms_col: str = "execution_time_ms") -> Column:
    return F.col(ms_col) / 1000


def performance_dashboard(log_df: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return hourly query and abort counts, exact latency percentiles and a proxy for load."""
    hourly_df = log_df.filter(since("query_timestamp", as_of, days)).withColumn(
        "hour_start", window_start(F.col("query_timestamp"), 60)
    )
    load_pct = (
        F.when(_ms_to_seconds() > 60, 80).when(_ms_to_seconds() > 30, 50).otherwise(20)
    )
    totals_df = hourly_df.groupBy("hour_start").agg(
        F.count("*").alias("query_count"),
        F.count_if(is_aborted()).alias("aborted_count"),
        F.avg(_ms_to_seconds()).alias("avg_seconds"),
        F.max(_ms_to_seconds()).alias("max_seconds"),
        F.avg(load_pct).alias("avg_load_pct"),
        F.avg("rows_returned").alias("avg_rows_returned"),
        F.sum("rows_scanned").alias("total_rows_scanned"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    latencies_df = exact_quantiles(
        hourly_df, ["hour_start"], _ms_to_seconds(), quantiles
    )
    return totals_df.join(latencies_df, "hour_start", "left").select(
        *(
            "hour_start",
            "query_count",
            "aborted_count",
            "avg_seconds",
            *quantiles,
            "max_seconds",
        ),
        *("avg_load_pct", "avg_rows_returned", "total_rows_scanned"),
    )


def latency_percentiles(log_df: DataFrame) -> DataFrame:
    """Estimate median and tail latency per application using a mergeable sketch."""
    percentiles = F.percentile_approx("execution_time_ms", [0.5, 0.95], SKETCH_ACCURACY)
    return (
        log_df.filter(F.col("execution_time_ms").isNotNull())
        .groupBy("source_application")
        .agg(
            F.count("*").alias("query_count"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            F.max("execution_time_ms").alias("max_ms"),
        )
    )


def expensive_queries(
    log_df: DataFrame,
    as_of: date,
    days: int = 7,
    min_seconds: int = 60,
    limit: int = 20,
) -> DataFrame:
    """Return the slowest recent queries with their truncated text and estimated cost."""
    is_slow = F.col("execution_time_ms") > min_seconds * 1000
    slow_df = log_df.filter(since("query_timestamp", as_of, days) & is_slow)
    return top(slow_df, limit, [F.desc("execution_time_ms"), "query_id"]).select(
        "rank_number",
        "query_id",
        "query_timestamp",
        F.substring(F.trim("query_text"), 1, 200).alias("text_start"),
        _ms_to_seconds().alias("duration_seconds"),
        (_ms_to_seconds() / 3600 * USD_PER_QUERY_HOUR).alias("estimated_cost_usd"),
    )


def queue_waits(log_df: DataFrame) -> DataFrame:
    """Summarize queue and execution times per workload queue."""
    queued = F.col("queue_time_ms") > 0
    max_wait_id = F.min(F.when(queued, F.struct(-F.col("queue_time_ms"), "query_id")))[
        "query_id"
    ]
    return log_df.groupBy("service_class").agg(
        F.count("*").alias("query_count"),
        F.count_if(queued).alias("waited_count"),
        F.avg(_ms_to_seconds("queue_time_ms")).alias("avg_queue_seconds"),
        F.max(_ms_to_seconds("queue_time_ms")).alias("max_queue_seconds"),
        F.avg(_ms_to_seconds()).alias("avg_exec_seconds"),
        max_wait_id.alias("longest_wait_query_id"),
    )


def longest_waits(
    log_df: DataFrame, as_of: date, days: int = 7, limit: int = 50
) -> DataFrame:
    """Return the recent queries with the longest queue times."""
    queued_df = log_df.filter(
        since("query_timestamp", as_of, days) & (F.col("queue_time_ms") > 0)
    )
    return top(queued_df, limit, [F.desc("queue_time_ms"), "query_id"]).select(
        "rank_number",
        "query_id",
        "service_class",
        "query_timestamp",
        _ms_to_seconds("queue_time_ms").alias("queue_seconds"),
        _ms_to_seconds().alias("exec_seconds"),
    )


def burst_costs(
    log_df: DataFrame, as_of: date, days: int = 30, hourly: bool = False
) -> DataFrame:
    """Return burst capacity usage and cost per day, or per hour if ``hourly`` is set."""
    start_time = F.col("query_timestamp")
    hour = window_start(start_time, 60).alias("hour_start")
    day = start_time.cast("date").alias("usage_date")
    return (
        log_df.filter(
            since("query_timestamp", as_of, days) & F.col("charged_seconds").isNotNull()
        )
        .groupBy(hour if hourly else day)
        .agg(
            F.count("*").alias("queries_scaled"),
            (F.sum("charged_seconds") / 3600).alias("charged_hours"),
        )
        .withColumn("estimated_cost_usd", F.col("charged_hours") * USD_PER_BURST_HOUR)
    )
