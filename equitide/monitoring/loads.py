"""Reports on the ETL stage log. Exact duplicate log rows are counted once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.calendar import since, window_start
from equitide.functions.numeric import percent
from equitide.operators.keys import join_null_safe
from equitide.operators.quantiles import exact_quantiles
from equitide.quality.engine import STATUS_COUNTS
from equitide.quality.outputs import alert_level, must_notify
from equitide.quality.rules import FAIL, PASS


def performance_dashboard(stages: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return hourly runs, durations, record counts and success rates per job and data source."""
    duration_seconds = (
        (F.col("end_time") - F.col("start_time")).cast("decimal(20,6)").cast("double")
    )
    success_rate = F.when(
        F.col("output_records") > 0, percent("output_records", "input_records")
    )
    return (
        stages.filter(since("start_time", as_of, days))
        .distinct()
        .groupBy(
            window_start(F.col("start_time"), 60).alias("hour_start"),
            "job_name",
            "data_source",
        )
        .agg(
            F.count("*").alias("job_runs"),
            F.avg(duration_seconds).alias("avg_duration_seconds"),
            F.max(duration_seconds).alias("max_duration_seconds"),
            F.sum("input_records").alias("total_input_records"),
            F.sum("output_records").alias("total_output_records"),
            F.sum("failed_records").alias("total_failed_records"),
            F.avg(F.zeroifnull(success_rate)).alias("avg_success_rate"),
            F.count_if(F.col("status") == "SUCCESS").alias("successful_runs"),
            F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        )
    )


def quality_dashboard(stages: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return daily rule coverage, pass rates and failures per data source."""
    total = F.col("total_records")
    failed = F.col("failed_records")
    return (
        stages.filter(since("start_time", as_of, days) & (F.size("checks") > 0))
        .distinct()
        .select(
            F.col("start_time").cast("date").alias("check_date"),
            "data_source",
            F.explode("checks"),
        )
        .filter(F.col("col").isNotNull())
        .select("check_date", "data_source", "col.*")
        .groupBy("check_date", "data_source")
        .agg(
            F.count_distinct("rule_name").alias("rules_checked"),
            F.avg(percent(total - failed, total)).alias("avg_pass_rate"),
            F.sum(failed).alias("total_failed_records"),
            F.count_if(F.col("status") == PASS).alias("passed_checks"),
            F.count_if(F.col("status") == FAIL).alias("failed_checks"),
        )
    )


def alert_levels(stages: DataFrame) -> DataFrame:
    """Summarize each logged validation run with its alert level and notification flag."""

    def filter_checks(status: str) -> Column:
        return F.filter("checks", lambda check: check["status"] == status)

    failed_rules = F.array_sort(
        F.array_distinct(F.array_compact(filter_checks(FAIL)["rule_name"]))
    )
    summaries = (
        stages.filter(F.exists("checks", F.isnotnull))
        .distinct()
        .withColumn("total_rules", F.size(F.array_compact("checks")))
        .withColumns(
            {
                name: F.size(filter_checks(status))
                for name, status in STATUS_COUNTS.items()
            }
        )
        .withColumn("pass_rate", F.col("passed") * 100.0 / F.col("total_rules"))
    )
    return summaries.select(
        "job_run_id",
        "stage_name",
        "start_time",
        "total_rules",
        *STATUS_COUNTS,
        "pass_rate",
        alert_level(F.col("pass_rate"), F.col("warnings")).alias("alert_level"),
        must_notify(F.col("pass_rate"), F.col("failed")).alias("must_notify"),
        failed_rules.alias("failed_rules"),
    )


def near_zero_loads(stages: DataFrame, median_divisor: int = 10) -> DataFrame:
    """Find successful stage runs that wrote less than the stage's median / ``median_divisor``."""
    stage_keys = ["job_name", "stage_name"]
    successful_runs = stages.filter(
        "status = 'SUCCESS' AND output_records IS NOT NULL"
    ).distinct()
    medians = exact_quantiles(
        successful_runs, stage_keys, F.col("output_records"), {"usual_records": 0.5}
    )
    median_records = F.col("usual_records")
    return (
        join_null_safe(successful_runs, medians, stage_keys)
        .filter(
            (median_records > 0)
            & (F.col("output_records") < median_records / median_divisor)
        )
        .select(
            "job_run_id", *stage_keys, "start_time", "output_records", median_records
        )
    )
