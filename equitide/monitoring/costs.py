"""Cost reports built from platform metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.calendar import start_of_day, since
from equitide.functions.logic import first_matching_label, null_as_false
from equitide.functions.numeric import as_double, percent, percent_change
from equitide.operators.ordered import with_row_number

BYTES_PER_GB = 1024**3
USD_PER_GB_MONTH = 0.023

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def distinct_charges(metrics: DataFrame) -> DataFrame:
    """Return distinct charges and refunds as ``service``, ``observed_at`` and ``cost_usd``."""
    charges = metrics.filter(
        "metric_name = 'cost_usd' AND metric_value IS NOT NULL"
    ).distinct()
    return charges.selectExpr(
        "resource_name AS service", "observed_at", "metric_value AS cost_usd"
    )


def cost_by_service(metrics: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Rank services by cost over the ``days`` full days before ``as_of``, with the grand total."""
    in_period = since("observed_at", as_of, days) & (
        F.col("observed_at") < start_of_day(as_of)
    )
    costs = (
        distinct_charges(metrics)
        .filter(in_period)
        .groupBy("service")
        .agg(F.sum("cost_usd").alias("cost_usd"))
    )
    costs = costs.withColumn("_negated", -F.col("cost_usd"))
    ranked = with_row_number(costs, ["_negated", "service"], "cost_rank")
    return ranked.select(
        "service",
        "cost_usd",
        F.col("cost_rank").cast("int"),
        (F.col("cost_rank") <= 5).alias("is_top_five"),
        ranked.agg(F.sum("cost_usd").cast("decimal(28,4)"))
        .scalar()
        .alias("total_cost_usd"),
    )


def storage_growth(metrics: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return each bucket's size, recent growth and monthly cost (null with only one data point)."""
    sizes = (
        metrics.filter("metric_name = 'bucket_size_bytes' AND metric_value IS NOT NULL")
        .filter(since("observed_at", as_of, days))
        .groupBy("resource_name", "observed_at")
        .agg(F.max("metric_value").alias("bytes"))
        .groupBy("resource_name")
        .agg(
            F.count("*").alias("point_count"),
            F.min_by("bytes", "observed_at").alias("first"),
            F.max_by("bytes", "observed_at").alias("last"),
        )
    )
    size_gb = as_double("last") / BYTES_PER_GB
    metric_exprs = {
        "current_size_gb": size_gb,
        "growth_gb": as_double(F.col("last") - F.col("first")) / BYTES_PER_GB,
        "growth_pct": F.zeroifnull(percent_change("last", "first")),
        "monthly_cost_usd": size_gb * USD_PER_GB_MONTH,
    }
    has_trend = F.col("point_count") > 1
    metric_cols = [
        F.when(has_trend, expr).alias(name) for name, expr in metric_exprs.items()
    ]
    return sizes.select("resource_name", "point_count", *metric_cols)


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def cost_anomalies(
    metrics: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    threshold: float = 3.5,
) -> DataFrame:
    """Score each service's daily cost against a trailing baseline and flag anomalies.

    The baseline is the median over the preceding days with charges. ``score`` is the distance from
    it in robust standard deviations (the modified z-score of Iglewicz and Hoaglin), so one spike
    does not mask the next. The standard deviation is floored at 5% of the baseline and at one cent;
    otherwise any change to a constant cost would be flagged. The baseline excludes the scored day
    and all later days.
    """
    service_window = Window.partitionBy("service").orderBy(F.unix_date("usage_date"))
    trailing_window = service_window.rangeBetween(-history_days, -1)
    has_history = F.col("history_days") >= min_history
    baseline = F.col("usual_cost_usd")
    score = F.col("score")
    mad = _median(F.transform("history", lambda cost: F.abs(cost - baseline)))
    robust_stddev = F.greatest(mad * MAD_TO_SIGMA, F.abs(baseline) * 0.05, F.lit(0.01))
    directions = {"SPIKE": score > threshold, "DROP": score < -threshold}
    return (
        distinct_charges(metrics)
        .groupBy("service", F.col("observed_at").cast("date").alias("usage_date"))
        .agg(F.sum("cost_usd").alias("cost_usd"))
        .withColumn(
            "history", F.collect_list(as_double("cost_usd")).over(trailing_window)
        )
        .withColumn("history_days", F.size("history"))
        .withColumn("usual_cost_usd", F.when(has_history, _median(F.col("history"))))
        .withColumn("score", (as_double("cost_usd") - baseline) / robust_stddev)
        .withColumn("is_anomaly", null_as_false(F.abs(score) > threshold))
        .withColumn("direction", first_matching_label(directions))
        .drop("history")
    )


def budget_utilization(
    metrics: DataFrame, monthly_budget_usd: float, alert_pct: float = 80
) -> DataFrame:
    """Return month-to-date spend by day, flagging totals above ``alert_pct`` of the budget."""
    month_to_date = Window.partitionBy(F.trunc("usage_date", "month")).orderBy(
        "usage_date"
    )
    return (
        distinct_charges(metrics)
        .groupBy(F.col("observed_at").cast("date").alias("usage_date"))
        .agg(F.sum("cost_usd").alias("cost_usd"))
        .withColumn(
            "month_to_date_usd",
            F.sum("cost_usd").over(month_to_date).cast("decimal(28,4)"),
        )
        .withColumn(
            "budget_used_pct", percent("month_to_date_usd", F.lit(monthly_budget_usd))
        )
        .withColumn("is_alert", F.col("budget_used_pct") > alert_pct)
    )
