"""Tests for operational reports that have no SQL equivalent or need a worked example."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from equitide.monitoring import costs, workload
from tests.building import values


def test_consecutive_cost_anomalies_do_not_mask_each_other(market_of):
    service_costs = {
        "steady": [100 + day % 3 for day in range(30)],
        "young": [5, 5, 500],
    }
    service_costs["steady"][20:23] = [400, 400, 10]
    charges = [
        {
            "metric_name": "cost_usd",
            "resource_name": service,
            "observed_at": datetime(2024, 6, 1) + timedelta(day),
            "metric_value": cost,
        }
        for service, daily_costs in service_costs.items()
        for day, cost in enumerate(daily_costs)
    ]
    scored_df = costs.cost_anomalies(
        market_of(platform_metrics=charges * 2)["platform_metrics"]
    )
    assert values(
        scored_df.filter("is_anomaly"), "usage_date", "usual_cost_usd", "direction"
    ) == [
        ("2024-06-21", 101, "SPIKE"),
        ("2024-06-22", 101, "SPIKE"),
        ("2024-06-23", 101, "DROP"),
    ]


def test_approx_latency_percentiles_are_observed_values_within_rank_tolerance(sample):
    log_df = sample["query_audit_log"]
    sorted_latencies = F.sort_array(F.collect_list("execution_time_ms"))
    latencies_by_app = dict(
        log_df.groupBy("source_application").agg(sorted_latencies).collect()
    )
    for application, count, median, p95, maximum in workload.latency_percentiles(
        log_df
    ).collect():
        latencies = latencies_by_app[application]
        assert (count, maximum) == (len(latencies), latencies[-1])
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 1 - count / 100
                <= quantile * count
                <= max_rank + 1 + count / 100
            )
