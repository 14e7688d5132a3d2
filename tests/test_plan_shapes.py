"""Tests for the physical plan properties that jobs need to scale to large, skewed input."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.catalog import get_module_queries
from equitide.monitoring import queries as monitoring
from equitide.operators.keys import semi_join
from equitide.research import analyst_functions
from equitide.research import queries as research

READ_ONLY_QUERIES = {**get_module_queries(research), **get_module_queries(monitoring)}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_use_only_equi_joins_without_auto_broadcast(
    spark, sample, configure, name
):
    configure(NO_AUTO_BROADCAST_CONF)
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_executed_plan(READ_ONLY_QUERIES[name](spark, sample.data_dir)),
    )


def test_partial_deduplication_runs_before_first_shuffle(sample):
    assert "partial_max_by" in get_executed_plan(sample.prices)
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(sample.statements)
    )


def test_adjustment_returns_and_master_join_share_one_price_shuffle(
    spark, sample, configure
):
    configure(NO_AUTO_BROADCAST_CONF)
    plan = get_executed_plan(research.rolling_returns(spark, sample.data_dir))
    # Prices and actions each shuffle to deduplicate, then by security; the master shuffles once.
    assert plan.count("Exchange") == 5
    assert "open_price" not in plan


def test_series_queries_push_down_filters_and_prune_columns(sample):
    date_range = (date(2024, 1, 1), date(2024, 1, 31))
    price_plan = get_executed_plan(
        analyst_functions.price_series(sample, "ZORVANTEX", *date_range)
    )
    scan = next(line for line in price_plan.splitlines() if "daily_prices" in line)
    assert "EqualTo(security_id,ZORVANTEX)" in scan
    assert "GreaterThanOrEqual(price_date,2024-01-01)" in scan

    metric_plan = get_executed_plan(
        analyst_functions.all_financial_metric_series(
            sample, "ebitda", *date_range, date_range[1]
        )
    )
    assert "ebitda:decimal" in metric_plan and "revenue" not in metric_plan


def test_lateral_calls_are_planned_as_equi_joins_on_security(spark, sample, configure):
    configure(NO_AUTO_BROADCAST_CONF)
    analyst_functions.register_all(sample)
    day = "DATE '2024-01-31'"
    for call in (
        f"price_series(m.security_id, {day}, {day})",
        f"revenue_cagr(m.security_id, 5, {day})",
        f"financial_metric_series(m.security_id, 'ebit', DATE '2023-01-01', {day}, {day})",
        f"financials_as_of(m.security_id, {day})",
    ):
        constituents = f"index_constituents_as_of('APEX_LEADERS', {day}) m"
        plan = get_executed_plan(
            spark.sql(f"SELECT * FROM {constituents}, LATERAL {call}")
        )
        assert not re.search("Cartesian|NestedLoop", plan), call


def test_aqe_splits_skewed_partition_in_semi_join(spark, configure):
    configure(
        {
            **NO_AUTO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 40_000, 1, 8).select(key, F.md5(F.col("id").cast("string")))
    matched_df = semi_join(df, df.groupBy("key").count().filter("count > 1"), ["key"])
    assert len(matched_df.collect()) == 36_000
    assert "skew=true" in get_executed_plan(matched_df)
