"""Tests for each data quality rule on invalid rows, and for how the engine handles the results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equitide.quality import audits, engine, queries, rules
from equitide.quality.outputs import ALERTS, quarantine_table
from tests.building import action, listing, make_price_row, values, write_tables
from tests.comparing import assert_matches_sql
from tests.odd_data import EdgeCaseDataGenerator


@pytest.fixture
def market(market_of):
    return market_of(
        daily_prices=[
            make_price_row("A", "2024-01-01", 10),
            make_price_row("A", "2024-01-02", 15),
            make_price_row("A", "2024-01-03", 40),
            make_price_row("A", "2024-01-10", 10, volume=0),
            make_price_row("UNKNOWN", "2024-01-01", None),
            make_price_row("UNKNOWN", "2024-01-01", 5, data_source="12x"),
            make_price_row(
                "A", "2024-01-01", 10, source_file="clean.csv", data_source="12"
            ),
        ],
        corporate_actions=[action("A", "SPLIT", "2024-01-10", 0.25)],
        security_master=[listing("A")],
    )


def test_each_rule_type_reports_expected_status_and_counts(market):
    suite = [
        rules.RequiredColumns(["close_price", "no_such_column"]),
        rules.ColumnTypes(
            {"volume": "bigint", "price_date": "string", "data_source": "bigint"}
        ),
        rules.NullCheck(["close_price", "turnover"], max_null_pct=20),
        rules.StringLength({"security_id": 6, "source_file": 9}),
        rules.PositiveValue(["close_price", "volume"]),
        rules.PositiveValue(["volume"], allow_zero=True, name="NotNegative"),
        rules.RecordCount(8),
        rules.RangeCheck("close_price", 10, 15),
        rules.ReferentialIntegrity("security_id", market["security_master"]),
        rules.DuplicateCheck(["security_id", "price_date"]),
        rules.DateGap("price_date"),
        rules.PriceChange(market["corporate_actions"]),
    ]
    results_df = engine.evaluate(market["daily_prices"], suite).results
    assert values(
        results_df, "rule_name", "status", "failed_count", "total_count", "unit"
    ) == [
        ("ColumnTypes", "FAIL", 2, 3, "columns"),
        ("DateGap", "WARNING", 1, 7, "rows"),
        ("DuplicateCheck", "FAIL", 4, 7, "rows"),
        ("NotNegative", "PASS", 0, 1, "columns"),
        ("NullCheck", "FAIL", 1, 2, "columns"),
        ("PositiveValue", "FAIL", 1, 2, "columns"),
        ("PriceChange", "FAIL", 1, 7, "rows"),
        ("RangeCheck", "FAIL", 2, 7, "rows"),
        ("RecordCount", "FAIL", 1, 8, "rows"),
        ("ReferentialIntegrity", "FAIL", 2, 7, "rows"),
        ("RequiredColumns", "FAIL", 1, 2, "columns"),
        ("StringLength", "FAIL", 1, 2, "columns"),
    ]


def test_analysis_and_runtime_errors_do_not_block_other_rules(market):
    suite = [
        rules.BalanceSheetBalance(),
        rules.ForbiddenCondition(
            F.assert_true(F.col("volume") > 0, "no volume").isNotNull(), name="Crashes"
        ),
        rules.NullCheck(["security_id"]),
    ]
    results_df = engine.evaluate(market["daily_prices"], suite).results
    assert values(results_df, "rule_name", "status", "pass_rate") == [
        ("BalanceSheetBalance", "ERROR", 33.33),
        ("Crashes", "ERROR", 33.33),
        ("NullCheck", "PASS", 33.33),
    ]
    assert "no volume" in dict(values(results_df, "rule_name", "message"))["Crashes"]


def test_rejects_duplicate_rule_names(market):
    with pytest.raises(ValueError, match="own name"):
        engine.evaluate(
            market["daily_prices"], [rules.RecordCount(1), rules.RecordCount(2)]
        )


def test_failures_are_quarantined_logged_and_alerted_but_warnings_only_logged(
    store, market
):
    suite = [
        rules.DuplicateCheck(["security_id", "price_date"]),
        rules.DateGap("price_date"),
    ]
    with store.transaction("check") as run:
        engine.check(run, "prices", market["daily_prices"], suite, ["source_file"])

    quarantined_df = store.read(quarantine_table("prices"))
    assert values(quarantined_df, "row_id", "run_id") == [
        (5, run.run_id),
        (6, run.run_id),
    ]
    assert all(
        "/quarantine/prices/" in p and "rule=DuplicateCheck" in p
        for p in quarantined_df.inputFiles()
    )
    assert store.read(engine.RULE_LOG).count() == 4
    summaries = values(
        store.read(engine.SUMMARY_LOG), "subject", "failed", "warnings", "pass_rate"
    )
    assert summaries == [("a.csv", 1, 1, 0), ("clean.csv", 0, 0, 100)]
    assert values(store.read(ALERTS), "subject", "level") == [("a.csv", "CRITICAL")]


def test_price_suite_matches_sql_when_skewed_keys_are_split(
    spark, tmp_path, tiny_tasks
):
    assert_matches_sql(
        queries.dq_engine_run,
        spark,
        write_tables(tmp_path, EdgeCaseDataGenerator(seed=3).tables()),
    )


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(sample):
    prices_df = sample["daily_prices"].dropna(subset=["security_id", "price_date"])
    exact_df = prices_df.rollup(F.year("price_date")).agg(
        F.count("*"),
        F.count_distinct("security_id"),
        F.count_distinct("security_id", "price_date"),
    )
    expected = {str(year or "ALL"): counts for year, *counts in exact_df.collect()}

    estimates = audits.approximate_coverage(prices_df.unionByName(prices_df)).collect()
    assert {row.period for row in estimates} == set(expected)
    for period, row_count, *distinct_counts in estimates:
        assert row_count == 2 * expected[period][0]
        assert distinct_counts == pytest.approx(expected[period][1:], rel=0.02)
