"""Tests for the research analytics: worked examples and point-in-time correctness."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from equitide.dates import AS_OF
from equitide.research import analyst_functions as functions
from equitide.research import corporate_actions, indices, queries, sectors
from tests.building import action, listing, make_price_row, statement, values
from tests.comparing import assert_same_rows

NEW_YEAR = date(2024, 1, 1)


def test_adjustment_factors_compound_and_exclude_ex_date(market_of):
    market = market_of(
        daily_prices=[
            make_price_row("A", f"2024-01-0{day}", 1000) for day in (1, 2, 3, 4)
        ],
        corporate_actions=[
            action("A", "SPLIT", "2024-01-02", 0.5),
            action("A", "DIVIDEND", "2024-01-04", 0.9),
            action("A", "MERGER", "2024-01-04", 0),
        ],
    )
    assert values(
        market.adjusted, "price_date", "cumulative_factor", "adjusted_close"
    ) == [
        ("2024-01-01", 0.45, 450),
        ("2024-01-02", 0.9, 900),
        ("2024-01-03", 0.9, 900),
        ("2024-01-04", 1, 1000),
    ]


def test_adjustment_factors_are_computed_from_action_terms(market_of):
    day = "2024-01-08"
    market = market_of(
        daily_prices=[
            make_price_row("A", "2024-01-05", 100),
            make_price_row("A", day, 50),
        ],
        corporate_actions=[
            action("A", "SPLIT", day, 0.5, split_ratio_from=1, split_ratio_to=2),
            action("A", "BONUS", day, 0.52, bonus_ratio_from=1, bonus_ratio_to=1),
            action("A", "DIVIDEND", day, 0.91, dividend_amount=10),
            action(
                "A",
                "RIGHTS",
                day,
                None,
                rights_ratio_from=4,
                rights_ratio_to=1,
                rights_price=50,
            ),
        ],
    )
    audit_df = corporate_actions.factor_audit(market.actions, market.prices)
    assert values(
        audit_df, "action_id", "computed_factor", "agrees", "action_details"
    ) == [
        (1, 0.5, True, "1:2"),
        (2, 0.5, False, "1:1"),
        (3, 0.9, True, "Rs 10.0000"),
        (4, 1, False, None),
    ]
    assert values(
        corporate_actions.rights_ex_prices(market.actions, market.prices), "terp"
    ) == [90]


def test_metric_series_returns_latest_version_per_period_unless_all_requested(
    market_of,
):
    market = market_of(
        security_master=[listing("A")],
        quarterly_financials=[
            statement("A", "2023-03-31", "2023-04-15", 1),
            statement("A", "2023-03-31", "2023-04-15", 1000),
            statement("A", "2023-03-31", "2023-07-20", 950),
            statement("A", "2023-03-31", "2024-02-01", 900),
        ],
    )
    arguments = (market, "A", "revenue", date(2023, 1, 1), NEW_YEAR, NEW_YEAR)
    assert values(functions.financial_metric_series(*arguments), "metric_value") == [
        950
    ]
    all_versions_df = functions.financial_metric_series(*arguments, latest_only=False)
    assert values(all_versions_df, "metric_value") == [950, 1000]


def test_stock_screen_skips_omitted_criteria_and_uses_inclusive_thresholds(market_of):
    market = market_of(
        security_master=[
            listing("A", sector="Energy"),
            listing("B"),
            listing("SILENT"),
        ],
        daily_prices=[
            make_price_row(s, AS_OF - timedelta(lag), 200 - lag)
            for s in "AB"
            for lag in range(127)
        ],
        quarterly_financials=[
            statement(
                "A", "2024-03-31", "2024-05-01", 1, net_income=0.57, total_equity=3.80
            ),
            statement(
                "B", "2023-12-31", "2024-02-01", 1, net_income=1, total_equity=10
            ),
        ],
    )

    def run_screen(**criteria) -> list[str]:
        return values(functions.stock_screen(market, AS_OF, **criteria), "security_id")

    assert run_screen() == ["A", "B", "SILENT"]
    assert run_screen(min_roe=15, sectors=["Energy"]) == ["A"]
    assert run_screen(min_market_cap=761, max_market_cap=2000, min_return_6m=170) == [
        "B"
    ]


def test_index_constituents_as_of_matches_multi_date_lookup(sample):
    all_df = indices.constituents_on(
        sample["index_constituents"], sample.snapshots, [NEW_YEAR, AS_OF]
    )
    expected_df = all_df.filter(
        (F.col("as_of_date") == NEW_YEAR) & (F.col("index_name") == "APEX_MID")
    )
    assert_same_rows(
        functions.index_constituents_as_of(sample, "APEX_MID", NEW_YEAR),
        expected_df.drop("as_of_date"),
    )


def call_table_function(spark, name: str, arguments: list) -> list:
    params = {f"argument_{i}": value for i, value in enumerate(arguments)}
    return spark.sql(f"SELECT * FROM {name}(:{', :'.join(params)})", params).collect()


@pytest.fixture(scope="module")
def registered(sample):
    functions.register_all(sample)
    return sample


@pytest.mark.parametrize(
    "function, arguments",
    [
        (functions.index_constituents_as_of, ["APEX_BROAD", NEW_YEAR]),
        (functions.all_financials_as_of, [NEW_YEAR]),
        (functions.financials_as_of, ["ZORVANTEX", NEW_YEAR]),
        (functions.recent_returns, ["ZORVANTEX", AS_OF]),
        (
            functions.financial_metric_series,
            ["ZORVANTEX", "ebit", date(2020, 1, 1), AS_OF, NEW_YEAR],
        ),
        (functions.revenue_cagr, ["ZORVANTEX", 5, NEW_YEAR]),
        (functions.price_series, ["ZORVANTEX", NEW_YEAR, AS_OF, "UNADJUSTED"]),
        (functions.stock_screen, [AS_OF, 1000]),
        (functions.fii_flow_during_drawdowns, ["APEX_BROAD", AS_OF, -5, 900]),
        (functions.sector_performance_when, ["REPO_RATE", "<=", 6, AS_OF]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_sql_and_python_calls_return_same_rows(spark, registered, function, arguments):
    sql_rows = call_table_function(spark, function.name, arguments)
    assert sql_rows
    assert_same_rows(sql_rows, function(registered, *arguments))


def test_rejects_invalid_metric_name(spark, registered):
    arguments = ["ZORVANTEX", "revenue,row_id", date(2020, 1, 1), AS_OF, AS_OF]
    with pytest.raises(ValueError, match="metrics must be among"):
        functions.financial_metric_series(registered, *arguments)
    with pytest.raises(Exception, match="metrics must be among"):
        call_table_function(spark, "financial_metric_series", arguments)


def test_approx_return_quantiles_are_within_one_percent_rank_error(spark, sample):
    changes_df = sectors.with_daily_change_and_sector(sample.adjusted, sample.master)
    exact_df = changes_df.groupBy("sector", F.year("price_date")).agg(
        F.collect_list("daily_change")
    )
    sorted_returns = {
        (sector, year): sorted(returns)
        for sector, year, returns in exact_df.collect()
        if returns
    }

    estimates = queries.approx_sector_return_quantiles(spark, sample.data_dir).collect()
    assert len(estimates) == len(sorted_returns)
    for sector, year, count, *quantiles in estimates:
        returns = sorted_returns[sector, year]
        assert count == len(returns)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            lower_index = math.floor((probability - 0.01) * count) - 1
            upper_index = math.ceil((probability + 0.01) * count)
            assert (
                returns[max(lower_index, 0)]
                <= estimate
                <= returns[min(upper_index, count - 1)]
            )
