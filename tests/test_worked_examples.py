"""Tests for research reports on datasets small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from equitide.functions.calendar import HOLIDAYS_SETTING
from equitide.research import analyst_functions, queries
from equitide.warehouse.date_dimension import date_dimension
from tests.building import action, listing, make_price_row, statement, values


def make_price_series(security_id: str, start_date: str, *closes: float) -> list[dict]:
    start = date.fromisoformat(start_date)
    return [
        make_price_row(security_id, start + timedelta(n), close)
        for n, close in enumerate(closes)
    ]


def release(
    name: str, period: str, value: float, publication_date: str | None = None
) -> dict:
    dates = {"indicator_date": period, "publication_date": publication_date or period}
    return {
        "indicator_name": name,
        "indicator_value": value,
        "frequency": "MONTHLY",
        **dates,
    }


def make_constituent_row(index_name: str, security_id: str, **overrides) -> dict:
    defaults = {"effective_date": "2019-01-01", "is_current": True}
    return {
        "index_name": index_name,
        "security_id": security_id,
        **defaults,
        **overrides,
    }


@pytest.fixture
def check(spark, market_of):
    def assert_query_result(
        query, columns: str, expected: list[tuple], where: str = "true", **tables
    ) -> None:
        actual = values(
            query(spark, market_of(**tables).data_dir).filter(where), *columns.split()
        )
        assert actual == [pytest.approx(row) for row in expected]

    return assert_query_result


def test_cagr_is_100_percent_when_revenue_doubles_annually(check):
    check(
        queries.revenue_cagr,
        "security_id start_revenue end_revenue cagr_pct in_index",
        [("A", 1, 1024, 100, True), ("B", None, None, None, False)],
        security_master=[listing("A"), listing("B")],
        index_constituents=[make_constituent_row("APEX_BROAD", "A")],
        quarterly_financials=[
            statement("A", "2013-12-31", "2014-02-01", 7),
            statement("A", "2014-03-31", "2014-05-01", 1),
            statement("A", "2023-09-30", "2023-11-01", 1024),
            statement("A", "2023-09-30", "2024-01-02", 5),
        ],
    )


def test_rolling_returns_use_row_offsets_and_20_row_volatility_window(check):
    closes = [100.0] * 757
    for lag, close in {756: 10, 252: 20, 126: 40, 63: 60, 21: 80, 0: 120}.items():
        closes[756 - lag] = close
    # Nineteen returns of zero and one of 0.2 have a sample variance of 0.04 / 20.
    check(
        queries.rolling_returns,
        "return_1w_pct return_1m_pct return_3m_pct return_6m_pct return_1y_pct return_3y_pct"
        " volatility_20d",
        [(20, 50, 100, 200, 500, 1100, math.sqrt(0.002))],
        "return_3y_pct IS NOT NULL",
        security_master=[listing("A")],
        daily_prices=make_price_series("A", "2020-01-01", *closes),
    )


def test_fii_flows_include_only_days_breaching_drawdown_threshold(check):
    def make_flow_row(security_id: str, day: int, buy_value: float | None) -> dict:
        amounts = {"fii_buy_value": buy_value, "fii_sell_value": 10}
        return {"security_id": security_id, "flow_date": date(2024, 1, day), **amounts}

    check(
        queries.fii_flow_during_drawdowns,
        "drawdown_start_date drawdown_end_date drawdown_pct total_fii_flow avg_daily_fii_flow",
        [("2024-01-03", "2024-01-04", -25, -12, -4)],
        index_constituents=[make_constituent_row("APEX_LEADERS", "A")],
        daily_prices=make_price_series("A", "2024-01-01", 100, 95, 90, 75, 50),
        institutional_flows=[
            *(
                make_flow_row("A", 2, 99),
                make_flow_row("A", 3, 4),
                make_flow_row("B", 3, 12),
                make_flow_row("A", 4, 2),
            ),
            make_flow_row("B", 4, None),
        ],
    )


def test_sector_returns_start_from_high_rate_publication_date(check):
    check(
        queries.sector_performance_when,
        "sector avg_return_pct median_return_pct outperformance_days total_days",
        [("Energy", (0.1 + 0 - 0.5 + 1) / 4, 0.05, 2, 4)],
        security_master=[listing("A", sector="Energy")],
        daily_prices=make_price_series("A", "2024-01-01", 50, 100, 110, 110, 55, 110),
        macro_indicators=[
            release("REPO_RATE", "2023-12-01", 6),
            release("REPO_RATE", "2024-01-01", 6.5, "2024-01-03"),
        ],
    )


def test_backtest_uses_point_in_time_constituents_and_compounds_returns(check):
    history = [
        row
        for security_id in "ABC"
        for row in make_price_series(security_id, "2023-09-27", *[100] * 127)
    ]
    check(
        queries.momentum_backtest,
        "rebalance_date holdings portfolio_return_pct growth",
        [
            ("2024-01-31", 2, 10, 1.1),
            ("2024-02-29", 1, -50, 0.55),
            ("2024-03-31", 1, 0, 0.55),
        ],
        index_constituents=[
            make_constituent_row("APEX_BROAD", "A"),
            make_constituent_row("APEX_BROAD", "B", exit_date="2024-02-15"),
        ],
        daily_prices=[
            *history,
            *(
                make_price_row("A", "2024-02-20", 130),
                make_price_row("B", "2024-02-20", 90),
            ),
            *(
                make_price_row("C", "2024-02-20", 500),
                make_price_row("A", "2024-03-20", 65),
            ),
        ],
    )


def test_drawdowns_are_split_adjusted_and_last_episode_is_open(check):
    check(
        queries.drawdown_episodes,
        "start_date end_date price_days max_drawdown_pct is_open",
        [
            ("2024-01-02", "2024-01-03", 2, -20, False),
            ("2024-01-06", "2024-01-06", 1, -25, True),
        ],
        daily_prices=make_price_series("A", "2024-01-01", 100, 90, 80, 48, 60, 45),
        corporate_actions=[action("A", "SPLIT", "2024-01-04", 0.5)],
    )


def test_beta_is_two_when_only_one_of_two_securities_moves(check):
    check(
        queries.security_beta_and_risk,
        "security_id return_count beta volatility annualized_return_pct",
        [("A", 60, 2, math.log(2) * math.sqrt(60 / 59), 0), ("B", 60, 0, 0, 0)],
        daily_prices=[
            *make_price_series("A", "2024-01-01", *[1, 2] * 30, 1),
            *make_price_series("B", "2024-01-01", *[5] * 61),
        ],
    )


def test_forward_fill_ignores_late_revision_of_older_period(check):
    check(
        queries.macro_forward_fill,
        "price_date cpi cpi_date",
        [
            ("2024-03-01", None, None),
            ("2024-03-02", 100, "2024-01-01"),
            ("2024-03-03", 102, "2024-02-01"),
            ("2024-03-04", 102, "2024-02-01"),
        ],
        daily_prices=make_price_series("A", "2024-03-01", 1, 1, 1, 1),
        macro_indicators=[
            release("CPI", "2024-01-01", 100, "2024-03-02"),
            release("CPI", "2024-02-01", 102, "2024-03-03"),
            release("CPI", "2024-01-01", 101, "2024-03-04"),
        ],
    )


def test_correlation_is_minus_one_when_returns_fall_as_rate_rises(check):
    check(
        queries.macro_rate_vs_returns,
        "pair_count avg_rate avg_return_pct correlation",
        [(3, 5, 20, -1)],
        daily_prices=make_price_series(
            "A", "2024-01-01", *[100] * 21, 130, 120, 110, 999
        ),
        macro_indicators=[
            release("REPO_RATE", f"2024-01-2{n}", 2 + n) for n in (1, 2, 3, 4)
        ],
    )


def test_monthly_exchange_rate_is_not_weighted_by_price_rows(check):
    check(
        queries.macro_sector_monthly,
        "month_start change_count avg_return avg_usd_inr",
        [("2024-01-01", 2, 0.3, 82)],
        security_master=[listing("A")],
        daily_prices=make_price_series("A", "2024-01-29", 100, 110, 165, 200),
        macro_indicators=[
            release("USD_INR", "2024-01-02", 80),
            release("USD_INR", "2024-01-31", 84),
        ],
    )


def test_risk_premium_is_earnings_yield_minus_bond_yield(check):
    check(
        queries.equity_risk_premium,
        "company_count market_pe equity_risk_premium",
        [(2, 20, -2)],
        daily_prices=[
            make_price_row("A", "2023-03-31", 50),
            make_price_row("B", "2023-03-31", 150),
        ],
        quarterly_financials=[
            statement(
                security_id,
                "2023-03-31",
                "2023-05-01",
                1,
                net_income=10,
                shares_outstanding=2,
            )
            for security_id in "AB"
        ],
        macro_indicators=[release("BOND_10Y_YIELD", "2023-03-31", 7)],
    )


def test_yoy_growth_is_computed_separately_for_first_prints_and_revisions(check):
    check(
        queries.macro_yoy_revisions,
        "release_count revision yoy_pct first_print_yoy_pct",
        [(1, 0, 20, 50), (2, 25, None, None)],
        macro_indicators=[
            release("CPI", "2023-01-01", 100),
            release("CPI", "2023-01-01", 125, "2023-06-01"),
            release("CPI", "2024-01-01", 150),
        ],
    )


def test_point_in_time_screen_ignores_later_filings_and_master_rows(market_of):
    market = market_of(
        security_master=[
            listing("A", sector="Old"),
            listing("A", "2024-01-01", sector="New"),
            listing("B", "2024-01-01"),
        ],
        quarterly_financials=[
            statement(
                "A", "2021-03-31", "2021-05-01", 1, net_income=1, total_equity=100
            ),
            statement(
                "A", "2021-03-31", "2024-02-01", 1, net_income=30, total_equity=100
            ),
        ],
    )
    screened_df = analyst_functions.stock_screen(market, date(2021, 6, 30))
    assert values(screened_df, "security_id", "sector", "roe_pct") == [("A", "Old", 1)]


def test_recent_returns_are_sorted_by_date_descending(market_of):
    market = market_of(
        security_master=[listing("A")],
        daily_prices=make_price_series("A", "2024-01-01", 100, 110, 55, 99),
    )
    rows = analyst_functions.recent_returns(
        market, "A", date(2024, 1, 3), days=1
    ).collect()
    assert [row.return_1d_pct for row in rows] == pytest.approx([-50, 10])


def test_trading_calendar_skips_configured_holidays(market_of, configure):
    configure({HOLIDAYS_SETTING: "2024-03-25, 2024-03-29"})
    dates_df = date_dimension(
        market_of()["daily_prices"], date(2024, 3, 22), date(2024, 3, 26)
    )
    trading_days = values(
        dates_df.filter("is_trading_day"), "date_key", "next_trading_day"
    )
    assert trading_days == [("2024-03-22", "2024-03-26"), ("2024-03-26", None)]
