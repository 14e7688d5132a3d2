"""Hand-computed tests for index levels, factors, the calendar, and load and SQL reviews."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from equitide.monitoring.freshness import freshness_report
from equitide.quality import review
from equitide.research import factors, indices
from equitide.warehouse import date_dimension
from tests.building import action, make_price_row, statement, values


def test_index_levels_use_daily_constituent_weights(market_of):
    def make_membership(
        security: str, start: str, end: str | None, weight: float
    ) -> dict:
        dates = {"effective_date": start, "exit_date": end}
        return {
            "index_name": "APEX",
            "security_id": security,
            **dates,
            "weight": weight,
        }

    closes = {"A": (100, 110, 60.5, 60.5), "B": (100, 100, 100, 1000)}
    market = market_of(
        daily_prices=[
            make_price_row(security_id, date(2024, 1, day), close)
            for security_id in closes
            for day, close in enumerate(closes[security_id], start=1)
        ],
        corporate_actions=[action("A", "SPLIT", "2024-01-03", 0.5)],
        index_constituents=[
            make_membership("A", "2020-01-01", None, 1),
            make_membership("A", "2024-01-02", "2024-01-03", 3),
            make_membership("B", "2020-01-01", None, 1),
        ],
    )
    levels_df = indices.daily_levels(market.adjusted, market["index_constituents"])
    assert values(
        levels_df, "price_date", "member_count", "return_pct", "index_level"
    ) == [
        ("2024-01-02", 2, 7.5, 107.5),
        ("2024-01-03", 2, 5, 112.875),
        ("2024-01-04", 1, 0, 112.875),
    ]


def test_quintile_backtest_avoids_look_ahead_and_survivorship_bias(market_of):
    def make_filing(security: str, published: str, income: float) -> dict:
        return statement(
            security, "2023-09-30", published, 1, net_income=income, total_equity=10
        )

    market = market_of(
        daily_prices=[
            make_price_row("A", "2024-01-30", 10),
            make_price_row("A", "2024-02-15", 12),
            make_price_row("GONE", "2024-01-30", 10),
        ],
        quarterly_financials=[
            make_filing("A", "2023-11-01", 2),
            make_filing("A", "2024-01-31", -5),
            make_filing("GONE", "2023-11-01", 1),
        ],
    )
    day = date(2024, 1, 31)
    result_df = factors.quintile_backtest(market.adjusted, market.filings, day, day)
    assert values(result_df, "factor", "quintile", "mean_return_pct") == [
        ("QUALITY", 3, 0),
        ("QUALITY", 5, 20),
    ]


def test_quarantined_rows_are_resolved_across_blocks_and_batches(market_of, store):
    block_start = 3 << review.BLOCK_BITS
    raw_prices_df = market_of(
        daily_prices=[
            make_price_row("A", "2024-01-01", -1, row_id=1),
            make_price_row("B", "2024-01-01", None, row_id=2),
            make_price_row(
                "A", "2024-01-01", 5, row_id=block_start, load_timestamp="2024-01-03"
            ),
            make_price_row("A", "2024-01-01", 0, row_id=block_start + 1),
            make_price_row(
                "B",
                "2024-01-01",
                5,
                row_id=block_start + 2,
                load_timestamp="2024-01-05",
            ),
        ]
    )["daily_prices"]
    today = date(2024, 1, 11)
    for batch_filter in (
        F.col("row_id") <= block_start,
        F.col("row_id") > block_start,
        F.lit(True),
    ):
        with store.transaction("review") as run:
            review.update_quarantine_registry(
                run, raw_prices_df.filter(batch_filter), today
            )
    assert not any(run.counts.values())
    registry_df = review.with_entry_age(store.read(review.QUARANTINE_REGISTRY), today)
    assert values(registry_df, "row_id", "reason", "resolved_by", "days_open") == [
        (1, "NON_POSITIVE", block_start, 2),
        (2, "NULL_FIELD", block_start + 2, 4),
        (block_start + 1, "NON_POSITIVE", None, 10),
    ]


def test_freshness_uses_first_load_and_is_unaffected_by_dst(market_of):
    # 02:30 on 2024-03-10 does not exist in the session time zone (DST gap).
    loads = [("A", "2024-03-09 14:30"), ("A", "2024-04-01"), ("B", "2024-03-10 02:30")]
    bars = [
        make_price_row(security, "2024-03-09", 1, load_timestamp=ts)
        for security, ts in loads
    ]
    columns = ("record_count", "late_count", "median_lag_hours", "p95_lag_hours")
    assert values(freshness_report(market_of(daily_prices=bars)), *columns) == [
        (2, 1, 8, 13.4)
    ]


def test_calendar_overrides_are_idempotent_and_persist_after_rebuild(market_of, store):
    prices_df = market_of()["daily_prices"]
    saturday, monday, tuesday = (date(2024, 3, day) for day in (9, 11, 12))

    def apply_overrides(**overrides: list[date]) -> None:
        with store.transaction("calendar") as run:
            date_dimension.apply_calendar_list(run, **overrides)

    apply_overrides(closed=[monday, tuesday], opened=[saturday])
    apply_overrides(opened=[tuesday])
    with store.transaction("rebuild") as run:
        date_dimension.build_date_dimension(run, prices_df)
    version = store.snapshot().version
    apply_overrides(closed=[tuesday, monday], opened=[saturday])
    assert store.snapshot().version == version

    monday_df = store.read(date_dimension.DIM_DATE).filter(F.col("date_key") == monday)
    columns = ("is_trading_day", "previous_trading_day", "next_trading_day")
    assert values(monday_df, *columns) == [(False, str(saturday), str(tuesday))]
    with pytest.raises(ValueError, match="both close and open"):
        apply_overrides(closed=[monday], opened=[monday])
