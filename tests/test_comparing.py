"""Verify that the row comparison helpers used by most other tests detect differences."""

from __future__ import annotations

import pytest

from equitide.research import queries, returns
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = [("a", 1.0), ("a", 1.0), ("b", None)]


def test_ignores_row_order_and_rounding_error():
    assert_same_rows([("b", None), ("a", 1 + 1e-12), ("a", 1.0)], ROWS)


@pytest.mark.parametrize(
    "others",
    [ROWS[1:], ROWS[:2], [*ROWS[:2], ("b", 0.0)], [("a", 1.000001), *ROWS[1:]]],
    ids=["repeat lost", "row lost", "zero for null", "value off"],
)
def test_detects_missing_rows_and_mismatched_values(others):
    with pytest.raises(AssertionError):
        assert_same_rows(others, ROWS)


def test_sql_comparison_detects_off_by_one_horizon(spark, data_root, monkeypatch):
    monkeypatch.setitem(returns.HORIZONS, "return_6m_pct", 125)
    with pytest.raises(AssertionError):
        assert_matches_sql(queries.top_performers, spark, str(data_root / "sf0.001"))
