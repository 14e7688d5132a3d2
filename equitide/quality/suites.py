"""Data quality rule suites for each feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.flows import INSTITUTIONS
from equitide.functions.logic import any_null, any_of
from equitide.quality import conditions, rules
from equitide.quality.rules import WARNING, ForbiddenCondition, Rule
from equitide.sources.tables import FLOW_AMOUNTS, FLOW_KEY, PRICE_KEY


def price_rules(actions: DataFrame) -> list[Rule]:
    """Return the rules for raw prices. Price jumps on the ex-dates in ``actions`` are exempt."""
    required_cols = [*PRICE_KEY, "close_price"]
    return [
        rules.RequiredColumns(required_cols),
        rules.NullCheck(required_cols),
        rules.PositiveValue(["close_price", "volume"]),
        rules.DuplicateCheck(PRICE_KEY),
        rules.DateGap("price_date"),
        rules.PriceChange(actions),
    ]


def statement_rules(as_of: date) -> list[Rule]:
    """Return the accounting, date and range rules for financial statements."""
    return [
        rules.BalanceSheetBalance(),
        ForbiddenCondition(
            conditions.published_before_period_end(), name="PublicationOrder"
        ),
        rules.RangeCheck(
            "reporting_period_end",
            conditions.EARLIEST_PERIOD,
            as_of,
            name="PeriodBounds",
        ),
        rules.RangeCheck("revenue", 0, conditions.MAX_AMOUNT),
        ForbiddenCondition(
            conditions.extreme_amount(), name="ExtremeValue", severity=WARNING
        ),
        ForbiddenCondition(
            conditions.negative_balance(), name="NegativeBalance", severity=WARNING
        ),
    ]


def flow_rules(master: DataFrame) -> list[Rule]:
    """Return the rules for flow reports.

    A report missing its buy or sell side has no net flow and is excluded from totals.
    """
    is_one_sided = any_of(
        F.isnull(f"{investor}_buy_value") != F.isnull(f"{investor}_sell_value")
        for investor in (*INSTITUTIONS, "retail")
    )
    return [
        ForbiddenCondition(any_null(FLOW_KEY), name="NullKey"),
        ForbiddenCondition(
            any_of(F.col(name) < 0 for name in FLOW_AMOUNTS), name="NegativeSide"
        ),
        ForbiddenCondition(is_one_sided, name="MissingSide", severity=WARNING),
        rules.ReferentialIntegrity("security_id", master),
        rules.DuplicateCheck(FLOW_KEY, severity=WARNING),
    ]
