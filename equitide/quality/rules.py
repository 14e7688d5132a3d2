"""Declarative data quality rules, evaluated together by ``engine``.

There are four types: row, series (compared with the previous row), group and aggregate rules.
``scope`` lists the grouping columns, such as the source file; each group is validated separately.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.fields import parse_field
from equitide.functions.logic import any_null, null_as_false
from equitide.functions.numeric import exceeds_pct_difference
from equitide.operators.keys import semi_join, anti_join
from equitide.quality import conditions

PASS = "PASS"
FAIL = "FAIL"
WARNING = "WARNING"
ERROR = "ERROR"


@dataclass(eq=False)
class Rule(ABC):
    """Base rule. ``name`` defaults to the class name; ``severity`` is the status on violation."""

    name: str = field(default="", kw_only=True)
    severity: str = field(default=FAIL, kw_only=True)
    unit = "rows"

    def __post_init__(self) -> None:
        self.name = self.name or type(self).__name__


class RowRule(Rule):
    """A rule evaluated on each row independently. All row rules share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return whether a row violates the rule; null is treated as false."""


class SeriesRule(Rule):
    """A rule that compares each row with the previous row for the same security.

    Rows are sorted by ``dated_by``, then load order. Rules on the same date column share one sort.
    """

    dated_by: str
    compared: str

    @abstractmethod
    def is_broken(self, previous: Column) -> Column:
        """Return whether a row violates the rule, given the previous row's ``compared`` value."""

    def excused(self) -> DataFrame | None:
        """Return the keys of rows exempt from the rule, if any."""
        return None


class GroupRule(Rule):
    """A rule that compares each row with other rows."""

    @abstractmethod
    def broken_rows(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Return the rows that violate the rule, with at least the input columns."""


class AggregateRule(Rule):
    """A rule evaluated on aggregates. All aggregate rules share one aggregation."""

    @abstractmethod
    def counts(self, df: DataFrame) -> tuple[Column, Column]:
        """Return aggregate expressions for the failed count and the total count."""


class ColumnRule(AggregateRule):
    """A rule that counts failing columns rather than rows."""

    unit = "columns"

    @abstractmethod
    def failures(self, df: DataFrame) -> list[Column]:
        """Return one boolean aggregate per checked column that is true if the column fails."""

    def counts(self, df: DataFrame) -> tuple[Column, Column]:
        failures = self.failures(df)
        return sum(
            (null_as_false(failed).cast("long") for failed in failures), F.lit(0)
        ), F.lit(len(failures))


@dataclass(eq=False)
class RequiredColumns(ColumnRule):
    """Check that all required columns exist."""

    columns: Sequence[str]

    def failures(self, df: DataFrame) -> list[Column]:
        return [F.lit(name not in df.columns) for name in self.columns]


@dataclass(eq=False)
class ColumnTypes(ColumnRule):
    """Check that each column has the expected type or holds strings that all parse as that type."""

    types: Mapping[str, str]

    def failures(self, df: DataFrame) -> list[Column]:
        def has_mismatch(name: str, expected_type: str) -> Column:
            actual_type = df.schema[name].dataType.simpleString()
            if actual_type != "string":
                return F.lit(actual_type != expected_type)
            return F.count(parse_field(F.col(name), expected_type)) < F.count(name)

        return [
            has_mismatch(name, expected_type)
            for name, expected_type in self.types.items()
        ]


@dataclass(eq=False)
class NullCheck(ColumnRule):
    """Check that no column's null percentage exceeds ``max_null_pct``."""

    columns: Sequence[str]
    max_null_pct: float = 0

    def failures(self, df: DataFrame) -> list[Column]:
        threshold = F.count("*") * self.max_null_pct
        return [F.count_if(F.isnull(name)) * 100 > threshold for name in self.columns]


@dataclass(eq=False)
class StringLength(ColumnRule):
    """Check that no string exceeds its column's length limit, in characters."""

    limits: Mapping[str, int]

    def failures(self, df: DataFrame) -> list[Column]:
        return [F.max(F.length(name)) > limit for name, limit in self.limits.items()]


@dataclass(eq=False)
class PositiveValue(ColumnRule):
    """Check that all values are positive, or non-negative if ``allow_zero`` is set."""

    columns: Sequence[str]
    allow_zero: bool = False

    def failures(self, df: DataFrame) -> list[Column]:
        return [
            F.min(name) < 0 if self.allow_zero else F.min(name) <= 0
            for name in self.columns
        ]


@dataclass(eq=False)
class RecordCount(AggregateRule):
    """Check the row count. If it is out of tolerance, the missing or extra rows count as failed."""

    expected: int
    tolerance_pct: float = 10

    def counts(self, df: DataFrame) -> tuple[Column, Column]:
        actual = F.count("*")
        expected = F.lit(self.expected)
        exceeds_tolerance = exceeds_pct_difference(actual, expected, self.tolerance_pct)
        return (
            F.when(exceeds_tolerance, F.abs(actual - expected)).otherwise(0),
            expected,
        )


@dataclass(eq=False)
class ForbiddenCondition(RowRule):
    """Check that no row matches ``condition``."""

    condition: Column

    def is_broken(self) -> Column:
        return self.condition


@dataclass(eq=False)
class RangeCheck(RowRule):
    """Check that the column is between ``lowest`` and ``highest``, inclusive."""

    column: str
    lowest: object
    highest: object

    def is_broken(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)


@dataclass(eq=False)
class BalanceSheetBalance(RowRule):
    """Check that assets equal liabilities plus equity, within the tolerance in either direction."""

    tolerance_pct: float = conditions.MAX_IMBALANCE_PCT

    def is_broken(self) -> Column:
        return conditions.balance_sheet_mismatch(self.tolerance_pct)


@dataclass(eq=False)
class ReferentialIntegrity(GroupRule):
    """Check that each ``column`` value exists in that column of ``parent``. Nulls are orphans."""

    column: str
    parent: DataFrame

    def broken_rows(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        return anti_join(df, self.parent.dropna(subset=self.column), [self.column])


@dataclass(eq=False)
class DuplicateCheck(GroupRule):
    """Flag all rows with a duplicate key, including the first. Keys with any null are ignored."""

    keys: Sequence[str]

    def broken_rows(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        keyed_df = df.filter(~any_null(self.keys))
        keys = [*scope, *self.keys]
        return semi_join(
            keyed_df, keyed_df.groupBy(*keys).count().filter(F.col("count") > 1), keys
        )


@dataclass(eq=False)
class DateGap(SeriesRule):
    """Check that consecutive rows for a security are at most ``max_days`` apart."""

    dated_by: str
    max_days: int = conditions.MAX_GAP_DAYS
    severity: str = field(default=WARNING, kw_only=True)

    @property
    def compared(self) -> str:
        return self.dated_by

    def is_broken(self, previous: Column) -> Column:
        return F.datediff(self.dated_by, previous) > self.max_days


@dataclass(eq=False)
class PriceChange(SeriesRule):
    """Flag large close price moves, except on the security's exact ex-dates in ``actions``."""

    actions: DataFrame | None = None
    max_change_pct: float = conditions.MAX_PRICE_MOVE_PCT
    dated_by = "price_date"
    compared = "close_price"

    def is_broken(self, previous: Column) -> Column:
        return conditions.price_jump(
            F.col(self.compared), previous, self.max_change_pct
        )

    def excused(self) -> DataFrame | None:
        if self.actions is None:
            return None
        return self.actions.select("security_id", F.col("ex_date").alias(self.dated_by))
