"""Helpers for combining boolean conditions and labeling the ones that match."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def contains_any(text: Column, *terms: str) -> Column:
    return any_of(text.contains(term) for term in terms)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a sorted, non-null array."""
    labels = [
        F.when(conditions[label], label).otherwise("") for label in sorted(conditions)
    ]
    return F.array_remove(F.array(*labels).cast("array<string>"), "")


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    cases = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*cases, F.lit(default).cast("string"))
