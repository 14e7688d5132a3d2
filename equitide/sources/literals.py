"""Build DataFrames from literals in the JVM, so that writing them needs no Python worker."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def literal(value: object) -> Column:
    """Build a literal like ``lit``, converting datetimes to ``timestamp_ntz`` and mappings to maps."""
    if isinstance(value, date):
        data_type = "timestamp_ntz" if isinstance(value, datetime) else "date"
        return F.lit(value.isoformat()).cast(data_type)
    if isinstance(value, Mapping):
        return F.create_map(*[literal(part) for item in value.items() for part in item])
    return F.lit(value)


def single_row_df(
    spark: SparkSession, schema: str | StructType, **values: object
) -> DataFrame:
    """Create a single-row DataFrame with the given schema; columns without a value are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0, 1, 1, 1).select(
        *[literal(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    )


def date_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``date_key`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, 1, 1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    )
