"""Strict parsers for uploaded values. Values that fail to parse become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex that a field of each type must match. Spark's built-in casts are more lenient: they trim
# whitespace and accept exponents and partial dates.
FIELD_FORMATS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
}


def parse_field(raw_value: Column, data_type: str) -> Column:
    """Parse a string as ``data_type`` without trimming. Numbers are rounded half up."""
    if data_type == "string":
        return raw_value
    pattern = FIELD_FORMATS[data_type.partition("(")[0]]
    return F.when(raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type))


def parse_member(variant: Column, data_type: str) -> Column:
    """Parse a JSON member stored in a variant column as ``data_type``.

    Quoted digits are rejected as numbers, and objects and arrays are rejected as strings.
    """
    value = F.try_variant_get(variant, "$", data_type)
    variant_type = F.schema_of_variant(variant)
    if data_type == "string":
        return F.when(~variant_type.rlike("^(OBJECT|ARRAY)"), value)
    return F.when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value)
