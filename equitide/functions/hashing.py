"""Hashes for change detection and row identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_hash(columns: Sequence[str]) -> Column:
    """Return the hex MD5 of the ``|``-delimited values, treating nulls as empty strings."""
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.md5(F.concat_ws("|", *parts))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit change-detection hash, cheap enough for every row of the largest tables."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, a fixed-size key for joins and shuffles."""
    return F.unhex(F.sha2(text, 256))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte digest that uniquely identifies a row's values in ``columns``."""
    json_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return digest(F.to_json(F.struct(*columns), json_options))
