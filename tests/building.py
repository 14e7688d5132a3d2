"""Helpers for building test rows and tables. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equitide.sources.tables import SCHEMAS

PRICE_HEADER = "security_id,price_date,open,high,low,close,volume"
STATEMENT_HEADER = (
    "security_id,reporting_period_end,publication_date,"
    "revenue,ebitda,net_income,total_assets,total_liabilities,total_equity"
)
SEQUENCE_COLUMNS = ("row_id", "action_id", "query_id", "table_id")
DEFAULTS = {
    "load_timestamp": "2024-01-01",
    "received_at": "2024-07-01",
    "source_file": "a.csv",
}


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if value is not None and pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    return value


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named table's schema.

    Omitted sequence columns auto-increment. Other omitted columns use ``DEFAULTS`` or null.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    filled_rows = [
        {**dict.fromkeys(SEQUENCE_COLUMNS, row_number), **DEFAULTS, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    typed_rows = [
        {f.name: _cast_value(row.get(f.name), f.type) for f in schema}
        for row in filled_rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_price_row(
    security: str | None, day: str | date | None, close: float | None, **overrides
) -> dict:
    ohlc = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    return {
        "security_id": security,
        "price_date": day,
        **ohlc,
        "volume": 100,
        **overrides,
    }


def action(
    security: str, kind: str, ex_date: str, factor: float | None, **overrides
) -> dict:
    fields = {"action_type": kind, "ex_date": ex_date, "adjustment_factor": factor}
    return {"security_id": security, **fields, **overrides}


def statement(
    security: str,
    period_end: str,
    published_on: str,
    revenue: float | None,
    **overrides,
) -> dict:
    dates = {"reporting_period_end": period_end, "publication_date": published_on}
    return {"security_id": security, **dates, "revenue": revenue, **overrides}


def listing(security: str, snapshot: str = "2019-01-01", **overrides) -> dict:
    return {"security_id": security, "snapshot_date": snapshot, **overrides}


def upload(path: str, *lines: str, **overrides) -> dict:
    return {"file_path": f"raw/{path}", "body": "\n".join(lines), **overrides}


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the given columns, converting dates to strings and decimals to floats."""

    def normalize_value(value: object) -> object:
        if isinstance(value, date):
            return str(value).removesuffix(" 00:00:00")
        return round(float(value), 9) if isinstance(value, (Decimal, float)) else value

    rows = [tuple(map(normalize_value, row)) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
