"""Tests for price job shuffle and write volume on synthetic data where few securities change."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from equitide.sources.store import Store, Table
from equitide.sources.tables import InputTables
from equitide.streaming.market import LIVE_RETURNS, update_returns
from tests.building import (
    action,
    listing,
    make_price_row,
    upload,
    values,
    write_table,
    write_tables,
)
from tests.comparing import assert_same_rows

SECURITY_IDS = [f"S{i}" for i in range(40)]
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(91)]
ROW_COUNT = len(SECURITY_IDS) * len(DAYS)
CUTOFF, LATE = date(2024, 4, 1), "2024-04-02"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> InputTables:
    tables = {
        "security_master": [
            listing(security_id, sector="Energy") for security_id in SECURITY_IDS
        ],
        "daily_prices": [
            make_price_row(security_id, day, 100 + day.day)
            for security_id in SECURITY_IDS
            for day in DAYS
        ],
        "corporate_actions": [
            action("S0", "SPLIT", "2024-03-01", 0.5, load_timestamp=LATE),
            action("S1", "MERGER", "2024-03-01", 1, load_timestamp=LATE),
        ],
    }
    return InputTables(spark, write_tables(tmp_path_factory.mktemp("data"), tables))


def test_late_streaming_price_writes_only_affected_security(
    spark, store, inputs, tmp_path
):
    prices_df = inputs["daily_prices"]
    is_late = F.expr("security_id = 'S0' AND day(price_date) = 31")
    for batch_filter in (~is_late, is_late):
        with store.transaction("batch") as txn:
            update_returns(txn, prices_df.filter(batch_filter))
    assert set(values(txn.written(LIVE_RETURNS), "security_id")) == {"S0"}
    with Store(spark, str(tmp_path / "whole")).transaction("all") as full_load_txn:
        update_returns(full_load_txn, prices_df)
    assert_same_rows(store.read(LIVE_RETURNS), full_load_txn.read(LIVE_RETURNS))
