"""Tests for multi-stage jobs: retries, reruns and logging."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from equitide.plans import metered_load
from tests.building import (
    PRICE_HEADER,
    STATEMENT_HEADER,
    action,
    listing,
    make_price_row,
    statement,
    upload,
    values,
)

TODAY = date(2024, 7, 31)


@pytest.fixture
def market(market_of):
    return market_of(
        security_master=[listing("A")],
        daily_prices=[
            make_price_row("A", "2024-06-27", 100),
            make_price_row("A", "2024-06-28", 1),
            make_price_row("A", "2024-06-28", 105),
            make_price_row("X", "2024-06-28", 5),
            make_price_row("A", None, 5),
        ],
        corporate_actions=[action("A", "SPLIT", "2024-07-01", 0.5)],
        quarterly_financials=[
            statement("A", "2024-03-31", "2024-05-01", 100, net_income=10)
        ],
        landing_files=[
            upload(
                "prices/1.csv",
                PRICE_HEADER,
                "A,2024-06-28,1,200,1,110,5",
                "A,2024-07-01,1,99,1,66,5",
            ),
            upload("prices/2.csv", PRICE_HEADER, "A,2024-07-02,1,2,1,66,5"),
            upload(
                "financials/1.csv",
                STATEMENT_HEADER,
                "A,2024-03-31,2024-05-01,200,1,50,1,1,400",
            ),
        ],
    )


def fail(*_):
    raise InterruptedError("lost the cluster")


def test_records_stage_metrics_and_logs_failed_stage_error(store, market):
    raw_prices_df = market["daily_prices"]
    master_df = market["security_master"]
    run_id = metered_load.load_prices_with_metrics(store, raw_prices_df, master_df)
    with pytest.raises(Exception, match="unreadable"):
        failing_df = master_df.withColumn(
            "security_id", F.raise_error("unreadable").cast("string")
        )
        metered_load.load_prices_with_metrics(store, raw_prices_df, failing_df)

    metrics_df = store.read(metered_load.STAGE_METRICS)
    first_run_df = metrics_df.filter(F.col("job_run_id") == run_id)
    count_columns = ["input_records", "output_records", "dropped_records"]
    assert values(first_run_df, "stage_number", "stage_name", *count_columns) == [
        (1, "EXTRACT", 5, 5, 0),
        (2, "VALIDATE", 5, 4, 1),
        (3, "TRANSFORM", 4, 3, 1),
        (4, "LOAD", 3, 2, 1),
    ]
    for row in first_run_df.collect():
        assert row.records_per_second * row.duration_seconds == pytest.approx(
            row.input_records
        )
    [(stage, error)] = values(
        metrics_df.filter("status = 'FAILED'"), "stage_name", "error_message"
    )
    assert stage == "LOAD" and "unreadable" in error
    assert store.read(metered_load.LOADED_PRICES).count() == 2
