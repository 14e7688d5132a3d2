"""Tests for streaming queries with restarts, late-arriving data and duplicate input."""

from __future__ import annotations

import os
from datetime import date
from itertools import count

import pytest

from equitide.ingest.gate import DEAD_LETTERS
from equitide.ingest.staging import CHECKED_FINANCIALS, CHECKED_PRICES
from equitide.sources.uploads import stream_uploads
from equitide.streaming import alarms, files, market
from equitide.streaming.runner import stream_table
from tests.building import (
    PRICE_HEADER,
    STATEMENT_HEADER,
    make_price_row,
    statement,
    upload,
    values,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a new source file and returns the table's stream."""
    file_ids = count()

    def write_batch(name: str, *rows: dict):
        # The underscore prefix hides the file from Spark until it is fully written and renamed.
        pending_path = tmp_path / name / "_unfinished"
        write_table(pending_path, name, list(rows))
        pending_path.rename(pending_path.with_name(f"{next(file_ids)}.parquet"))
        return stream_table(spark, name, str(tmp_path / name), files_per_batch=1)

    return write_batch


def test_file_is_processed_once_despite_duplicate_notifications(store, deliver):
    valid_file = upload("prices/good.csv", PRICE_HEADER, "A,2024-01-15,1,2,1,2,5")
    invalid_file = upload("prices/bad.csv", "made up: not a price file")
    filing = upload(
        "financials/f.csv", STATEMENT_HEADER, "A,2023-12-31,2024-01-20,1,1,1,2,1,1"
    )
    for notifications in (
        [valid_file, invalid_file],
        [invalid_file, valid_file, filing],
    ):
        stream_df = deliver("landing_files", *notifications)
        files.gate_stream(stream_df, store, date(2024, 6, 1)).awaitTermination()

    assert values(files.file_destinations(store.snapshot()), "feed", "destination") == [
        ("financials", "STAGING"),
        ("prices", "QUARANTINE"),
        ("prices", "STAGING"),
    ]
    for table in (CHECKED_PRICES, CHECKED_FINANCIALS, DEAD_LETTERS):
        assert store.read(table).count() == 1


def test_each_run_ingests_only_new_files_regardless_of_mtime(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    for day in (15, 16, None):
        if day:
            path = landing_dir / f"raw/prices/2024/01/{day}/desk.csv"
            path.parent.mkdir(parents=True)
            path.write_text(f"{PRICE_HEADER}\nA,2024-01-{day},1,2,1,2,5\n")
        if day == 16:
            os.utime(path, (10**9, 10**9))
        files.bookmark_stream(
            stream_uploads(spark, str(landing_dir)), store
        ).awaitTermination()

    staged = values(store.read(files.RAW_PRICES), "price_date", "run_number")
    assert staged == [("2024-01-15", 1), ("2024-01-16", 2)]


def test_empty_files_and_special_filenames_are_not_skipped(spark, store, tmp_path):
    prices_dir = tmp_path / "landing/raw/prices"
    names = ("_a.csv", ".b.csv", "c_10:30.csv")
    prices_dir.mkdir(parents=True)
    (prices_dir / "empty.csv").touch()
    for name in names:
        (prices_dir / name).write_text(f"{PRICE_HEADER}\nA,2024-01-15,1,2,1,2,5\n")
    for start_stream in (files.gate_stream, files.bookmark_stream):
        start_stream(
            stream_uploads(spark, str(tmp_path / "landing")), store
        ).awaitTermination()

    paths = sorted(f"raw/prices/{name}" for name in names)
    assert values(
        files.file_destinations(store.snapshot()), "file_path", "destination"
    ) == [
        *[(path, "STAGING") for path in sorted(paths)],
        ("raw/prices/empty.csv", "QUARANTINE"),
    ]
    assert values(store.read(files.RAW_PRICES), "source_file") == paths


def test_running_stream_processes_new_files(store, deliver):
    stream_df = deliver(
        "daily_prices", make_price_row("A", "2024-01-30", 100, row_id=1)
    )
    query = market.returns_stream(stream_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver("daily_prices", make_price_row("A", "2024-01-31", 110, row_id=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(market.LIVE_RETURNS), "return_1d_pct") == [None, 10]


def test_late_or_corrected_price_updates_subsequent_returns(store, deliver):
    first = [
        make_price_row("A", "2024-01-30", 100, row_id=1),
        make_price_row("A", "2024-02-01", 150, row_id=5),
    ]
    late = [
        make_price_row("A", "2024-01-31", 120, row_id=6),
        make_price_row("A", "2024-02-01", 1, row_id=4),
    ]
    for rows in (first, late, first):
        market.returns_stream(deliver("daily_prices", *rows), store).awaitTermination()

    assert store.snapshot().version == 2
    returns = values(
        store.read(market.LIVE_RETURNS), "price_date", "row_id", "return_1d_pct"
    )
    assert returns == [
        ("2024-01-30", 1, None),
        ("2024-01-31", 6, 20),
        ("2024-02-01", 5, 25),
    ]


def test_late_metrics_raise_and_clear_alarm_across_month_boundary(store, deliver):
    def make_cpu_row(observed_at: str, value: float) -> dict:
        return {
            "metric_name": "cpu_utilization",
            "resource_name": "main",
            "observed_at": observed_at,
            "metric_value": value,
        }

    def ingest_and_get_alarm_windows(*points: dict) -> list[str]:
        stream_df = alarms.resource_points(deliver("platform_metrics", *points))
        alarms.RESOURCE_ALARMS.stream(stream_df, store).awaitTermination()
        return values(
            alarms.RESOURCE_ALARMS.states(store.snapshot()).filter("in_alarm"),
            "window_start",
        )

    late_point = make_cpu_row("2024-05-31 23:59:59", 90)
    assert (
        ingest_and_get_alarm_windows(
            make_cpu_row("2024-05-31 23:50", 90), make_cpu_row("2024-06-01 00:00", 90)
        )
        == []
    )
    assert ingest_and_get_alarm_windows(late_point, late_point) == ["2024-06-01"]
    assert (
        ingest_and_get_alarm_windows(late_point, make_cpu_row("2024-05-31 23:55", 70))
        == []
    )


def test_query_alarms_require_two_breached_windows_and_job_alarms_one(store, deliver):
    def make_query_row(
        minute: int, status: str, duration_ms: int | None = None
    ) -> dict:
        timing = {
            "query_timestamp": f"2024-06-01 10:{minute:02}",
            "execution_time_ms": duration_ms,
        }
        return {"query_status": status, **timing}

    queries = [
        make_query_row(1, "FAILED"),
        make_query_row(14, "SUCCESS", 6_000),
        make_query_row(15, "TIMEOUT", 5_000),
    ]
    failed_job = {
        "job_name": "prices",
        "start_time": "2024-06-01 10:07",
        "status": "FAILED",
    }
    points_df = alarms.failure_points(
        deliver("query_audit_log", *queries),
        deliver("etl_job_metrics", failed_job, failed_job),
    )
    alarms.FAILURE_ALARMS.stream(points_df, store).awaitTermination()

    states_df = alarms.FAILURE_ALARMS.states(store.snapshot())
    columns = ("alarm_name", "window_start", "metric_value", "is_breach", "in_alarm")
    assert values(states_df, *columns) == [
        ("JOB_FAILURE", "2024-06-01 10:05:00", 1, True, True),
        ("QUERY_FAILURE_RATE", "2024-06-01 10:00:00", 50, True, False),
        ("QUERY_FAILURE_RATE", "2024-06-01 10:15:00", 100, True, True),
        ("QUERY_LATENCY", "2024-06-01 10:10:00", 6_000, True, False),
        ("QUERY_LATENCY", "2024-06-01 10:15:00", 5_000, False, False),
    ]
