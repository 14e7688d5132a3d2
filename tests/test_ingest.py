"""Tests for file validation and staging loads. The invalid uploads are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from equitide.ingest import marks, staging
from equitide.ingest.gate import DEAD_LETTERS, PRICE_VALIDATOR, STATEMENT_VALIDATOR
from equitide.quality.outputs import ALERTS
from equitide.sources.store import JOB_LOG
from tests.building import PRICE_HEADER, STATEMENT_HEADER, upload, values

TODAY = date(2024, 6, 1)
VALID_UPLOAD = upload("prices/good.csv", PRICE_HEADER, "AAA,2024-01-15,10,12,9,11,500")
LATER_UPLOAD = upload(
    "prices/later.csv",
    PRICE_HEADER,
    "AAA,2024-01-15,10,12,9,12,500",
    "AAA,2024-01-16,11,12,9,12,70",
)
INVALID_UPLOAD = upload(
    "prices/bad.csv",
    "\N{ZERO WIDTH NO-BREAK SPACE}" + PRICE_HEADER + "\r",
    "AAA,2024-01-15,-1,12,9,11,500",
    "BBB,2024-01-15,10,8,9,11,500",
    ",2024-01-15,10,12,9,11,500",
    "CCC,2025-12-31,10,12,9,11,500",
)


@pytest.fixture
def uploads(market_of):
    return lambda *files: market_of(landing_files=list(files))["landing_files"]


def test_price_validation_separates_errors_from_warnings(uploads):
    volatile_upload = upload(
        "prices/jumpy.csv",
        PRICE_HEADER,
        *[f"A,2024-01-15,1,99,1,{c},5" for c in (10, 15, 23)],
    )
    files_df = uploads(
        VALID_UPLOAD,
        INVALID_UPLOAD,
        volatile_upload,
        upload("prices/empty.csv"),
        upload("prices/head.csv", PRICE_HEADER),
    )
    results_df = PRICE_VALIDATOR.verdicts(files_df, TODAY)
    errors = [
        "CLOSE_OUTSIDE_RANGE",
        "FUTURE_DATE",
        "HIGH_BELOW_LOW",
        "NON_POSITIVE",
        "NULL_FIELD",
    ]
    assert values(results_df, *results_df.columns) == [
        ("raw/prices/bad.csv", 4, errors, 0, 0, False),
        ("raw/prices/empty.csv", 0, ["MISSING_COLUMNS"], 0, 0, False),
        ("raw/prices/good.csv", 1, [], 0, 0, True),
        ("raw/prices/head.csv", 0, [], 0, 0, True),
        ("raw/prices/jumpy.csv", 3, [], 2, 1, True),
    ]


def test_any_single_error_rejects_price_file(uploads):
    invalid_lines = {
        "NULL_FIELD": ",2024-01-16,10,12,9,11,500",
        "FUTURE_DATE": "BBB,2024-06-02,10,12,9,11,500",
        "OLD_DATE": "BBB,1899-01-16,10,12,9,11,500",
        "NON_POSITIVE": "BBB,2024-01-16,0,12,9,11,500",
        "CLOSE_OUTSIDE_RANGE": "BBB,2024-01-16,10,12,9,12.01,500",
    }
    files = [
        upload(f"prices/{code}", VALID_UPLOAD["body"], line)
        for code, line in invalid_lines.items()
    ]
    results_df = PRICE_VALIDATOR.verdicts(uploads(*files), TODAY)
    assert values(results_df, "file_path", "record_count", "errors", "is_valid") == [
        (f"raw/prices/{code}", 2, [code], False) for code in sorted(invalid_lines)
    ]


def test_future_date_error_clears_once_date_is_reached(uploads):
    files_df = uploads(INVALID_UPLOAD)
    value_errors = {"CLOSE_OUTSIDE_RANGE", "HIGH_BELOW_LOW", "NON_POSITIVE"}
    for day, date_errors in ((30, {"FUTURE_DATE"}), (31, set())):
        [errors] = values(
            PRICE_VALIDATOR.verdicts(files_df, date(2025, 12, day)), "errors"
        )
        assert set(errors) == {"NULL_FIELD", *value_errors, *date_errors}


def test_balanced_statements_pass_and_any_single_error_rejects_file(uploads):
    bad_keys = {
        "NULL_KEY": "B,2023-12-31,",
        "FUTURE_PERIOD": "B,2024-06-30,2024-07-20",
        "OLD_PERIOD": "B,1899-12-31,1900-01-20",
        "PUBLISHED_EARLY": "B,2023-12-31,2023-12-30",
    }
    amounts = "900,200,120,5000,3500,1500"
    valid_file = upload(
        "financials/sound", STATEMENT_HEADER, f"A,2023-12-31,2024-01-20,{amounts}"
    )
    files = [
        upload(f"financials/{c}", valid_file["body"], f"{k},{amounts}")
        for c, k in bad_keys.items()
    ]
    results_df = STATEMENT_VALIDATOR.verdicts(uploads(valid_file, *files), TODAY)
    assert values(results_df, *results_df.columns) == [
        *[
            (f"raw/financials/{code}", 2, [code], 0, 0, 0, 0, False)
            for code in sorted(bad_keys)
        ],
        ("raw/financials/sound", 1, [], 0, 0, 0, 0, True),
    ]


def test_balance_sheet_tolerance_is_plus_or_minus_one_percent_inclusive(uploads):
    lines = [
        f"A,2023-12-31,2024-01-20,1,1,1,100,{debt},40"
        for debt in (58.99, 59, 61, 61.01, "")
    ]
    results_df = STATEMENT_VALIDATOR.verdicts(
        uploads(upload("financials/f.csv", STATEMENT_HEADER, *lines)), TODAY
    )
    assert values(results_df, "imbalanced_rows", "duplicate_rows", "is_valid") == [
        (2, 4, True)
    ]


def test_invalid_file_is_quarantined_unchanged_and_alerted_once(store, uploads):
    files_df = uploads(VALID_UPLOAD, INVALID_UPLOAD, INVALID_UPLOAD)
    for expected_count in (2, 0):
        with store.transaction("gate") as run:
            assert PRICE_VALIDATOR.check(run, files_df, TODAY) == expected_count

    [(path, quarantine_path)] = values(
        store.read(DEAD_LETTERS), "file_path", "quarantine_path"
    )
    assert (
        Path(quarantine_path.removeprefix("file:")).read_bytes()
        == INVALID_UPLOAD["body"].encode()
    )
    assert (
        values(store.read(ALERTS), "subject") == [path] == [INVALID_UPLOAD["file_path"]]
    )
    assert values(
        PRICE_VALIDATOR.accepted(store.snapshot(), files_df), "file_path"
    ) == [VALID_UPLOAD["file_path"]]


def test_dead_letter_stores_file_body_when_quarantine_is_unreachable(
    store, uploads, monkeypatch
):
    monkeypatch.setattr("equitide.ingest.gate.is_reachable", lambda _: False)
    with store.transaction("gate") as run:
        PRICE_VALIDATOR.check(run, uploads(INVALID_UPLOAD), TODAY)
    assert values(store.read(DEAD_LETTERS), "body", "quarantine_path") == [
        (INVALID_UPLOAD["body"], None)
    ]
    assert "No copy can be written" in values(store.read(ALERTS), "message")[0]


def test_price_load_is_full_then_incremental_from_high_water_mark(store, uploads):
    table = staging.STAGED_PRICES
    batches = [
        ([VALID_UPLOAD, INVALID_UPLOAD], 1, 15),
        ([VALID_UPLOAD, LATER_UPLOAD], 1, 16),
        ([VALID_UPLOAD, LATER_UPLOAD], 0, 16),
    ]
    for files, expected_count, expected_day in batches:
        with store.job("nightly") as run:
            assert staging.load_prices(run, uploads(*files), TODAY) == expected_count
        assert marks.read_high_water_mark(store.snapshot(), table) == date(
            2024, 1, expected_day
        )

    assert values(store.read(table), "price_date", "source_file", "job_name") == [
        ("2024-01-15", VALID_UPLOAD["file_path"], "nightly"),
        ("2024-01-16", LATER_UPLOAD["file_path"], "nightly"),
    ]
    failed_df = store.read(staging.get_ledger_table(table)).filter("status = 'FAILED'")
    assert values(failed_df, "reasons") == [
        ["FUTURE_DATE", "NON_POSITIVE", "NULL_FIELD"]
    ]


def test_interrupted_load_keeps_high_water_mark_and_retries_without_duplicates(
    store, uploads
):
    files_df = uploads(LATER_UPLOAD)
    with pytest.raises(InterruptedError), store.job("nightly") as run:
        staging.load_prices(run, files_df, TODAY)
        raise InterruptedError
    assert marks.read_high_water_mark(store.snapshot(), staging.STAGED_PRICES) is None

    with store.job("nightly") as run:
        staging.load_prices(run, files_df, TODAY)
    assert store.read(staging.STAGED_PRICES).count() == 2


def test_hash_diff_detects_null_position_and_ignores_number_formatting(store, uploads):
    amounts = ["1,,2,100,10,10", "1.000,,2.0,100,10,10", "1,2,,100,60,40"]
    lines = [f"A,2023-12-31,2024-01-20,{amount_fields}" for amount_fields in amounts]
    with store.job("statements") as run:
        staging.load_financials(
            run, uploads(upload("financials/f.csv", STATEMENT_HEADER, *lines))
        )

    hashes = dict(
        values(store.read(staging.STAGED_FINANCIALS), "line_number", "hash_diff")
    )
    assert hashes[1] == hashes[2] != hashes[3]
    assert values(store.read(JOB_LOG), "counts.unbalanced_sheets") == [2]
