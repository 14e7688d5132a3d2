"""Tests that invoke the CLI the way a scheduler would."""

from __future__ import annotations

import pytest

from equitide import cli
from equitide.concurrency import map_concurrently
from equitide.jobs import JOBS
from equitide.sources.tables import SCHEMAS
from equitide.warehouse.reloads import FIRST_PRICES
from tests.building import (
    PRICE_HEADER,
    listing,
    make_price_row,
    statement,
    values,
    write_table,
)


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.fixture
def data(tmp_path) -> str:
    tables = {
        "security_master": [listing("A")],
        "daily_prices": [
            make_price_row(
                "A", f"2024-01-0{day}", day, load_timestamp=f"2024-01-0{day} 18:00"
            )
            for day in (1, 2, 3)
        ],
        "quarterly_financials": [statement("A", "2023-12-31", "2024-01-20", 100)],
    }
    for name in SCHEMAS:
        write_table(
            tmp_path / "data" / f"{name}.parquet" / "0.parquet",
            name,
            tables.get(name, []),
        )
    return str(tmp_path / "data")


def test_every_job_runs(spark, data, tmp_path):
    path = tmp_path / "landing/raw/prices/2024/01/04/desk.csv"
    path.parent.mkdir(parents=True)
    path.write_text(f"{PRICE_HEADER}\nA,2024-01-04,4,4,4,4,5\n")

    job_chains = [
        (
            "build_dimensions",
            "apply_security_changes",
            "load_price_fact",
            "load_statement_fact",
        ),
        ("merge_vaults", "build_dimensions", "load_flow_fact", "compact_tables"),
        ("refresh_adjustments", "readjust_prices"),
    ]
    job_chains += [
        (name,) for name in JOBS if not any(name in chain for chain in job_chains)
    ]

    def run_chain(job_names: tuple[str, ...]) -> None:
        location_args = [
            "--store",
            str(tmp_path / job_names[0]),
            "--data",
            data,
            "--landing",
            str(tmp_path / "landing"),
        ]
        for name in job_names:
            cli.main(["job", name, *location_args, "--as-of", "2024-06-30"])

    map_concurrently(spark, run_chain, job_chains)


def test_job_ingests_only_records_loaded_within_date_range(store, data):
    location_args = ["--store", store.root.location, "--data", data]
    cli.main(
        [
            "job",
            "insert_new_prices",
            *location_args,
            "--start",
            "2024-01-02",
            "--end",
            "2024-01-02",
        ]
    )
    assert values(store.read(FIRST_PRICES), "close_price") == [2]


def test_error_message_names_missing_location(store, capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "stage_flows", "--store", store.root.location])
    assert "needs the landing location" in capsys.readouterr().err


def test_list_command_prints_names_and_descriptions(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert (
        "refresh_views" in output and "The twenty best six-month performers" in output
    )
