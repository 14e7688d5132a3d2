"""Test all feeds on one store over several runs, using synthetic valid and invalid uploads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pytest

from equitide.concurrency import run_concurrently
from equitide.plans import daily_run, serving
from equitide.research.analyst_functions import index_constituents_as_of
from equitide.sources.store import JOB_LOG, Snapshot, Store
from equitide.sources.tables import InputTables
from equitide.warehouse.dimensions import DIM_INDEX_CONSTITUENTS
from equitide.warehouse.macro_fact import MACRO_FACT
from equitide.warehouse.stored_market import StoredMarket
from tests.building import (
    PRICE_HEADER,
    listing,
    make_price_row,
    statement,
    upload,
    values,
    write_table,
    write_tables,
)

TODAY = date(2024, 7, 31)
ACTIONS = "security_id,action_type,ex_date,adjustment_factor"
FLOWS = "security_id,flow_date,fii_buy,fii_sell"
CONSTITUENTS_HEADER = "index_name,security_id,effective_date,exit_date"
MACRO_HEADER = "indicator_name,indicator_date,value"
METRICS_HEADER = (
    "security_id,reporting_period_end,publication_date,metric_name,metric_value"
)

HISTORY = {
    "security_master": [listing("A", sector="Energy"), listing("B")],
    "daily_prices": [
        make_price_row("A", "2024-06-03", 100),
        make_price_row("B", "2024-05-02", 10),
        make_price_row("B", "2024-06-03", 11),
    ],
    "quarterly_financials": [statement("A", "2023-12-31", "2024-02-01", 10)],
    "institutional_flows": [
        {"security_id": "A", "flow_date": "2024-06-03", "fii_buy_value": 50}
    ],
    "index_constituents": [
        {
            "index_name": "APEX",
            "security_id": "A",
            "effective_date": "2020-01-01",
            "weight": 1,
        }
    ],
    "macro_indicators": [
        {
            "indicator_name": "CPI",
            "indicator_date": "2024-05-01",
            "publication_date": "2024-06-12",
            "indicator_value": 4,
            "unit": "percent",
        }
    ],
}
FIRST_UPLOADS = [
    upload("prices/good.csv", PRICE_HEADER, "A,2024-07-01,60,60,60,60,5"),
    upload("prices/bad.csv", PRICE_HEADER, "A,2024-07-02,-1,-1,-1,-1,5"),
    upload(
        "flows/a.csv", FLOWS, "A,2024-06-03,9,2", "A,2024-06-03,8,5", ",2024-06-03,1,1"
    ),
    upload(
        "index_constituents/a.csv",
        CONSTITUENTS_HEADER,
        "APEX,B,2024-01-01,",
        "APEX,NOBODY,2024-01-01,",
    ),
    upload("macro/a.csv", MACRO_HEADER, "CPI,2024-05-01,5", "CPI,2024-06-01,"),
    upload("macro/cut.json", '[{"page": 1}, [{"date"'),
    upload(
        "financials_long/a.csv",
        METRICS_HEADER,
        "A,2023-12-31,2024-02-01,revenue,99",
        "A,2024-03-31,2024-05-01,revenue,20",
        "A,1980-03-31,2024-05-01,revenue,7",
    ),
    upload("weather/a.csv", "rain"),
]
LATER_UPLOADS = [
    upload(
        "corporate_actions/a.csv",
        ACTIONS,
        "A,SPLIT,2024-06-10,0.5",
        "A,SPLIT,2024-06-10,0.25",
    ),
    upload(
        "corporate_actions/b.csv",
        ACTIONS,
        "A,SPLIT,2024-06-10,0",
        received_at="2024-07-09",
    ),
    upload("flows/b.csv", FLOWS, "B,2024-07-01,3,1"),
    upload(
        "index_constituents/b.csv", CONSTITUENTS_HEADER, "APEX,A,2022-01-01,2023-01-01"
    ),
    upload("macro/b.csv", MACRO_HEADER, "CPI,2024-05-01,6", received_at="2024-06-20"),
    upload(
        "financials_long/b.csv",
        METRICS_HEADER,
        "A,2024-03-31,2024-05-01,ebitda,4",
        received_at="2024-06-20",
    ),
]


@dataclass(frozen=True)
class RunSnapshots:
    """Store snapshots after an initial run, an incremental run, a no-op run and a full rebuild."""

    data_dir: str
    first: Snapshot
    second: Snapshot
    idle: Snapshot
    rebuilt: Snapshot


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> RunSnapshots:
    base_dir = tmp_path_factory.mktemp("daily")
    data_dir = write_tables(base_dir / "data", HISTORY)
    write_table(base_dir / "first.parquet", "landing_files", FIRST_UPLOADS)
    write_table(
        base_dir / "all.parquet", "landing_files", FIRST_UPLOADS + LATER_UPLOADS
    )

    def run_pipeline(store_name: str, landing_name: str) -> Snapshot:
        store = Store(spark, str(base_dir / store_name))
        landing_path = f"{base_dir}/{landing_name}.parquet"
        daily_run.run_warehouse(
            store, InputTables(spark, data_dir), landing_path, TODAY
        )
        return store.snapshot()

    incremental_snapshots, rebuilt_snapshot = run_concurrently(
        spark,
        lambda: [
            run_pipeline("stepwise", landing_name)
            for landing_name in ("first", "all", "all")
        ],
        lambda: run_pipeline("rebuilt", "all"),
    )
    return RunSnapshots(data_dir, *incremental_snapshots, rebuilt_snapshot)


def test_run_without_new_data_writes_only_job_log(runs):
    changed_tables = [
        t
        for t in runs.idle.tables()
        if runs.idle.state_of(t) != runs.second.state_of(t)
    ]
    assert changed_tables == [JOB_LOG]


def test_every_file_is_registered_exactly_once(runs):
    registry_df = runs.idle.read(daily_run.FILE_REGISTRY)
    expected_paths = sorted(file["file_path"] for file in FIRST_UPLOADS + LATER_UPLOADS)
    assert values(registry_df, "file_path") == expected_paths
    assert values(
        registry_df.filter("status != 'PROCESSED'"), "file_path", "status"
    ) == [
        ("raw/macro/cut.json", "FAILED"),
        ("raw/prices/bad.csv", "QUARANTINED"),
        ("raw/weather/a.csv", "IGNORED"),
    ]


def test_late_arriving_revision_is_inserted_in_release_order(runs):
    columns = ("release_number", "indicator_value", "superseded_on", "unit")
    assert values(runs.idle.read(MACRO_FACT), *columns) == [
        (1, 4, "2024-06-20", "percent"),
        (2, 6, "2024-07-01", "percent"),
        (3, 5, None, "percent"),
    ]


def test_backdated_exit_closes_open_membership_in_dimension_and_lookups(runs):
    memberships_df = runs.idle.read(DIM_INDEX_CONSTITUENTS)
    assert values(
        memberships_df, "security_id", "effective_date", "exit_date", "weight"
    ) == [
        ("A", "2020-01-01", "2023-01-01", 1),
        ("B", "2024-01-01", None, None),
    ]
    constituents_df = index_constituents_as_of(
        StoredMarket(runs.idle, runs.data_dir), "APEX", TODAY
    )
    assert values(constituents_df, "security_id") == ["B"]


def test_sql_lookups_read_from_published_tables(spark, runs):
    serving.register_all(runs.idle)
    factsheet_df = spark.sql(
        "SELECT * FROM member_factsheet('APEX', DATE '2024-07-31')"
    )
    columns = ("security_id", "roe_pct", "return_1d_pct", "sector_return_1d_pct")
    assert values(factsheet_df, *columns) == [("B", None, 10, 10)]
    assert all("/presentation/" in path for path in factsheet_df.inputFiles())

    extract_rows = spark.sql(
        "SELECT * FROM returns_extract('A', DATE '2024-07-31', 60)"
    ).collect()
    assert [(row.recency, row.close_price) for row in extract_rows] == [
        (1, 60),
        (2, 50),
    ]
