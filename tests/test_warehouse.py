"""Tests for vault, dimension and fact tables under incremental loads, replays and reloads."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from equitide.research.analyst_functions import stock_screen
from equitide.sources.store import Table
from equitide.warehouse import dimensions, queries, reloads, upkeep
from equitide.warehouse.date_dimension import date_dimension
from tests.building import action, listing, make_price_row, statement, values
from tests.comparing import assert_same_rows


@pytest.fixture
def corrections(market_of):
    """Return five daily versions of a filing: original, corrected, reverted, duplicate and null."""
    versions = [
        statement(
            "A", "2023-12-31", "2024-01-20", revenue, load_timestamp=f"2024-02-0{day}"
        )
        for day, revenue in enumerate([100, 90, 100, 100, None], start=1)
    ]
    return market_of(quarterly_financials=versions)["quarterly_financials"]


def test_security_changes_preserve_surrogate_keys_and_are_idempotent(store, market_of):
    master_rows = [
        listing("A", "2022-01-01", sector="Oil & Gas"),
        listing("B", "2022-01-01", sector=None),
        listing("A", "2023-01-01", sector="Energy"),
        listing("B", "2023-01-01", sector=None),
        listing("0", "2023-01-01", sector="Banks"),
    ]
    market = market_of(security_master=master_rows)
    with store.transaction("build") as txn:
        dimensions.build_security_dimension(
            txn, market["security_master"].filter("row_id <= 2")
        )
    for _ in range(2):
        with store.transaction("apply") as txn:
            dimensions.apply_security_changes(txn, market.snapshots)

    assert store.snapshot().version == 2
    dimension_df = store.read(dimensions.DIM_SECURITY)
    assert values(
        dimension_df, "security_key", "security_id", "sector", "valid_to"
    ) == [
        (1, "A", "Oil & Gas", "2023-01-01"),
        (2, "B", None, None),
        (3, "0", "Banks", None),
        (4, "A", "Energy", None),
    ]
    assert_same_rows(dimension_df, dimensions.security_dimension(market.snapshots))


def test_date_dimension_handles_fiscal_years_and_holidays(market_of):
    dates_df = date_dimension(market_of()["daily_prices"])
    selected_df = dates_df.filter(
        F.col("date_key").cast("string").isin("2024-01-25", "2024-03-31", "2024-04-01")
    )
    assert dates_df.count() == 11_323
    assert values(
        selected_df, "date_key", "fiscal_year", "fiscal_quarter", "next_trading_day"
    ) == [
        ("2024-01-25", 2023, 4, "2024-01-29"),
        ("2024-03-31", 2023, 4, "2024-04-01"),
        ("2024-04-01", 2024, 1, "2024-04-02"),
    ]


def test_insert_new_is_idempotent(store, market_of):
    batch_df = market_of(
        daily_prices=[
            make_price_row("A", "2024-01-05", 1),
            make_price_row("A", "2024-01-05", 2),
        ]
    )["daily_prices"]
    for expected_count in (1, 0):
        with store.transaction("insert") as txn:
            assert reloads.insert_new(txn, batch_df) == expected_count
    assert values(store.read(reloads.FIRST_PRICES), "close_price") == [1]


def test_out_of_order_date_reloads_match_full_load(store, market_of):
    market = market_of(
        daily_prices=[
            make_price_row("A", f"2024-01-0{day}", day) for day in (1, 2, 3, 2)
        ]
    )
    prices_df = market["daily_prices"]
    for batch_filter in ("row_id >= 3", "row_id = 1", "row_id >= 3"):
        with store.transaction("reload") as txn:
            reloads.reload_dates(txn, prices_df, prices_df.filter(batch_filter))
    assert_same_rows(store.read(reloads.LATEST_PRICES), market.prices)


def test_clustered_table_prunes_partitions_and_has_sorted_files(store, sample):
    with store.transaction("cluster") as txn:
        txn.replace(upkeep.CLUSTERED_PRICES, sample["daily_prices"])

    march_df = txn.read_between(
        upkeep.CLUSTERED_PRICES, date(2023, 3, 1), date(2023, 3, 31)
    )
    files = march_df.inputFiles()
    assert files and all("month=2023-03-01" in path for path in files)
    for path in files:
        rows = pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        sort_keys = [(row["price_date"], row["security_id"] or "") for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_retention_archives_expired_rows_and_rewrites_only_boundary_partition(
    store, market_of
):
    days = ("2019-01-05", "2019-06-29", "2019-06-30", "2019-07-01", None)
    table = Table("presentation.bars", "price_date")
    with store.transaction("fill") as txn:
        txn.replace(
            table,
            market_of(daily_prices=[make_price_row("A", d, 1) for d in days])[
                "daily_prices"
            ],
        )
    files = set(store.read(table).inputFiles())

    for expected in (2, 0):
        with store.transaction("expire") as txn:
            assert (
                upkeep.expire(txn, table, "price_date", "5 YEARS", date(2024, 6, 30))
                == expected
            )
    assert values(store.read(table), "price_date") == [None, "2019-06-30", "2019-07-01"]
    assert values(store.read(Table("archive.presentation_bars")), "price_date") == list(
        days[:2]
    )
    assert len(files & set(store.read(table).inputFiles())) == 2


def test_compaction_rewrites_only_fragmented_partitions(store, market_of):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-02-01"]
    prices_df = market_of(daily_prices=[make_price_row("A", day, 1) for day in days])[
        "daily_prices"
    ]
    for row_id in range(1, 5):
        with store.transaction("append") as txn:
            txn.append(
                reloads.FIRST_PRICES, prices_df.filter(F.col("row_id") == row_id)
            )
    files_before = set(store.read(reloads.FIRST_PRICES).inputFiles())

    with store.transaction("compact") as txn:
        [table] = txn.tables()
        upkeep.compact(txn, table, max_writes=2)
    files_after = set(store.read(table).inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        2,
        1,
    )
    assert_same_rows(store.read(table), prices_df)


def test_retention_pruning_is_idempotent(store, market_of):
    policy = upkeep.Retention("presentation", "daily_prices", "price_date", "5 YEARS")
    days = ("2019-06-29", "2019-06-30", None)
    prices_df = market_of(daily_prices=[make_price_row("A", day, 1) for day in days])[
        "daily_prices"
    ]
    for reads_own_output, expired_count in ((False, 1), (True, 0), (False, 0)):
        input_df = store.read(policy.table) if reads_own_output else prices_df
        with store.transaction("prune") as txn:
            report_df = upkeep.prune(txn, input_df, policy, date(2024, 6, 30))
        assert values(report_df, "rows_kept", "rows_expired", "oldest_kept") == [
            (2, expired_count, "2019-06-30")
        ]
    assert values(store.read(policy.archive), "price_date") == ["2019-06-29"]


def test_table_sizes_include_empty_tables(spark, market_of):
    sizes_df = queries.table_sizes(
        spark, market_of(daily_prices=[make_price_row("A", None, 1)]).data_dir
    )
    assert values(sizes_df, "row_count", "file_count") == [(0, 1)] * 11 + [(1, 1)]


def test_table_sizes_match_files_on_disk(spark, sample, data_root):
    sizes = values(
        queries.table_sizes(spark, sample.data_dir),
        "table_name",
        "row_count",
        "total_bytes",
    )
    for name, row_count, total_bytes in sizes:
        path = data_root / "sf0.01" / f"{name}.parquet"
        assert (row_count, total_bytes) == (
            pq.read_metadata(path).num_rows,
            path.stat().st_size,
        )
