"""Tests for the store's atomic commits, snapshot isolation and partition-level writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from equitide.concurrency import map_concurrently
from equitide.scratch import CHECKPOINT_SETTING, create_scratch_dir, get_checkpoint_dir
from equitide.sources.store import JOB_LOG, ConflictError, Table
from tests.building import values

UNPARTITIONED_TABLE = Table("layer.plain")
MONTHLY = Table("layer.monthly", "day")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values_sql = ", ".join(
            f"(date({day!r}), {n})".replace("None", "NULL") for day, n in pairs
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS listed(day, n)")

    return make_df


@pytest.fixture
def filled(store, rows):
    with store.transaction("fill") as txn:
        txn.replace(
            MONTHLY,
            rows(("2024-01-05", 1), ("2024-02-05", 2), ("2024-02-20", 3), (None, 4)),
        )
    return store


def test_failed_job_commits_no_data_and_is_logged(filled, rows):
    with pytest.raises(ZeroDivisionError), filled.job("doomed") as txn:
        txn.replace(MONTHLY, rows(("2024-03-01", 9)))
        txn.append(UNPARTITIONED_TABLE, rows(("2024-03-01", 9)))
        assert values(filled.read(MONTHLY), "n") == [1, 2, 3, 4]
        raise ZeroDivisionError("halfway")

    assert values(filled.read(MONTHLY), "n") == [1, 2, 3, 4]
    assert not filled.snapshot().has(UNPARTITIONED_TABLE)
    log_entries = values(filled.read(JOB_LOG), "job_name", "status", "error_message")
    assert log_entries == [("doomed", "FAILED", "ZeroDivisionError: halfway")]
    assert len(filled.unused_folders(MONTHLY)) == 1


def test_overwriting_table_from_itself_preserves_earlier_snapshot(filled):
    snapshot_df = filled.read(MONTHLY)
    with filled.transaction("double") as txn:
        txn.replace(MONTHLY, txn.read(MONTHLY).withColumn("n", F.col("n") * 2))
    assert values(filled.read(MONTHLY), "n") == [2, 4, 6, 8]
    assert values(snapshot_df, "n") == [1, 2, 3, 4]


def test_replace_between_overwrites_only_range_and_preserves_other_partitions(
    filled, rows
):
    january = (date(2024, 1, 1), date(2024, 1, 31))
    files = filled.snapshot().read_between(MONTHLY, *january).inputFiles()
    with filled.transaction("reload") as txn:
        new_df = rows(("2024-02-25", 7), ("2024-04-01", 8), ("2024-01-06", 9))
        assert txn.replace_between(MONTHLY, new_df, date(2024, 2, 10), None) == 2

    assert values(filled.read(MONTHLY), "n") == [1, 2, 4, 7, 8]
    assert filled.snapshot().read_between(MONTHLY, *january).inputFiles() == files
    assert len(files) == 1 and "month=2024-01-01" in files[0]


def test_replace_between_clears_range_without_new_rows(filled, rows):
    with filled.transaction("reload") as txn:
        txn.replace_between(MONTHLY, rows(("2030-01-01", 0)), None, date(2024, 2, 5))
    assert values(filled.read(MONTHLY), "n") == [3, 4]


def test_upsert_replaces_by_key_including_null_partition(filled, rows):
    with filled.transaction("upsert") as txn:
        txn.upsert(
            MONTHLY, rows(("2024-02-05", 20), (None, 40), ("2024-05-01", 50)), ["day"]
        )
    assert values(filled.read(MONTHLY), "n") == [1, 3, 20, 40, 50]


@pytest.mark.parametrize(
    "table, parts",
    [
        (UNPARTITIONED_TABLE, 1),
        (Table("layer.daily", "day", "day"), 3),
        (Table("layer.yearly", "day", "year"), 2),
    ],
)
def test_upsert_works_across_partition_granularities(store, rows, table, parts):
    for batch in (
        [("2023-12-31", 1), ("2024-01-01", 2)],
        [("2024-01-01", 3), ("2024-01-02", 4)],
    ):
        with store.transaction("upsert") as txn:
            txn.upsert(table, rows(*batch), ["day"])
    assert values(store.read(table), "n") == [1, 3, 4]
    assert len(store.snapshot().writes_per_part(table)) == parts


def test_empty_append_creates_no_commit(filled, rows):
    with filled.transaction("idle") as txn:
        assert txn.append(MONTHLY, rows(("2024-01-01", 0)).filter("n > 0")) == 0
    assert filled.snapshot().version == 1


def test_append_rejects_schema_mismatch(filled, rows):
    with pytest.raises(ValueError, match="do not fit"), filled.transaction(
        "wrong"
    ) as txn:
        txn.append(MONTHLY, rows(("2024-01-01", 1.5)))


def test_concurrent_appends_all_commit_when_retried_on_conflict(spark, store, rows):
    def append_with_retry(value: int) -> None:
        try:
            with store.transaction("append") as txn:
                txn.append(UNPARTITIONED_TABLE, rows(("2024-01-01", value)))
        except ConflictError:
            append_with_retry(value)

    map_concurrently(spark, append_with_retry, range(6))
    assert values(store.read(UNPARTITIONED_TABLE), "n") == list(range(6))
    assert store.snapshot().version == 6


def test_commit_fails_when_input_is_modified_concurrently(filled, rows):
    with pytest.raises(ConflictError), filled.transaction("slow") as stale_txn:
        stale_txn.replace(UNPARTITIONED_TABLE, stale_txn.read(MONTHLY))
        with filled.transaction("quick") as concurrent_txn:
            concurrent_txn.append(MONTHLY, rows(("2024-01-06", 5)))
    assert not filled.snapshot().has(UNPARTITIONED_TABLE)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (
        Path(create_scratch_dir(spark, "test").removeprefix("file:")) for _ in range(2)
    )
    assert first != second and first.is_dir()
    assert first.parent == Path(get_checkpoint_dir(spark).removeprefix("file:"))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
