"""Parquet tables with atomic commits.

Spark cannot merge into Parquet, and an overwrite deletes a folder before the new data exists.
Every write therefore goes to a new folder, and a versioned commit file lists the folders that make
up each table::

    <root>/_commits/0000000007.json
    <root>/presentation/fact_daily_prices/write=<id>/month=2024-01-01/*.parquet

A job that fails midway leaves uncommitted folders that readers never see. Nothing is overwritten
or deleted. A store supports one writer at a time: if two overlap, the later commit is rejected.

A stock split changes every monthly partition of its security. To avoid rewriting the whole table,
the new rows are appended with a small delete mask that hides the superseded rows (merge-on-read).
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equitide.functions.calendar import in_range
from equitide.operators.keys import broadcast_if_small, union_all, anti_join
from equitide.scratch import checkpoint, observe_row_count, create_scratch_dir
from equitide.sources.folders import Folder
from equitide.sources.literals import literal, single_row_df, utc_now

logger = logging.getLogger(__name__)

# The value Spark uses in the folder name when the partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The partition value used for an unpartitioned table.
UNPARTITIONED = ""
# Supported date partition granularities, and the ISO date prefix length that identifies a period.
PERIOD_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}

DATE_RANGE_SCHEMA = "security_id string, first_date date, last_date date"
# Rewrite a partition instead of masking it if it has this many writes or would retain too few rows.
MAX_WRITES_PER_PARTITION = 8
MIN_ROWS_SKIPPED = 100


class ConflictError(RuntimeError):
    """Another job committed while this one was running. Retry the job."""


@dataclass(frozen=True)
class Table:
    """A stored table, named ``layer.table``.

    ``split_by`` is the partition column and ``part`` its granularity: day, month or year. Any other
    ``part`` partitions by the raw column value. ``clustered_by`` sorts rows across all files.
    """

    name: str
    split_by: str | None = None
    part: str = "month"
    clustered_by: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        return self.name.replace(".", "/")

    def part_value(self) -> Column:
        if not self.split_by:
            return F.lit(UNPARTITIONED)
        if self.part not in PERIOD_PREFIX_LENGTHS:
            return F.col(self.split_by)
        day = F.col(self.split_by).cast("date")
        return day if self.part == "day" else F.trunc(day, self.part)

    def checkpoint_with_parts(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Checkpoint ``df`` and collect its partition values (none if it is empty) in one pass."""
        observation = Observation()
        checkpointed_df = checkpoint(
            df.observe(observation, self.part_labels().alias("labels"))
        )
        return checkpointed_df, set(observation.get["labels"])

    def part_labels(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values as strings."""
        # Wrap the value in a struct so that collect_set keeps nulls.
        values = F.collect_set(F.struct(self.part_value().alias("value")))["value"]
        return F.transform(
            values, lambda value: F.nvl(value.cast("string"), F.lit(NULL_PARTITION))
        )


JOB_LOG = Table("control.job_log")
JOB_LOG_SCHEMA = """
    job_name string, job_run_id string, start_time timestamp_ntz, end_time timestamp_ntz,
    status string, counts map<string, bigint>, error_message string"""


def _parse_partition_value(folder: str) -> str:
    """The part label in a folder name such as ``write=<id>/month=2024-01-01``."""
    return unquote(folder.partition("/")[2].partition("=")[2])


def _filter_by_date_ranges(
    df: DataFrame, date_col: str, ranges_df: DataFrame, range_count: int, how: str
) -> DataFrame:
    """Return the rows inside (``semi``) or outside (``anti``) their security's date ranges."""
    ranges_df = broadcast_if_small(
        ranges_df.toDF("_security", "_first", "_last"), range_count
    )
    is_in_range = F.col(date_col).between(F.col("_first"), F.col("_last"))
    return df.join(
        ranges_df, (F.col("security_id") == F.col("_security")) & is_in_range, how
    )


class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    def __init__(self, store: Store, version: int, entries: dict[str, dict]):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.entries = entries

    def has(self, table: Table) -> bool:
        return table.name in self.entries

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Pruned folders are never listed."""
        folders = self._folders(table)
        return self._read(
            table,
            [
                f
                for f in folders
                if partitions is None or _parse_partition_value(f) in partitions
            ],
        )

    def read_added_since(self, earlier: Snapshot, table: Table) -> DataFrame:
        """Read the rows that were written after the ``earlier`` snapshot."""
        return self._read(
            table, sorted(set(self._folders(table)) - set(earlier._folders(table)))
        )

    def read_files(self, table: Table) -> DataFrame:
        """Scan the table's files without applying delete masks, to identify which are new."""
        return self._scan(table, self._folders(table))

    def read_between(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read the rows dated ``start`` through ``end``, scanning only overlapping partitions."""
        df = self.read(table, self._parts_between(table, start, end))
        return df.filter(in_range(F.col(table.split_by).cast("date"), start, end))

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match ``df``: those in its partitions and date range."""
        date_col = F.col(table.split_by)
        partitions, start, end = df.agg(
            table.part_labels(), F.min(date_col), F.max(date_col)
        ).first()
        return self.read(table, partitions).filter(
            date_col.between(literal(start), literal(end))
        )

    def tables(self) -> list[Table]:
        """Return every table that has been written."""
        return [
            Table(name, entry["split_by"], entry["part"], tuple(entry["clustered_by"]))
            for name, entry in self.entries.items()
        ]

    def writes_per_part(self, table: Table) -> Counter[str]:
        """Count the separate writes that make up each partition of the table."""
        return Counter(map(_parse_partition_value, self._folders(table)))

    def state_of(self, *tables: Table) -> str:
        """Return a digest that changes whenever rows are written to or removed from the tables."""
        folders = [sorted(self._folders(table)) for table in tables]
        return hashlib.sha256(json.dumps(folders).encode()).hexdigest()

    def parts_changed_since(self, earlier: Snapshot, table: Table) -> set[str]:
        """Return the partitions that were written or removed after the ``earlier`` snapshot."""
        return set(
            map(
                _parse_partition_value,
                set(self._folders(table)) ^ set(earlier._folders(table)),
            )
        )

    def register_views(self) -> None:
        """Register each table as a temp view ``layer_table``, or ``table`` for presentation tables."""
        for table in self.tables():
            view = table.name.removeprefix("presentation.").replace(".", "_")
            self.read(table).createOrReplaceTempView(view)

    def _folders(self, table: Table) -> list[str]:
        return self.entries.get(table.name, {}).get("folders", [])

    def _masks(self, table: Table) -> dict[str, dict[str, int]]:
        """Map each folder with superseded rows to its delete masks and their date range counts."""
        return self.entries.get(table.name, {}).get("masks", {})

    def _path(self, table: Table, folder: str) -> str:
        return f"{self.store.root.location}/{table.folder}/{folder}"

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not self.has(table):
            raise LookupError(
                f"{table.name} has not been written to {self.store.root.location}"
            )
        schema = StructType.fromJson(self.entries[table.name]["schema"])
        if not folders:
            return single_row_df(self.spark, schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[self._path(table, f) for f in folders]
        )

    def _spans(self, table: Table, masks: Collection[str]) -> DataFrame:
        paths = [self._path(table, mask) for mask in masks]
        return self.spark.read.schema(DATE_RANGE_SCHEMA).parquet(*paths)

    def _read(self, table: Table, folders: Sequence[str]) -> DataFrame:
        masks = self._masks(table)
        folders_by_masks = defaultdict(list)
        for folder in folders:
            folders_by_masks[tuple(masks.get(folder, ()))].append(folder)

        def read_live_rows(group: list[str]) -> DataFrame:
            df = self._scan(table, group)
            group_masks = masks.get(group[0])
            if not group_masks:
                return df
            date_col = self.entries[table.name]["split_by"]
            return _filter_by_date_ranges(
                df,
                date_col,
                self._spans(table, group_masks),
                sum(group_masks.values()),
                "anti",
            )

        return (
            union_all(map(read_live_rows, folders_by_masks.values()))
            if folders_by_masks
            else self._scan(table, [])
        )

    def _parts_between(
        self, table: Table, start: date | None, end: date | None
    ) -> set[str]:
        prefix_len = PERIOD_PREFIX_LENGTHS[table.part]
        first, last = (
            str(day)[:prefix_len] for day in (start or date.min, end or date.max)
        )
        return {
            p for p in self.writes_per_part(table) if first <= p[:prefix_len] <= last
        }


class Transaction(Snapshot):
    """A snapshot that reads its own writes and publishes them in a single atomic commit."""

    def __init__(self, base: Snapshot, job_name: str):
        super().__init__(base.store, base.version, dict(base.entries))
        self.job_name = job_name
        self.run_id = uuid.uuid4().hex
        self.started_at = utc_now()
        self.counts: dict[str, int] = {}
        self._added: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def stamped(self, df: DataFrame, time_column: str = "recorded_at") -> DataFrame:
        """Add audit columns (job name, run ID and start time) that trace rows to their run."""
        audit_values = {
            "job_name": self.job_name,
            "run_id": self.run_id,
            time_column: self.started_at,
        }
        return df.withColumns(
            {name: literal(value) for name, value in audit_values.items()}
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(table, self._conformed(table, df))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        regroup: bool = True,
    ) -> int:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        ``regroup=False`` skips the rebalance: each task writes a file per table partition it holds.
        """
        if partitions is None:
            return self._write(table, df, self.writes_per_part(table), regroup=regroup)
        return self._write(
            table, self._conformed(table, df), partitions, regroup=regroup
        )

    def replace_spans(
        self,
        table: Table,
        df: DataFrame,
        ranges_df: DataFrame,
        change_counts: Mapping[str, int],
    ) -> int:
        """Overwrite each security's date range in ``ranges_df`` (DATE_RANGE_SCHEMA) with ``df``.

        ``change_counts`` gives the number of changed rows per partition; other partitions are left
        untouched. If at least a third of a partition is unchanged, its files are kept and masked.
        """
        mask = f"mask={uuid.uuid4().hex}"
        write_counts = self.writes_per_part(table)
        ranges_df, observation = observe_row_count(ranges_df)
        ranges_df.write.parquet(self._path(table, mask))
        ranges_df = self._spans(table, [mask])
        range_count = observation.get["rows"]

        partition_value = table.part_value().cast("string")
        to_mask = {
            partition
            for partition, row_count in self.read(table, change_counts)
            .groupBy(partition_value)
            .count()
            .collect()
            if row_count - change_counts[partition]
            >= max(row_count / 3, MIN_ROWS_SKIPPED)
            and write_counts[partition] < MAX_WRITES_PER_PARTITION
        }
        to_rewrite = (set(change_counts) & set(write_counts)) - to_mask
        df = self._conformed(table, df).filter(
            partition_value.isin(list(change_counts))
        )
        df = _filter_by_date_ranges(df, table.split_by, ranges_df, range_count, "semi")
        if to_rewrite:
            unchanged_df = _filter_by_date_ranges(
                self.read(table, to_rewrite),
                table.split_by,
                ranges_df,
                range_count,
                "anti",
            )
            unchanged_df = (
                unchanged_df.withColumn("_part", partition_value)
                .hint("rebalance", "_part")
                .drop("_part")
            )
            df = df.unionByName(unchanged_df)

        masked_folders = [
            folder
            for folder in self._folders(table)
            if _parse_partition_value(folder) in to_mask
        ]
        count = self._write(table, df, to_rewrite, regroup=False)
        with self._lock:
            masks = self._masks(table)
            new_masks = {
                folder: {**masks.get(folder, {}), mask: range_count}
                for folder in masked_folders
            }
            self.entries[table.name] = {
                **self.entries[table.name],
                "masks": {**masks, **new_masks},
            }
        return count

    def replace_between(
        self, table: Table, df: DataFrame, start: date | None, end: date | None
    ) -> int:
        """Overwrite only the rows dated ``start`` through ``end`` with those from ``df``."""
        is_replaced = in_range(F.col(table.split_by).cast("date"), start, end)
        df = self._conformed(table, df.filter(is_replaced))
        partitions = self._parts_between(table, start, end)
        if self.has(table):
            df = df.unionByName(self.read(table, partitions).filter(~is_replaced))
        return self._write(table, df, replacing=partitions, counting=is_replaced)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions.

        The keys must determine the partition, so that a row never moves between partitions.
        """
        if not self.has(table):
            self.replace(table, df)
            return
        df, partitions = table.checkpoint_with_parts(df)
        if partitions:
            unchanged_df = anti_join(self.read(table, partitions), df, keys)
            self.replace(table, unchanged_df.unionByName(df), partitions)

    def report(self, table: Table, summary_df: DataFrame) -> None:
        """Append a small summary with this run's audit columns, and log its rows."""
        self.append(table, self.stamped(summary_df))
        if logger.isEnabledFor(logging.INFO):
            for row in (
                self.written(table).select(*summary_df.columns).toLocalIterator()
            ):
                logger.info("%s: %s", table.name, row.asDict())

    def written(self, table: Table) -> DataFrame:
        """Read only the rows that this transaction has written to ``table``."""
        return self._read(table, self._added[table.name])

    def _conformed(self, table: Table, df: DataFrame) -> DataFrame:
        if table.name not in self.entries:
            return df
        schema = StructType.fromJson(self.entries[table.name]["schema"])
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        if mismatches := expected_dtypes ^ set(df.dtypes):
            raise ValueError(f"Rows do not fit {table.name}: {sorted(mismatches)}")
        return df.select(*schema.names)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[str] = (),
        counting: Column | None = None,
        regroup: bool = True,
    ) -> int:
        folders, count = self._write_files(table, df, counting, regroup)

        def merge_folders(current: list[str]) -> list[str]:
            return [
                folder
                for folder in current
                if _parse_partition_value(folder) not in replacing
            ] + folders

        entry = {
            "schema": df.schema.toNullable().jsonValue(),
            "split_by": table.split_by,
            "part": table.part,
            "clustered_by": list(table.clustered_by),
        }
        with self._lock:
            masks = {
                f: m
                for f, m in self._masks(table).items()
                if _parse_partition_value(f) not in replacing
            }
            entry.update(folders=merge_folders(self._folders(table)), masks=masks)
            self.entries[table.name] = entry
            self._added[table.name] = merge_folders(self._added.get(table.name, []))
            self.counts[table.name] = self.counts.get(table.name, 0) + count
        return count

    def _write_files(
        self, table: Table, df: DataFrame, counting: Column | None, regroup: bool
    ) -> tuple[list[str], int]:
        # Spark omits the partition column from the files, so it must not clash with a table column.
        partition_col = table.part
        while partition_col in map(str.lower, df.columns):
            partition_col += "_"
        partition_by = [partition_col] if table.split_by else []
        if partition_by:
            df = df.withColumn(partition_col, table.part_value())
        if table.clustered_by:
            df = df.repartitionByRange(*table.clustered_by)
        elif partition_by and regroup:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            df = df.hint("rebalance", partition_col)
        df, observation = observe_row_count(df, counting)
        if table.clustered_by:
            df = df.sortWithinPartitions(*partition_by, *table.clustered_by)

        root = self.store.root
        write_dir = f"write={uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(
            self._path(table, write_dir), compression="zstd"
        )
        count = observation.get["rows"]
        if not partition_by:
            return [write_dir] if count else [], count
        subfolders = root.names(f"{table.folder}/{write_dir}", f"{partition_col}=")
        return [f"{write_dir}/{subfolder}" for subfolder in subfolders], count


class Store:
    """A warehouse directory containing tables, their commits and the job log."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        # Versions are contiguous, so an exponential search finds the latest without listing files.
        version, step = 0, 1
        while step:
            found = self.root.exists(self._commit_file(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        entries = (
            json.loads(self.root.read_text(self._commit_file(version)))
            if version
            else {}
        )
        return Snapshot(self, version, entries)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, job_name: str) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit, or none of them if it raises."""
        base = self.snapshot()
        txn = Transaction(base, job_name)
        yield txn
        if txn.entries != base.entries:
            self._commit(txn)

    @contextmanager
    def job(self, job_name: str) -> Iterator[Transaction]:
        """Open a transaction that also records its status and ``counts`` in the job log."""
        txn = Transaction(self.snapshot(), job_name)
        try:
            yield txn
            txn.append(JOB_LOG, self._log_entry(txn, "SUCCESS"))
            self._commit(txn)
        except Exception as error:
            entry_df = self._log_entry(
                txn, "FAILED", f"{type(error).__name__}: {error}"
            )
            with self.transaction(job_name) as log_txn:
                log_txn.append(JOB_LOG, entry_df)
            raise

    def unused_folders(self, table: Table) -> list[str]:
        """List folders that the latest commit does not reference, for a lifecycle policy to expire.

        A recent folder may belong to a job that is still running, so expire them by age.
        """
        latest = self.snapshot()
        referenced = {folder.partition("/")[0] for folder in latest._folders(table)}
        existing = self.root.names(table.folder, "write=") + self.root.names(
            table.folder, "mask="
        )
        unused = set(existing).difference(referenced, *latest._masks(table).values())
        return [
            f"{self.root.location}/{table.folder}/{name}" for name in sorted(unused)
        ]

    def _log_entry(
        self, txn: Transaction, status: str, error: str | None = None
    ) -> DataFrame:
        return single_row_df(
            self.spark,
            JOB_LOG_SCHEMA,
            job_name=txn.job_name,
            job_run_id=txn.run_id,
            start_time=txn.started_at,
            end_time=utc_now(),
            status=status,
            counts=txn.counts,
            error_message=error,
        )

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"_commits/{version:010d}.json"

    def _commit(self, txn: Transaction) -> None:
        temp_path = f"_drafts/{uuid.uuid4().hex}.json"
        commit_path = self._commit_file(txn.version + 1)
        self.root.write_text(temp_path, json.dumps(txn.entries))
        if not self.root.rename_if_free(temp_path, commit_path):
            if self.root.exists(commit_path):
                raise ConflictError(
                    f"{self.root.location} changed during {txn.job_name}"
                )
            raise OSError(f"Cannot commit to {self.root.location}")
        logger.info("%s committed %s", txn.job_name, txn.counts)
