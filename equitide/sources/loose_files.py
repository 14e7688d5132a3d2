"""List, read and write individual files on the executors.

Spark's built-in sources skip empty files and names that start with ``_`` or ``.``, cannot open
names containing a colon, and generate their own output file names, so these functions use PyArrow.
Task functions are nested and self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.sources.folders import Folder

# A single task lists directories until this many are pending, then the rest are listed in parallel.
PARALLEL_LISTING_THRESHOLD = 64
BYTES_PER_BATCH = 16 << 20


def _make_filesystem_resolver() -> Callable[[str], tuple[fs.FileSystem, str]]:
    def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
        if location.startswith("file:"):
            return fs.LocalFileSystem(), location.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))

    return resolve_filesystem


def is_reachable(folder: Folder) -> bool:
    """Return whether PyArrow can access the folder's file system."""
    try:
        _make_filesystem_resolver()(folder.location)
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(trigger_df: DataFrame, root: Folder, prefix: str) -> DataFrame:
    """List each file's ``file_path``, ``modified_at`` and ``size``, once per ``trigger_df`` row.

    Only Hadoop's sidecar checksum files are excluded.
    """
    location = root.location
    resolve_filesystem = _make_filesystem_resolver()

    def walk(
        batches: Iterator[pa.RecordBatch], max_pending: float
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(location)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            folders = batch.filter(batch["size"].is_null())["file_path"].to_pylist()
            while 0 < len(folders) < max_pending:
                folder = f"{root_path}/{folders.pop(0)}".rstrip("/")
                selector = fs.FileSelector(folder, allow_not_found=True)
                entries = {
                    e.path[len(root_path) + 1 :]: e
                    for e in filesystem.get_file_info(selector)
                }
                checksums = {f".{entry.base_name}.crc" for entry in entries.values()}
                folders += [
                    path
                    for path, e in entries.items()
                    if e.type == fs.FileType.Directory
                ]
                files = [
                    {
                        "file_path": path,
                        "modified_at": entry.mtime_ns // 1000,
                        "size": entry.size,
                    }
                    for path, entry in entries.items()
                    if entry.is_file and entry.base_name not in checksums
                ]
                yield pa.RecordBatch.from_pylist(files, batch.schema)
            pending_folders = [{"file_path": path} for path in folders]
            yield pa.RecordBatch.from_pylist(pending_folders, batch.schema)

    schema = "file_path string, modified_at timestamp_ntz, size bigint"
    seed_df = trigger_df.select(
        F.lit(prefix).alias("file_path"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("long").alias("size"),
    )
    partial_df = seed_df.mapInArrow(
        lambda batches: walk(batches, PARALLEL_LISTING_THRESHOLD), schema
    )
    distributed_df = partial_df.repartition(
        trigger_df.sparkSession.sparkContext.defaultParallelism
    )
    return distributed_df.mapInArrow(
        lambda batches: walk(batches, float("inf")), schema
    )


def file_content(root_location: str, file_path: Column | str) -> Column:
    """Return the bytes of a file under ``root_location``, read only for rows that are evaluated."""
    resolve_filesystem = _make_filesystem_resolver()

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root_path = resolve_filesystem(root_location)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for path in paths.to_pylist():
                if buffered_bytes > BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with filesystem.open_input_stream(
                    f"{root_path}/{path}", compression=None
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    return read_files(file_path)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``body`` byte for byte to ``folder/file_path``. Retries are idempotent."""
    location = Folder(files_df.sparkSession, folder).location
    resolve_filesystem = _make_filesystem_resolver()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(location)
        for batch in batches:
            for name, body in zip(
                batch["file_path"].to_pylist(), batch["body"].to_pylist()
            ):
                if ".." in name.split("/"):
                    raise ValueError(f"{name} would lie outside {location}")
                path = f"{root_path}/{name}"
                filesystem.create_dir(path.rpartition("/")[0])
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(body)
            yield batch.select(["file_path"])

    contents_df = files_df.select("file_path", F.col("body").cast("binary"))
    contents_df.mapInArrow(write_batches, "file_path string").write.save(
        format="noop", mode="append"
    )
