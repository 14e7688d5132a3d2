"""Read uploaded files as rows of ``file_path``, ``received_at`` and ``body``.

A landing area is either a folder of files laid out as ``zone/feed/yyyy/MM/dd/name`` or, if its
location ends in ``.parquet``, a table of arrival notifications that include the file contents.
Both are read through the same API, and one job handles any number of files. Rows from a folder
also have ``size`` and ``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.scratch import checkpoint
from equitide.sources.folders import Folder
from equitide.sources.literals import single_row_df
from equitide.sources.loose_files import file_content, is_reachable, list_files
from equitide.sources.tables import SCHEMAS

UPLOAD_SCHEMA = SCHEMAS["landing_files"]
UPLOAD_COLUMNS = ("file_path", "received_at", "body")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class HiddenUploadsError(RuntimeError):
    """A landing folder contains files that Spark skips, on a file system PyArrow cannot access."""


def raw_prefix(feed: str) -> str:
    return f"raw/{feed}/"


def read_uploads(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Read all uploads whose path starts with ``prefix``, regardless of file name or size.

    Raises ``HiddenUploadsError`` if only Spark can access the file system and it skips any files.
    """
    if location.endswith(".parquet"):
        notifications_df = spark.read.schema(UPLOAD_SCHEMA).parquet(location)
        return notifications_df.filter(F.col("file_path").startswith(prefix))
    root = Folder(spark, location)
    if not root.exists(""):
        raise FileNotFoundError(root.location)
    if is_reachable(root):
        return with_bodies(_list_uploads(spark.range(0, 1, 1, 1), root, prefix))
    if not (file_count := root.count_files(prefix)):
        return single_row_df(spark, UPLOAD_SCHEMA).limit(0)
    files_df = _read_files_under(spark.read, root, prefix)
    if (hidden_count := file_count - len(files_df.inputFiles())) > 0:
        raise HiddenUploadsError(
            f"{hidden_count} files in {root.location} are empty or start with _ or ."
        )
    return files_df


def stream_uploads(
    spark: SparkSession,
    location: str,
    prefix: str = "",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read uploads as a stream, like ``read_uploads``. Pass each batch through ``with_bodies``.

    For a folder, every micro-batch is a full listing; a job uses its processed-files log to find
    the new files. ``files_per_batch`` applies only when Spark's file source does the listing.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.endswith(".parquet"):
        notifications_df = reader.schema(UPLOAD_SCHEMA).parquet(
            location, recursiveFileLookup=True
        )
        return notifications_df.filter(F.col("file_path").startswith(prefix))
    root = Folder(spark, location)
    if is_reachable(root):
        trigger_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return _list_uploads(trigger_df, root, prefix)
    read_uploads(spark, location, prefix)
    # Raise maxFileAge so that backfilled files with old modification times are not skipped.
    return _read_files_under(reader.option("maxFileAge", "36500d"), root, prefix)


def with_bodies(uploads: DataFrame) -> DataFrame:
    """Checkpoint a file listing and add ``body``, which is read only for the files that need it."""
    if "body" in uploads.columns:
        return uploads
    content = file_content(uploads.schema["location"].metadata["root"], "file_path")
    return checkpoint(uploads).withColumn("body", content.cast("string"))


def _list_uploads(trigger_df: DataFrame, root: Folder, prefix: str) -> DataFrame:
    files_df = list_files(trigger_df, root, prefix).withColumnRenamed(
        "modified_at", "received_at"
    )
    location = F.concat(F.lit(f"{root.location}/"), "file_path")
    return files_df.select(
        "*", location.alias("location", metadata={"root": root.location})
    )


def _read_files_under(reader, root: Folder, prefix: str) -> DataFrame:
    files_df = reader.load(
        f"{root.location}/{prefix}",
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return files_df.select(
        F.substr("path", F.lit(len(root.location) + 2)).alias("file_path"),
        F.timestamp_add("MICROSECOND", F.unix_micros("modificationTime"), epoch).alias(
            "received_at"
        ),
        F.col("content").cast("string").alias("body"),
    )


def feed_files(uploads: DataFrame, feed: str) -> DataFrame:
    """Return one row per file in a feed's raw zone, deduplicating repeated notifications."""
    feed_df = uploads.filter(F.col("file_path").startswith(raw_prefix(feed)))
    return (
        feed_df
        if "location" in uploads.columns
        else feed_df.dropDuplicates(["file_path"])
    )
