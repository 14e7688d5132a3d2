"""Read large CSV files from a landing directory with Spark's reader, splitting each across tasks."""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitide.scratch import checkpoint
from equitide.sources.folders import url_decode_path

LARGE_FILE_SETTING = "spark.equitide.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 4 << 20

# Matches paths that Spark does not treat as hidden files, glob patterns or compressed files.
PLAIN_PATH_PATTERN = r"\A[^*?\[\]{}\\]*/[^_./:*?\[\]{}\\][^/:*?\[\]{}\\]*\.csv\z"


def _file_position_columns() -> list[Column]:
    block_start = F.col("_metadata.file_block_start").alias("block")
    path = url_decode_path("_metadata.file_path").alias("location")
    return [path, block_start, F.monotonically_increasing_id().alias("ordinal")]


def splittable_files(files: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Return the paths of large files with one complete record per line, grouped by header."""
    if "location" not in files.columns:
        return {}
    spark = files.sparkSession
    size_threshold = int(
        spark.conf.get(LARGE_FILE_SETTING, str(DEFAULT_LARGE_FILE_BYTES))
    )
    large_files = files.filter(
        (F.col("size") > size_threshold) & F.col("location").rlike(PLAIN_PATH_PATTERN)
    )
    if not (paths := large_files.agg(F.collect_list("location")).first()[0]):
        return {}

    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Spark's CSV reader would also treat a lone CR as a line break and skip whitespace-only lines.
    is_record = (quote_count % 2 == 0) & ~line.rlike(r"\r(?!\z)|\A[^\S\r]+\r?\z")
    splittable = (
        spark.read.text(paths, lineSep="\n")
        .select(*_file_position_columns(), line)
        .groupBy("location")
        .agg(
            F.min_by(line, F.struct("block", "ordinal")).alias("header"),
            (F.bool_and(is_record) & (F.count_if(line.rlike(r"\S")) > 1)).alias(
                "is_splittable"
            ),
        )
        .filter(F.col("is_splittable") & F.col("header").rlike(r"\S"))
    )
    paths_by_header = defaultdict(list)
    for path, header, _ in splittable.toLocalIterator():
        paths_by_header[tuple(next(csv.reader([header])))].append(path)
    return paths_by_header


def read_cells(
    spark: SparkSession,
    paths: list[str],
    num_columns: int,
    column_indices: list[int | None],
) -> DataFrame:
    """Read each data row's ``location``, ``index`` and the ``cells`` at ``column_indices``."""
    schema = ", ".join(f"c{i} string" for i in range(num_columns))
    cells = F.array(
        [F.lit(None).cast("string") if i is None else f"c{i}" for i in column_indices]
    )
    df = spark.read.csv(
        paths, schema, header=True, escape='"', maxColumns=num_columns + 20_480
    )
    df = checkpoint(df.select(*_file_position_columns(), cells.alias("cells")))

    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("location").orderBy("block")
    )
    offsets = df.groupBy("location", "block").agg(
        (running_count - F.max("ordinal")).alias("shift")
    )
    row_index = (F.col("ordinal") + F.col("shift") - 1).cast("int").alias("index")
    return df.join(checkpoint(offsets), ["location", "block"]).select(
        "location", row_index, "cells"
    )
