"""Exact substring deduplication: remove all copies of repeated text using sharded suffix arrays.

A *window* is a ``min_bytes``-byte substring of one text. Identical windows must be co-located, so
each is partitioned by its *anchor* (minimizer): its minimum n-gram hash, which depends only on its
content. Each anchor maps to a partition key, ``home``, identifying one text that contains it.
Adjacent windows with the same key are shuffled as one *segment* (keyed by ``stretch``), so copies of
a text are co-located without being split into overlapping fragments. A window with a unique anchor
cannot be a duplicate and is filtered out.

Identical segments are sent once, with a count. Each shard builds suffix and LCP arrays over its
segments by external induced sorting and scans them for repeated windows. A skewed key too large for
one shard, such as a passage found in a third of all texts, is repartitioned using progressively
longer anchors, up to the full window. The result is exact and independent of the sharding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from equitide.llm.batches import concat_bytes, sizes_to_offsets, find_run_starts
from equitide.llm.induced_sort import MAX_CAP, build_suffix_array
from equitide.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    with_row_key,
    let,
    row_key,
    written,
)
from equitide.llm.spill import Workspace
from equitide.scratch import checkpoint, create_scratch_dir

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WINDOW_BATCH_SIZE = 1 << 16
TEXT_BATCH_SIZE = 500
REPEATED = 3

KEY_SCHEMA = "row_hash bigint, id_hash bigint"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def _hash_ngrams(data: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position by repeatedly doubling the hashed length."""
    width = 8 if gram >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * HASH_MULTIPLIER
    )
    while width < gram:
        step = min(width, gram - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= HASH_MULTIPLIER
        hashes, width = combined, width + step
    return hashes.view(np.int64)


def _anchored_ranges(
    data: bytes, window: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield same-anchor window ranges: anchors, first and last offsets, and anchor-repeat flags."""
    for offset in range(0, len(data) - window + 1, WINDOW_BATCH_SIZE):
        min_hashes = hashes = _hash_ngrams(
            data[offset : offset + WINDOW_BATCH_SIZE + window - 1], gram
        )
        width = gram
        while width < window:
            step = min(width - gram + 1, window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = find_run_starts(min_hashes)
        run_ends = np.append(run_starts[1:], len(min_hashes)) - 1
        # If the minimum is unchanged after its n-gram slides out of the window, the hash repeats.
        is_evicted = hashes[: len(min_hashes)] == min_hashes
        is_evicted[run_ends] = False
        has_repeat = np.logical_or.reduceat(is_evicted, run_starts)
        yield min_hashes[run_starts], run_starts + offset, run_ends + offset, has_repeat


def _anchor_texts(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXT_BATCH_SIZE):
            texts = batch.slice(start, TEXT_BATCH_SIZE)
            per_text = [
                list(_anchored_ranges(data.as_py(), window, gram))
                for data in texts["data"]
            ]
            anchors, run_starts, run_ends, has_repeat = map(
                np.concatenate, zip(*(part for parts in per_text for part in parts))
            )
            ranges = pa.StructArray.from_arrays(
                [
                    anchors,
                    run_starts.astype(np.int32),
                    run_ends.astype(np.int32),
                    has_repeat,
                ],
                ["anchor", "first", "last", "twice"],
            )
            offsets = sizes_to_offsets(
                [sum(len(part[0]) for part in parts) for parts in per_text]
            )
            range_lists = pa.ListArray.from_arrays(offsets, ranges)
            yield texts.drop_columns("data").append_column("ranges", range_lists)


def _merge_adjacent(items: Column, is_adjacent, merge) -> Column:
    """Collapse each run of array items satisfying ``is_adjacent`` into ``merge(first, last)``."""

    def merge_runs(items: Column) -> Column:
        def is_boundary(left: Column, right: Column) -> Column:
            return ~F.coalesce(is_adjacent(left, right), F.lit(False))

        run_starts = F.filter(
            items, lambda item, i: is_boundary(F.get(items, i - 1), item)
        )
        run_ends = F.filter(
            items, lambda item, i: is_boundary(item, F.get(items, i + 1))
        )
        return F.zip_with(run_starts, run_ends, merge)

    return let(items, merge_runs)


def _find_candidate_segments(
    texts: DataFrame, window: int, gram: int, by_text: bool
) -> DataFrame:
    """Return ``ROW_KEY``, ``copies``, ``home``, ``offset`` and ``data`` of candidate duplicates."""
    schema = f"""{KEY_SCHEMA}, copies bigint,
        ranges array<struct<anchor: bigint, first: int, last: int, twice: boolean>>"""
    anchored = texts.mapInArrow(
        partial(_anchor_texts, window=window, gram=gram), schema
    )
    ranges = written(anchored, "anchors").select(*ROW_KEY, "copies", F.inline("ranges"))

    occurrences = F.sum(F.col("copies") + F.col("twice").cast("int"))
    partition_key = F.min("row_hash") if by_text else F.col("anchor")
    anchors = ranges.groupBy("anchor").agg(
        occurrences.alias("uses"), partition_key.alias("home")
    )
    candidates = ranges.join(
        checkpoint(anchors.filter(F.col("uses") > 1).drop("uses")), "anchor"
    )

    merged_ranges = _merge_adjacent(
        F.sort_array(F.col("routes")),
        lambda a, b: (a["home"] == b["home"]) & (a["last"] + 1 == b["first"]),
        lambda a, b: a.withField("last", b["last"]),
    )
    ranges_by_row = (
        candidates.groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("first", "last", "home")).alias("routes"))
        .select(*ROW_KEY, merged_ranges.alias("routes"))
    )
    joined = texts.join(
        broadcast_if_small(ranges_by_row, 48 * F.size("routes")), ROW_KEY
    )
    data = F.substring(
        "data", F.col("first") + 1, F.col("last") - F.col("first") + window
    )
    return joined.select(*ROW_KEY, "copies", "data", F.inline("routes")).select(
        *ROW_KEY, "copies", "home", F.col("first").alias("offset"), data.alias("data")
    )


def _mark_repeats(
    text: np.ndarray, weights: np.ndarray, window: int, workspace: Workspace
) -> None:
    """Set ``weights`` to ``REPEATED`` for identical windows whose total weight is at least two."""
    suffix_array, lcp = build_suffix_array(text, 257, window, workspace)

    def iter_window_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window start offsets in suffix order, with group IDs shared by identical windows."""
        last_group_id = -1
        for block in workspace.blocks(len(text)):
            group_ids = last_group_id + np.cumsum(lcp[block] < window)
            last_group_id = group_ids[-1]
            indices = weights.take(suffix_array[block]).nonzero()[0]
            yield suffix_array[block][indices], group_ids[indices]

    counts = workspace.zeros(len(text), np.uint8)
    for starts, group_ids in iter_window_groups():
        run_starts = find_run_starts(group_ids)
        totals = np.add.reduceat(weights.take(starts), run_starts, dtype=np.int64)
        counts[group_ids[run_starts]] = np.minimum(
            counts[group_ids[run_starts]] + totals, 2
        )
    for starts, group_ids in iter_window_groups():
        weights[starts[counts.take(group_ids) > 1]] = REPEATED


def _load_shard(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the segments' keys, offsets, concatenated text, and the window weight at each byte."""
    keys, sizes, parts = [], [], []
    for batch in batches:
        data, offsets = concat_bytes(batch["data"])
        part = workspace.zeros((2, len(data)), np.uint8)
        part[0] = data
        for start, end, copies in zip(
            offsets, offsets[1:], batch["copies"].to_pylist()
        ):
            part[1, start : end - window + 1] = min(copies, 2)
        # take() copies the keys, which would otherwise keep the whole batch in memory.
        keys.append(batch.select(ROW_KEY).take(np.arange(len(batch))))
        sizes.append(np.diff(offsets))
        parts.append(part)

    offsets, write_pos = sizes_to_offsets(np.concatenate(sizes)), 0
    text, weights = (
        workspace.zeros(offsets[-1] + 1, dtype) for dtype in (np.uint16, np.uint8)
    )
    for data, part_weights in parts:
        dest = slice(write_pos, write_pos := write_pos + len(data))
        np.add(data, np.uint16(1), out=text[dest])
        weights[dest] = part_weights
    return pa.concat_batches(keys), offsets, text, weights


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    shard_bytes: int
    memory_bytes: int
    spill_folder: str | None


def _find_shard_spans(
    batches: Iterator[pa.RecordBatch], config: _RepeatFinder
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range of each run of repeated windows in a shard's segments."""
    workspace = Workspace(config.spill_folder, config.memory_bytes)
    keys, offsets, text, weights = _load_shard(batches, config.window, workspace)
    pa.default_memory_pool().release_unused()
    _mark_repeats(text, weights, config.window, workspace)
    for block in workspace.blocks(len(text)):
        starts = np.flatnonzero(weights[block] == REPEATED) + block.start
        if len(starts):
            segment_ids = offsets.searchsorted(starts, "right") - 1
            run_starts = find_run_starts(starts + segment_ids - np.arange(len(starts)))
            run_ends = np.append(run_starts[1:], len(starts)) - 1
            starts = (starts - offsets[segment_ids]).astype(np.int32)
            spans = keys.take(segment_ids[run_starts]).append_column(
                "start", pa.array(starts[run_starts])
            )
            yield spans.append_column("end", pa.array(starts[run_ends] + config.window))


def _find_repeats_by_shard(
    segments: DataFrame, total_bytes: int, config: _RepeatFinder
) -> DataFrame:
    """Hash-partition distinct segments by ``home`` and find the repeated spans in each shard."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_shard_spans(batches, config)

    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = parallelism * math.ceil(
        max(total_bytes, 1) / config.shard_bytes / parallelism
    )
    return (
        segments.withColumn(
            "shard", F.pmod(F.xxhash64("home"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, f"{KEY_SCHEMA}, start int, end int")
    )


def _find_repeats(
    texts: DataFrame, config: _RepeatFinder, gram_sizes: list[int], by_text: bool
) -> DataFrame:
    """Return ``ROW_KEY``, ``start`` and ``end`` of repeats in ``data``, weighted by ``copies``."""
    segment_key = F.struct(*row_key("home", "data")).alias("stretch")
    segments = _find_candidate_segments(texts, config.window, gram_sizes[0], by_text)
    segments = written(
        segments.select("*", segment_key, F.length("data").alias("size")), "stretches"
    )
    deduped = segments.groupBy("home", "data").agg(F.sum("copies").alias("copies"))
    deduped = deduped.select(*row_key("home", "data"), "copies", "data", "home")

    sizes = (
        segments.select("home", "stretch", "size")
        .distinct()
        .groupBy("home")
        .sum("size")
    )
    is_skewed = (F.col("sum(size)") > config.shard_bytes) & F.lit(len(gram_sizes) > 1)
    metrics = Observation()
    totals = F.sum(F.when(~is_skewed, F.col("sum(size)"))), F.count_if(is_skewed)
    sizes = checkpoint(
        sizes.observe(metrics, totals[0].alias("bytes"), totals[1].alias("crowded"))
    )

    skewed_spans = None
    if metrics.get["crowded"]:
        skewed_keys = broadcast_if_small(sizes.filter(is_skewed).select("home"))
        skewed = deduped.join(skewed_keys, "home", "left_semi").drop("home")
        skewed_spans = _find_repeats(
            written(skewed, "crowds"), config, gram_sizes[1:], by_text=False
        )
        deduped = deduped.join(skewed_keys, "home", "left_anti")

    spans = _find_repeats_by_shard(deduped, metrics.get["bytes"] or 0, config)
    spans = spans if skewed_spans is None else spans.unionByName(skewed_spans)
    spans = spans.select(F.struct(*ROW_KEY).alias("stretch"), "start", "end")
    return segments.join(spans, "stretch").select(
        *ROW_KEY,
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")],
    )


def _mounted_scratch_folder(spark: SparkSession) -> str | None:
    """Create a shared scratch folder; return its path only if tasks can memory-map files there."""
    location = urlparse(create_scratch_dir(spark, "suffix-queues"))
    return location.path if location.scheme == "file" else None


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = 6 << 20,
    memory_bytes: int = 160 << 20,
    spill_folder: str | None = None,
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges of ``text`` covered by repeated windows.

    A window of ``min_bytes`` bytes is repeated if it also occurs at another position, in the same
    row or another. All occurrences are marked, so duplicate rows are covered in full. Texts are not
    truncated, and those that are null or shorter than a window have no spans. All rows are kept;
    IDs may be null or duplicated.

    Each task sorts about ``shard_bytes`` of text and keeps up to ``memory_bytes`` of arrays in
    memory. The rest spills to ``spill_folder``, by default a subfolder of the checkpoint folder. If
    that isn't on a mounted file system and no other is given, spilling is disabled and each task
    needs about 40 times ``shard_bytes`` of memory.
    """
    if not 0 < min_bytes <= MAX_CAP:
        raise ValueError(f"min_bytes must be from 1 to {MAX_CAP}")
    folder = spill_folder or _mounted_scratch_folder(documents.sparkSession)
    config = _RepeatFinder(min_bytes, shard_bytes, memory_bytes, folder)
    min_gram_size = math.ceil(min_bytes / 4)
    gram_sizes = sorted(
        {max(min_gram_size, min_bytes - slack) for slack in (min_bytes, 15, 0)}
    )

    texts = documents.filter(F.octet_length("text") >= min_bytes).select(
        *row_key(),
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary").alias("data"),
    )
    merged_spans = _merge_adjacent(
        F.sort_array(F.col("spans")),
        lambda a, b: b["start"] <= a["end"],
        lambda a, b: a.withField("end", b["end"]),
    )
    spans = (
        _find_repeats(texts, config, [min_gram_size, *gram_sizes], by_text=True)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(*ROW_KEY, merged_spans.alias("spans"))
    )
    joined = with_row_key(documents.drop("spans")).join(
        broadcast_if_small(spans, 40 * F.size("spans")), ROW_KEY, "left"
    )
    empty_spans = F.array().cast(SPANS_TYPE)
    return joined.select("document.*", F.coalesce("spans", empty_spans).alias("spans"))


def parts_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings outside the byte spans. They may contain partial UTF-8 characters."""

    def extract_parts(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )

    return let(F.coalesce(text, F.lit("")).cast("binary"), extract_parts)


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, **options
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Spans are expanded to UTF-8 character boundaries. Rows left with only whitespace are dropped.
    Rows without spans, including those with null or empty text, are returned unchanged.
    """
    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    text, spans = F.col("text"), F.col("spans")

    def align_spans(data: Column) -> Column:
        def align(offset: Column, step: int) -> Column:
            offsets = [offset + step * distance for distance in range(4)]
            is_continuation = [
                F.substring(data, i + 1, 1).between(b"\x80", b"\xbf") for i in offsets
            ]
            return F.coalesce(
                *[F.when(~flag, i) for flag, i in zip(is_continuation, offsets)], offset
            )

        return F.transform(
            spans,
            lambda span: F.struct(
                align(span["start"], -1).alias("start"),
                align(span["end"], 1).alias("end"),
            ),
        )

    cleaned = F.concat_ws(
        "", parts_outside_spans(text, let(text.cast("binary"), align_spans))
    )
    has_no_spans = F.size(spans) == 0
    return (
        find_repeated_spans(rows, min_bytes, **options)
        .filter(has_no_spans | cleaned.rlike(r"\S"))
        .select(
            F.col("document").withField(
                "text", F.when(has_no_spans, text).otherwise(cleaned)
            )
        )
        .toDF("document")
        .select("document.*")
    )
