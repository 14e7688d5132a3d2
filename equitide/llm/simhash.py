"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

The index is distributed. Spark sorts the distinct fingerprints by Gray rank and splits them into
size-bounded pages. Each page is a subtree whose root stores the bits common to its codes. Page pairs
whose roots exceed the Hamming distance limit are pruned; the rest are searched with ``GrayIndex``.

To avoid comparing all page pairs, the index is built for several bit permutations. When split into
blocks, two fingerprints within distance ``d`` differ in at most ``d`` blocks, so some permutation
puts matching blocks first. Under it they share a prefix and fall in the same range of the Gray order.
A skewed prefix simply spans more pages. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.llm.batches import find_run_starts
from equitide.llm.components import connected_components, merge_roots
from equitide.llm.gray_index import GrayIndex
from equitide.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    with_row_key,
    row_key,
    written,
)
from equitide.scratch import checkpoint, checkpoint_and_count

SEED = 42
SHINGLE_BATCH_SIZE = 65_535
# Bit permutations are chosen so that at most this many random fingerprints share a prefix on average.
PREFIX_CROWD = 512

PAGE_SCHEMA = """bit_order int, page bigint, prefixes array<bigint>, mask bigint, pattern bigint,
    codes binary, fingerprints binary"""


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view("<i8")[0]


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null text and text with no words hash to zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (_compute_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _build_bit_permutations(
    num_fingerprints: int, max_distance: int
) -> tuple[list[Column], int]:
    """Return a column per bit permutation of ``fingerprint``, and the minimum prefix bit length."""
    for prefix_blocks in range(1, 5):
        num_blocks = max_distance + prefix_blocks
        prefix_bits = prefix_blocks * (64 // num_blocks)
        if num_fingerprints <= PREFIX_CROWD << prefix_bits:
            break
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]

    def permute(prefix: tuple[int, ...]) -> Column:
        parts, remaining_bits = [], 64
        for block in (
            *prefix,
            *(block for block in range(num_blocks) if block not in prefix),
        ):
            width = bounds[block + 1] - bounds[block]
            bits = F.shiftrightunsigned(
                F.shiftleft("fingerprint", bounds[block]), 64 - width
            )
            remaining_bits -= width
            parts.append(F.shiftleft(bits, remaining_bits))
        return reduce(lambda acc, part: acc.bitwiseOR(part), parts)

    return [
        permute(prefix) for prefix in combinations(range(num_blocks), prefix_blocks)
    ], prefix_bits


def with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``rank``, a sort key for the position of ``code`` in the reflected Gray code sequence."""
    ranked = codes.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", prefix_xor)
    return ranked.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(-(1 << 63))))


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int, prefix_bits: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted codes into pages, using each page's first code as its ID."""
    for batch in batches:
        bit_orders, codes, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        starts = sorted(
            {*find_run_starts(bit_orders).tolist(), *range(0, len(codes), page_size)}
        )
        for start, end in zip(starts, [*starts[1:], len(codes)]):
            page_codes = codes[start:end]
            ones = np.bitwise_and.reduce(page_codes)
            zeros = np.bitwise_and.reduce(~page_codes)
            yield pa.record_batch(
                {
                    "bit_order": bit_orders[start : start + 1],
                    "page": page_codes[:1],
                    "prefixes": [np.unique(page_codes[[0, -1]] >> (64 - prefix_bits))],
                    "mask": [ones | zeros],
                    "pattern": [ones],
                    "codes": [page_codes.tobytes()],
                    "fingerprints": [fingerprints[start:end].tobytes()],
                }
            )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair each page with itself and later same-prefix pages with roots within ``max_distance``."""
    prefix = F.explode("prefixes").alias("prefix")
    left = pages.select("bit_order", prefix, "page", "mask", "pattern")
    right = left.toDF(
        "bit_order", "prefix", "other_page", "other_mask", "other_pattern"
    )
    distance = F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    pairs = left.join(right, ["bit_order", "prefix"]).filter(
        F.col("page") <= F.col("other_page")
    )
    candidates = pairs.filter(distance <= max_distance)
    return candidates.select("bit_order", "page", "other_page").distinct()


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int, prefix_bits: int
) -> Iterator[pa.RecordBatch]:
    """Search each page pair, yielding a spanning forest instead of every matching pair."""
    prefix_mask = (1 << 64) - (1 << (64 - prefix_bits))
    for batch in batches:
        for pair in zip(*batch.columns):
            codes, nodes, probes, probe_nodes = (
                np.frombuffer(c.as_py(), np.uint64) for c in pair
            )
            nodes, inverse = np.unique(
                np.concatenate([nodes, probe_nodes]), return_inverse=True
            )
            nodes, roots = nodes.view(np.int64), np.arange(len(nodes))
            for probe_idx, code_idx in GrayIndex(codes).search(
                probes, max_distance, prefix_mask
            ):
                roots = merge_roots(
                    roots, inverse[len(codes) + probe_idx], inverse[code_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"one": nodes[non_roots], "other": nodes[roots[non_roots]]}
            )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, page_size: int = 10_000
) -> DataFrame:
    """Return edges that transitively connect ``fingerprint`` values within ``max_distance`` bits."""
    distinct, count = checkpoint_and_count(
        fingerprints.select("fingerprint").distinct()
    )
    permuted, prefix_bits = _build_bit_permutations(count, max_distance)
    codes = distinct.select(
        F.posexplode(F.array(permuted)).alias("bit_order", "code"), "fingerprint"
    )
    sorted_codes = with_gray_rank(codes).orderBy("bit_order", "rank").drop("rank")
    split_fn = partial(_split_into_pages, page_size=page_size, prefix_bits=prefix_bits)
    pages = written(sorted_codes.mapInArrow(split_fn, PAGE_SCHEMA), "gray-pages")

    leaves = pages.select("bit_order", "page", "codes", "fingerprints")
    probes = leaves.toDF("bit_order", "other_page", "probes", "probe_fingerprints")
    search_fn = partial(
        _search_pages, max_distance=max_distance, prefix_bits=prefix_bits
    )
    return (
        _find_candidate_page_pairs(pages, max_distance)
        .join(leaves, ["bit_order", "page"])
        .join(probes, ["bit_order", "other_page"])
        .select("codes", "fingerprints", "probes", "probe_fingerprints")
        .mapInArrow(search_fn, "one bigint, other bigint")
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ID, fingerprint and ``group`` (a representative fingerprint)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = checkpoint(documents.select(*row_key(), "doc_id", fingerprint_col))
    components = connected_components(link_fingerprints(rows, max_distance))
    joined = rows.join(components, F.col("fingerprint") == F.col("node"), "left")
    return joined.select(
        *rows.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def simhash_components(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. A component's
    ID is its smallest ``doc_id``, or null if it has none. Texts are not truncated. Null and empty
    texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    """
    rows = _group_near_duplicates(documents, shingle_words, max_distance)
    component_ids = checkpoint(
        rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return rows.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per ``simhash_components`` component.

    The row with the smallest ID is kept. Null IDs sort last, and a hash of the text breaks ties.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    rows = _group_near_duplicates(documents, shingle_words, max_distance)
    rows = checkpoint(rows.groupBy(*ROW_KEY, "doc_id", "group").count())
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    group_stats = rows.groupBy("group").agg(
        F.min(sort_key)["row_hash"].alias("first"), F.sum("count").alias("members")
    )
    duplicates = rows.join(
        checkpoint(group_stats.filter(F.col("members") > 1)), "group"
    )
    keep = F.col("row_hash") == F.col("first")
    dup_keys = duplicates.filter(~keep | (F.col("count") > 1)).select(
        *ROW_KEY, keep.alias("stays")
    )
    dup_keys = broadcast_if_small(dup_keys)

    deduped = with_row_key(documents).join(dup_keys, ROW_KEY, "left_anti")
    keep_keys = dup_keys.filter("stays")
    if not keep_keys.isEmpty():
        exact_duplicates = with_row_key(documents).join(keep_keys, ROW_KEY, "left_semi")
        deduped = deduped.unionByName(exact_duplicates.dropDuplicates(ROW_KEY))
    return deduped.select("document.*")
