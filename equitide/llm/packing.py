"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split into chunks only if it exceeds the sequence length (Ding et al., 2024). Two
chunks conflict if they share a source or a duplicate cluster. Chunks are hash-partitioned into
shards of bounded size, which spreads a hot source or cluster evenly, and each shard is packed
independently. Packing shuffles only chunk metadata, never texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.llm.rows import ROW_KEY, row_key
from equitide.llm.vocabulary import Tokenizer
from equitide.scratch import checkpoint_and_count

PIECE_ORDER = (*ROW_KEY, "token_start", "source_hash", "cluster_hash")


@dataclass
class _Bin:
    number: int
    sources: int = 0
    clusters: int = 0


@dataclass
class _ResidualBucket:
    """Bins with the same residual capacity, and masks of conflict bits set in all of them."""

    bins: list[_Bin] = field(default_factory=list)
    sources: int = -1
    clusters: int = -1


class OpenBins:
    """Open bins indexed by residual capacity, each with bitmasks of its sources and clusters."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._shelves: dict[int, _ResidualBucket] = {}
        self._residuals = 0

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting conflict-free bin; return the bin number and offset."""
        residual, best_bin = self._take_compatible(size, source, cluster)
        best_bin.sources |= source
        best_bin.clusters |= cluster
        if new_residual := residual - size:
            bucket = self._shelves.setdefault(new_residual, _ResidualBucket())
            bucket.bins.append(best_bin)
            bucket.sources &= best_bin.sources
            bucket.clusters &= best_bin.clusters
            self._residuals |= 1 << new_residual
        return best_bin.number, self._capacity - residual

    def _successors(self, residual: int) -> Iterator[int]:
        """Yield the open bins' residual capacities of at least ``residual``, in ascending order."""
        while higher_bits := self._residuals >> residual:
            residual += (higher_bits & -higher_bits).bit_length()
            yield residual - 1

    def _take_compatible(
        self, size: int, source: int, cluster: int
    ) -> tuple[int, _Bin]:
        for residual in self._successors(size):
            bucket = self._shelves[residual]
            if bucket.sources & source or bucket.clusters & cluster:
                continue
            for index, candidate in enumerate(bucket.bins):
                if not (candidate.sources & source or candidate.clusters & cluster):
                    del bucket.bins[index]
                    if not bucket.bins:
                        del self._shelves[residual]
                        self._residuals ^= 1 << residual
                    return residual, candidate
            bucket.sources |= (
                source if all(b.sources & source for b in bucket.bins) else 0
            )
            bucket.clusters |= (
                cluster if all(b.clusters & cluster for b in bucket.bins) else 0
            )
        self._opened += 1
        return self._capacity, _Bin(self._opened - 1)


def _conflict_bits(groups: pa.ChunkedArray) -> tuple[list[int], np.ndarray]:
    """Return each chunk's group bit (0 if null or a singleton) and a mask of the largest group."""
    codes = (
        groups.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    sizes = np.bincount(codes)
    sizes[0] = 0
    bits = {
        code: 1 << bit for bit, code in enumerate(np.flatnonzero(sizes > 1).tolist())
    }
    return [bits.get(code, 0) for code in codes.tolist()], (
        codes == sizes.argmax()
    ) & bool(bits)


def _pack_shard(chunks: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard using best-fit decreasing.

    The largest conflict group is placed first because each of its members needs its own bin.
    """
    chunks = chunks.sort_by(
        [("n_tokens", "descending"), *[(c, "ascending") for c in PIECE_ORDER]]
    )
    source_bits, in_largest_source = _conflict_bits(chunks["source_hash"])
    cluster_bits, in_largest_cluster = _conflict_bits(chunks["cluster_hash"])
    order = np.argsort(
        ~max(in_largest_source, in_largest_cluster, key=np.sum), kind="stable"
    )

    bins = OpenBins(capacity)
    sizes = chunks["n_tokens"].to_pylist()
    placements = np.zeros((len(chunks), 2), np.int64)
    placements[order] = [
        bins.place(sizes[i], source_bits[i], cluster_bits[i]) for i in order.tolist()
    ]
    chunks = chunks.append_column(
        "bin_id", [chunks["shard"].to_numpy() << 32 | placements[:, 0]]
    )
    return chunks.append_column("bin_offset", [placements[:, 1]])


def _group_hash(group: Column | str | None) -> Column:
    group = (
        F.lit(None)
        if group is None
        else F.col(group) if isinstance(group, str) else group
    )
    return F.when(group.isNotNull(), F.xxhash64(group))


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    *,
    source: Column | str | None = "source",
    cluster: Column | str | None = "text",
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign each document's tokens, followed by an end-of-text token, to bins.

    Returns one row per chunk: ``doc_id``, ``token_start``, ``n_tokens``, ``bin_id``, ``bin_offset``
    and ``ROW_KEY``. No bin exceeds ``capacity`` or holds two chunks with the same ``source`` or
    ``cluster``. Clusters default to exact duplicate texts; pass the ``component_id`` from a
    near-duplicate search to separate near-duplicates too. Null values never conflict, and passing
    None disables that constraint.

    Null and empty texts produce only the end-of-text token. Duplicate rows are each packed, and
    null ids are preserved. Ties in size are broken by row hash.
    """
    doc_lengths = documents.select(
        "doc_id",
        *row_key(),
        _group_hash(source).alias("source_hash"),
        _group_hash(cluster).alias("cluster_hash"),
        (tokenizer.count("text") + 1).alias("length"),
    )
    # Salt duplicate rows with a copy number so they are distributed evenly across shards.
    row_counts = doc_lengths.groupBy(*doc_lengths.columns).count()
    copy_batches = row_counts.withColumn(
        "lot", F.explode(F.sequence(F.lit(1), "count", F.lit(shard_pieces)))
    )
    copy_numbers = F.sequence("lot", F.least(F.col("lot") + shard_pieces - 1, "count"))
    chunk_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(capacity))
    chunks, num_chunks = checkpoint_and_count(
        copy_batches.withColumn("copy", F.explode(copy_numbers))
        .withColumn("token_start", F.explode(chunk_starts))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("token_start"), F.lit(capacity))
        )
        .drop("length", "count", "lot")
    )

    num_shards = max(math.ceil(num_chunks / shard_pieces), 1)
    shard = F.pmod(F.xxhash64(*PIECE_ORDER, "copy"), F.lit(num_shards))
    chunks = chunks.withColumn("shard", shard).drop("copy")
    schema = chunks.withColumns(
        {"bin_id": F.col("shard"), "bin_offset": F.col("shard")}
    ).schema
    return (
        chunks.groupBy("shard")
        .applyInArrow(lambda table: _pack_shard(table, capacity), schema.toNullable())
        .select("doc_id", "token_start", "n_tokens", "bin_id", "bin_offset", *ROW_KEY)
    )


def build_token_sequences(
    placements: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Assemble token sequences from the output of ``pack_documents``.

    Returns one row per bin: ``bin_id``, ``tokens``, ``doc_ids`` and ``offsets``.
    """
    texts = documents.select(*row_key(), "text").dropDuplicates(ROW_KEY)
    tokens = F.array_append(tokenizer.encode("text"), tokenizer.end_of_text)
    start = F.col("token_start").cast("int") + 1
    size = F.col("n_tokens").cast("int")
    chunks = texts.select(*ROW_KEY, tokens.alias("tokens")).join(placements, ROW_KEY)
    chunk = F.struct(
        "bin_offset", "doc_id", F.slice("tokens", start, size).alias("tokens")
    )
    bins = chunks.select("bin_id", chunk.alias("piece")).groupBy("bin_id")
    return bins.agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select(
        "bin_id",
        F.flatten("pieces.tokens").alias("tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.bin_offset").alias("offsets"),
    )
