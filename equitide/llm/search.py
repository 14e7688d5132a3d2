"""Exact BM25 top-k search using block-max WAND per shard and corpus-wide term statistics.

Documents are indexed within their input partitions, in size-bounded shards, so the corpus is never
shuffled. Queries are grouped into size-bounded blocks that include the global document frequencies
of their terms. Blocks are cross joined with shards, and scores are comparable across shards.

Shards are searched in waves that grow eightfold. Each query's current k-th best score is its initial
threshold for the next wave, so later shards prune immediately and return few hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from equitide.llm.batches import (
    Tokens,
    byte_lengths,
    tokenize_lowercase,
    ranges_by_size,
    find_run_starts,
)
from equitide.llm.rows import written
from equitide.llm.wand import BlockMaxIndex
from equitide.scratch import checkpoint

SEPARATORS = r"[^\pL\pM\pN]+"
# Fixed-point scale: each term's score is an integer multiple of 1 / SCORE_UNIT.
SCORE_UNIT = 1 << 24
MAX_K1 = 3
# A document's index within its shard must fit in 16 bits.
SHARD_DOCUMENTS = 1 << 15
WAVE_GROWTH_FACTOR = 8

SHARD_SCHEMA = """doc_ids array<bigint>, lengths array<int>, terms array<string>, sizes array<int>,
    places binary, counts binary"""


@dataclass(frozen=True)
class SearchIndex:
    """Persisted index shards, their wave numbers, and corpus-wide document and word counts."""

    shards: DataFrame
    waves: list[int]
    documents: int
    words: int


def _build_shard(doc_ids: pa.Array, words: Tokens) -> pa.RecordBatch:
    doc_lengths = np.diff(words.offsets).astype(np.int32)
    postings = words.ids.astype(np.int64)
    postings <<= 16
    postings |= np.repeat(np.arange(len(doc_lengths), dtype=np.uint16), doc_lengths)
    postings.sort()
    run_starts = find_run_starts(postings)
    term_freqs = np.diff(run_starts, append=len(postings))
    term_freqs = term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))
    postings = postings[run_starts]
    return pa.record_batch(
        {
            "doc_ids": [doc_ids.to_numpy()],
            "lengths": [doc_lengths],
            "terms": pa.ListArray.from_arrays(
                [0, len(words.vocabulary)], words.vocabulary
            ),
            "sizes": [np.bincount(postings >> 16).astype(np.int32)],
            "places": [postings.astype(np.uint16).tobytes()],
            "counts": [term_freqs.tobytes()],
        }
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = byte_lengths(batch["text"])
        weights = np.maximum(sizes, shard_bytes // SHARD_DOCUMENTS + 1)
        for start, end in ranges_by_size(weights, shard_bytes):
            # Sort by length: similar lengths give similar impacts, which keeps block maxima tight.
            rows = batch.take(start + np.argsort(sizes[start:end], kind="stable"))
            yield _build_shard(
                rows["doc_id"], tokenize_lowercase(rows["text"], SEPARATORS)
            )


def build_index(documents: DataFrame, shard_bytes: int = 32 << 20) -> SearchIndex:
    """Build an inverted index of the full ``text``. Terms are lowercased alphanumeric runs.

    Rows with a null ``doc_id`` cannot be identified in results and are dropped. Null and empty texts
    count as zero-length documents. Duplicate rows are counted, and can be returned, separately.
    """
    valid_docs = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    shards = valid_docs.mapInArrow(
        partial(_build_shards, shard_bytes=shard_bytes), SHARD_SCHEMA
    )

    task_round = F.floor(
        F.spark_partition_id() / documents.sparkSession.sparkContext.defaultParallelism
    )
    wave = F.ceil(F.log(float(WAVE_GROWTH_FACTOR), task_round + 1)).cast("int")
    shards = written(shards.withColumn("wave", wave), "search-index", "wave")
    shard_word_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    waves, doc_count, word_count = shards.agg(
        F.collect_set("wave"), F.sum(F.size("lengths")), F.sum(shard_word_count)
    ).first()
    return SearchIndex(shards, sorted(waves), doc_count or 0, word_count or 0)


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = tokenize_lowercase(batch["text"], SEPARATORS)
        terms = pa.ListArray.from_arrays(
            tokens.offsets, tokens.vocabulary.take(tokens.ids)
        )
        yield pa.record_batch({"query_id": batch["query_id"], "terms": terms})


def _build_bm25_postings(
    row: dict, term_ids: pa.Array, documents: int, words: int, k1: float, b: float
):
    """Build a shard's posting lists with BM25 impact scores for the terms in a query block."""
    doc_freqs = (
        row["vocabulary"].values.field("documents").to_numpy()[term_ids.is_valid()]
    )
    list_sizes = row["sizes"].values.to_numpy()
    doc_lengths = row["lengths"].values.to_numpy()
    idf = np.zeros(len(list_sizes))
    idf[term_ids.drop_null()] = np.log1p(
        (documents - doc_freqs + 0.5) / (doc_freqs + 0.5)
    )

    doc_indices = np.frombuffer(row["places"].as_buffer(), np.uint16)
    term_freqs = row["counts"].as_buffer()
    term_freqs = np.frombuffer(term_freqs, f"u{len(term_freqs) // len(doc_indices)}")
    impacts = (k1 * (1 - b + b * doc_lengths * (documents / words))).take(doc_indices)
    impacts += term_freqs
    np.divide(term_freqs, impacts, out=impacts)
    impacts *= np.repeat(idf * (k1 + 1) * SCORE_UNIT, list_sizes)
    impacts = np.ceil(impacts, out=impacts).astype(np.int32)
    return BlockMaxIndex(
        row["doc_ids"].values.to_numpy(), list_sizes, doc_indices, impacts
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, **scoring: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k hits per query for each input row, which pairs a shard with a query block."""
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.schema.names, values))
            vocab_ids = pc.index_in(
                row["vocabulary"].values.field("term"), row["terms"].values
            )
            if vocab_ids.null_count == len(vocab_ids):
                continue
            index = _build_bm25_postings(row, vocab_ids, **scoring)

            query_ids, terms, thresholds = row["queries"].values.flatten()
            term_ids = (
                pc.index_in(terms.flatten(), row["terms"].values)
                .fill_null(-1)
                .to_numpy()
            )
            term_ids = np.split(term_ids, np.cumsum(terms.value_lengths())[:-1])
            hits = [
                index.top(ids[ids >= 0], k, t)
                for ids, t in zip(term_ids, thresholds.to_pylist())
            ]
            doc_ids, scores = map(np.concatenate, zip(*hits))
            query_ids = np.repeat(query_ids.to_numpy(), [len(ids) for ids, _ in hits])
            yield pa.record_batch(
                {"query_id": query_ids, "doc_id": doc_ids, "units": scores}
            )


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """Return each ``query_id``, its distinct ``terms`` and a ``block`` of ~``block_terms`` terms."""
    valid_queries = queries.filter(F.col("query_id").isNotNull())
    query_terms = (
        valid_queries.select(
            F.col("query_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(_tokenize_queries, "query_id bigint, terms array<string>")
        .select("query_id", F.explode("terms").alias("term"))
        .groupBy("query_id")
        .agg(F.collect_set("term").alias("terms"))
    )
    metrics = Observation()
    query_terms = checkpoint(
        query_terms.observe(metrics, F.sum(F.size("terms")).alias("terms"))
    )
    num_blocks = math.ceil((metrics.get["terms"] or 1) / block_terms)
    return query_terms.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    )


def _get_document_frequencies(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query block's terms with their corpus-wide document frequencies."""
    terms = index.shards.select(F.inline(F.arrays_zip("terms", "sizes")))
    doc_freqs = terms.groupBy(F.col("terms").alias("term")).agg(
        F.sum("sizes").alias("documents")
    )
    query_terms = queries.select("block", F.explode("terms").alias("term")).distinct()
    vocabulary = F.collect_list(F.struct("term", "documents")).alias("vocabulary")
    return checkpoint(
        query_terms.join(doc_freqs, "term").groupBy("block").agg(vocabulary)
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` must have ``query_id`` and ``text``. Each distinct term in the full text counts once,
    with IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties are broken by ``doc_id``. Only documents
    matching at least one term are returned, so a null or empty query returns no rows. Rows with the
    same ``query_id`` are merged into one query, and rows with a null ``query_id`` are dropped.
    """
    if k < 1 or not 0 <= k1 <= MAX_K1 or not 0 <= b <= 1:
        raise ValueError(f"k must be positive, k1 from 0 to {MAX_K1} and b from 0 to 1")
    queries = _assign_query_blocks(queries, block_terms)
    vocabularies = _get_document_frequencies(index, queries)
    search_fn = partial(
        _search_shards, k=k, documents=index.documents, words=index.words, k1=k1, b=b
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("units"), "doc_id")
    )

    empty_df = queries.sparkSession.range(0)
    top_k = empty_df.selectExpr(
        "id AS query_id", "id AS doc_id", "id AS units", "0 AS rank"
    )
    for wave in index.waves:
        thresholds = top_k.filter(F.col("rank") == k).select("query_id", "units")
        query = F.struct(
            "query_id", "terms", F.coalesce("units", F.lit(0)).alias("floor")
        )
        blocks = queries.join(thresholds, "query_id", "left").groupBy("block")
        blocks = blocks.agg(F.collect_list(query).alias("queries")).join(
            vocabularies, "block"
        )
        # Both sides are in storage, so tasks read their block and shard with no shuffle or broadcast.
        blocks = written(blocks.drop("block"), "query-blocks").hint(
            "shuffle_replicate_nl"
        )
        pairs = index.shards.filter(F.col("wave") == wave).join(blocks)
        hits = pairs.mapInArrow(
            search_fn, "query_id bigint, doc_id bigint, units bigint"
        )
        ranked = hits.unionByName(top_k.drop("rank")).withColumn("rank", rank)
        top_k = checkpoint(ranked.filter(F.col("rank") <= k))
    return top_k.select(
        "query_id", "rank", "doc_id", (F.col("units") / SCORE_UNIT).alias("score")
    )
