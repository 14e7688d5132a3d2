from __future__ import annotations

import numpy as np
import pytest

from equitide.equivalent_sql import load_equivalent_sql
from equitide.llm import queries, search, wand
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("lookup_cells", [0, 40_000, wand.LOOKUP_CELLS])
def test_pruning_skips_postings_without_changing_top_k(lookup_cells, monkeypatch):
    monkeypatch.setattr(wand, "LOOKUP_CELLS", lookup_cells)
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1.05, 200)[:, None]
    impacts = np.ceil(-np.log(term_probs) * rng.integers(1, 4, (199, 1_000))).astype(
        np.int32
    )
    impacts *= rng.random(impacts.shape) < term_probs
    doc_ids, (term_ids, doc_positions) = rng.permutation(1_000), impacts.nonzero()
    index = wand.BlockMaxIndex(
        doc_ids, np.bincount(term_ids), doc_positions, impacts[term_ids, doc_positions]
    )

    total_postings = 0
    for query_size in (1, 3, 30, 150):
        terms = np.union1d([0, 1], rng.choice(len(np.bincount(term_ids)), query_size))
        scores = impacts[terms].sum(axis=0)
        top_k = np.lexsort((doc_ids, -scores))[:10]
        for min_score in (0, scores[top_k[-1]]):
            actual_ids, actual_scores = index.top(terms, 10, min_score)
            assert (actual_ids == doc_ids[top_k]).all() and (
                actual_scores == scores[top_k]
            ).all()
            total_postings += np.count_nonzero(impacts[terms])
    assert index.walked < 0.7 * total_postings or not lookup_cells


def test_sharded_search_matches_exhaustive_search(spark):
    rows = [
        (n * 20, generate_text(n, 5 + n, "aa" if n % 3 else "cc").title())
        for n in range(60)
    ]
    ties = [(2_000 + n, rows[5][1]) for n in range(14)]
    edge_cases = [
        (3_000, None),
        (3_100, ""),
        (3_200, "?!"),
        (None, rows[0][1]),
        rows[10],
        (0, "Zzz"),
    ]
    documents_df = create_df(
        spark,
        [*rows, *ties, *edge_cases, (4_000, generate_text(1, 40_000) + " ka" * 70_000)],
    )
    expected = run_duckdb_query(
        load_equivalent_sql(queries.most_similar_documents), documents=documents_df
    )

    repartitioned_df = with_conflicting_columns(documents_df).repartition(
        spark.sparkContext.defaultParallelism + 3
    )
    index = search.build_index(repartitioned_df, shard_bytes=1_000)
    queries_df = repartitioned_df.filter(
        "doc_id IS NULL OR doc_id % 100 = 0"
    ).selectExpr("*", "doc_id query_id")
    assert index.waves == [0, 1]
    assert_same_rows(search.search(index, queries_df, block_terms=1_000), expected)


def test_empty_corpus_or_queries_return_no_hits(spark):
    queries_df = create_df(spark, [(1, "ka")], "query_id bigint, text string")
    assert (
        search.search(search.build_index(create_df(spark, [])), queries_df).collect()
        == []
    )
    index = search.build_index(create_df(spark, [(1, "ka"), (2, None)]))
    assert search.search(index, queries_df.limit(0)).collect() == []
