"""Tests for the built-in queries against the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equitide.equivalent_sql import load_equivalent_sql
from equitide.llm import queries
from equitide.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query, sort_rows, collect_sorted_rows
from tests.llm.test_simhash import UINT64_MASK, reference_components
from tests.llm.test_substring_dedup import reference_spans


@pytest.fixture(scope="module")
def documents(spark, sample):
    return read_table(spark, sample.data_dir, "documents")


@pytest.mark.parametrize(
    "query", [queries.most_similar_documents, queries.benchmark_contamination]
)
def test_query_matches_equivalent_sql(spark, sample, documents, query):
    benchmark_df = read_table(spark, sample.data_dir, "benchmark")
    expected = run_duckdb_query(
        load_equivalent_sql(query), documents=documents, benchmark=benchmark_df
    )
    assert expected
    assert_same_rows(query(spark, sample.data_dir), expected)


def test_held_out_language_accuracy(spark, sample, documents):
    predictions_df = queries.document_languages(spark, sample.data_dir).filter(
        "held_out"
    )
    pairs = collect_sorted_rows(
        predictions_df.join(documents, "doc_id"), "lang", "lang_pred"
    )
    assert len(pairs) > 200 and sum(a == b for a, b in pairs) > 0.99 * len(pairs)


def test_held_out_quality_accuracy_by_label_and_length(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.document_quality(spark, data_dir).filter("held_out")
    for name in ("labels", "documents"):
        scored_df = scored_df.join(read_table(spark, data_dir, name), "doc_id")
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracies = (
        scored_df.groupBy("quality", F.col("n_chars") > 10_000)
        .agg(F.avg(is_correct))
        .collect()
    )
    assert len(accuracies) == 4 and all(
        accuracy > 0.97 for _, _, accuracy in accuracies
    ), accuracies


def test_near_duplicate_components_match_brute_force(spark, sample, documents):
    expected = reference_components(collect_sorted_rows(documents, "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sample.data_dir)
    ) == sort_rows(expected)


def test_removed_byte_counts_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, sum(end - start for start, end in spans), len(spans))
        for (doc_id, _), spans in zip(rows, reference_spans(rows, 400))
    ]
    result_df = queries.repeated_passage_removal(spark, data_dir)
    assert collect_sorted_rows(result_df, "doc_id", "n_removed", "n_spans") == expected


def test_packed_sequences_have_high_utilization(spark, sample, documents):
    packed_df = queries.packed_sequences(spark, sample.data_dir)
    doc_ids, bin_ids, token_counts = zip(
        *collect_sorted_rows(packed_df, "doc_id", "bin_id", "n_tokens")
    )
    assert len(set(doc_ids)) == documents.count() and sum(
        token_counts
    ) > 0.97 * 2048 * len(set(bin_ids))


def test_license_detection_matches_keyword_search(spark, sample, documents):
    detected_df = queries.document_licenses(spark, sample.data_dir).filter(
        F.size("licenses") > 0
    )
    expected_df = documents.filter(F.col("text").rlike("(?i)license|rights reserved"))
    assert collect_sorted_rows(detected_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )
