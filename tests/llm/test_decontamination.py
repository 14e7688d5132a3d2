from __future__ import annotations

import pytest

from equitide.equivalent_sql import load_equivalent_sql
from equitide.llm import decontamination, queries
from equitide.llm.rows import BROADCAST_BYTES_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark items of 10 to 400 shingles, followed by edge cases.
BENCHMARK = [(n, generate_text(f"item {n}", 4 + 10 * n * n, "bb")) for n in range(1, 7)]
EDGE_CASE_ITEMS = [
    BENCHMARK[0],
    (None, generate_text("no id", 20, "bb")),
    (8, None),
    (9, "?"),
    (10, "two words"),
]


def make_contaminated_document(item: str, fraction: float, padding_words: int) -> str:
    """Build a document containing the first ``fraction`` of the item's shingles."""
    words = item.split()
    excerpt = " ".join(words[: 4 + round(fraction * (len(words) - 4))])
    return f"{generate_text(item, padding_words)} {excerpt} {generate_text(fraction, padding_words)}"


def test_recall_and_precision_against_exhaustive_containment(spark):
    texts = [
        make_contaminated_document(item, fraction, padding_words)
        for _, item in BENCHMARK
        for fraction in (0.7, 0.8, 1)
        for padding_words in (0, 40, 900)
    ]
    words = BENCHMARK[3][1].split()
    texts += [
        f"{' '.join(words[80:])} {generate_text(1, 30_000)} {' '.join(words[:80])}",
        BENCHMARK[1][1].upper().replace(" ", ",\n"),
        " ".join(item for _, item in BENCHMARK),
        *(EDGE_CASE_ITEMS[1][1], "Two words!", "not just two words here", "", None),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8]), (0, texts[17])]
    documents_df = create_df(spark, rows)
    benchmark_df = create_df(spark, BENCHMARK + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)

    sql = load_equivalent_sql(queries.benchmark_contamination)
    expected = run_duckdb_query(sql, documents=documents_df, benchmark=benchmark_df)
    assert len(expected) == 6 * 2 * 3 + 12
    matches_df = decontamination.find_contamination(
        with_conflicting_columns(documents_df), with_conflicting_columns(benchmark_df)
    )
    assert_same_rows(matches_df, expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, configure):
    configure({BROADCAST_BYTES_SETTING: 0})
    contaminated_text = make_contaminated_document(BENCHMARK[0][1], 1, 10)
    clean_rows = [(1, "clean"), (None, "clean"), (None, "clean"), (2, None)]
    documents_df = with_conflicting_columns(
        create_df(
            spark, [*clean_rows, (1, contaminated_text), (None, contaminated_text)]
        )
    )
    result_df = decontamination.drop_contaminated(
        documents_df, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_conflicting_columns(create_df(spark, clean_rows))
    )


def test_signature_size_increases_with_document_size_and_decreases_with_item_size():
    sizes_for_short_items, match_thresholds = decontamination.tune_lsh_params(
        {4: 9, 8: 150}, 1e-6
    )
    sizes_for_long_items, _ = decontamination.tune_lsh_params({8: 150}, 1e-6)
    assert (
        sizes_for_short_items[10]
        < sizes_for_short_items[15]
        > 15
        > sizes_for_long_items[15]
    )
    small_doc_thresholds = match_thresholds[5 * decontamination.PARTITIONS :]
    assert small_doc_thresholds[4] >= 1 and small_doc_thresholds[8] is None


@pytest.mark.parametrize("documents, items", [([], BENCHMARK), (BENCHMARK, [])])
def test_empty_input_returns_no_matches(spark, documents, items):
    matches_df = decontamination.find_contamination(
        create_df(spark, documents), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert matches_df.collect() == []
