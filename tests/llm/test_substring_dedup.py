from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from equitide.llm import queries
from equitide.llm.rows import BROADCAST_BYTES_SETTING
from equitide.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def reference_spans(rows: list[tuple], window: int) -> list[list[tuple]]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def make_corpus(window: int) -> list[tuple]:
    shared = generate_text("shared", window // 2, "cc")
    exact = generate_text("exact", window)[:window]
    short = generate_text("short", window)[: window - 1]
    split = generate_text("split", window)[:window]
    return [
        *[
            (
                n,
                generate_text(n, n, "bb")
                + shared[n % 3 :]
                + generate_text(-n, 9, "bb"),
            )
            for n in range(12)
        ],
        *[
            (20, f"1{exact}2"),
            (21, f"3{exact}4"),
            (22, f"1{short}2"),
            (23, f"3{short}4"),
        ],
        *[
            (24, generate_text(24, window) + split[:9]),
            (25, split[9:] + generate_text(25, window)),
            (26, split),
        ],
        *[(30, "z" * (window + 1)), (31, "y" * window), (32, "Kari " * window + "end")],
        (33, f"{generate_text(33, window)} between {generate_text(33, window)}"),
        *[(40, generate_text(40, window))] * 2,
        *[
            (None, shared),
            (None, generate_text(41, window)),
            (20, generate_text(42, window)),
        ],
        *[(50, None), (51, ""), (52, generate_text(52, 14_000) + shared)],
    ]


def test_repeated_passage_removal_summary_matches_brute_force(spark, tmp_path):
    rows = make_corpus(400)
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for (doc_id, text), spans in zip(rows, reference_spans(rows, 400)):
        data, boundaries = (text or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert collect_sorted_rows(
        queries.repeated_passage_removal(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_spans_match_brute_force_with_oversized_shards_spilling_and_shuffle_joins(
    spark, configure
):
    configure({BROADCAST_BYTES_SETTING: 0})
    rows = make_corpus(40)
    documents_df = with_conflicting_columns(create_df(spark, rows))
    actual_df = find_repeated_spans(
        documents_df, 40, shard_bytes=250, memory_bytes=20_000
    )
    expected = [(*row, spans) for row, spans in zip(rows, reference_spans(rows, 40))]
    assert collect_sorted_rows(actual_df, "doc_id", "text", "spans") == sort_rows(
        expected
    )


def test_span_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    # The characters adjacent to the passage share one of their two UTF-8 bytes, so the spans split them.
    passage = generate_text(1, 20)
    rows = [
        (1, f"aé{passage}üb"),
        (2, f"cũ{passage}öd"),
        (3, f"\n{passage}"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(create_df(spark, rows)), 40
    )
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(create_df(spark, [])).collect() == []


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeated_spans(create_df(spark, []), 0)
