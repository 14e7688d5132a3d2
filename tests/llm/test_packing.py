from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import tiktoken

from equitide.llm.packing import OpenBins, pack_documents, build_token_sequences
from equitide.llm.vocabulary import PRETOKENIZE_PATTERN, Tokenizer, read_pieces
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def encode():
    ranks = {piece: rank for rank, piece in enumerate(read_pieces())}
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_assigns_each_chunk_to_best_fit_compatible_bin():
    rng = random.Random(1)
    bins = OpenBins(50)
    bin_contents = []
    for _ in range(1_500):
        size = rng.randint(1, 50)
        source_mask, cluster_mask = rng.choice([0, 1, 1, 2, 4]), rng.choice(
            [0, 0, 1, 1 << 70]
        )
        free_space = [50 - sum(chunk[0] for chunk in chunks) for chunks in bin_contents]
        candidate_bins = [
            bin_id
            for bin_id, chunks in enumerate(bin_contents)
            if free_space[bin_id] >= size
            and not any(s & source_mask or c & cluster_mask for _, s, c in chunks)
        ]
        selected_bin, offset = bins.place(size, source_mask, cluster_mask)
        if candidate_bins:
            assert selected_bin in candidate_bins
            assert (
                free_space[selected_bin]
                == min(free_space[bin_id] for bin_id in candidate_bins)
                == 50 - offset
            )
        else:
            assert (selected_bin, offset) == (len(bin_contents), 0)
            bin_contents.append([])
        bin_contents[selected_bin].append((size, source_mask, cluster_mask))


def test_tokenizer_matches_full_text_encoding(spark, tokenizer, encode):
    texts = [
        None,
        "",
        "It's  two\n\n lines \xa0 é \t",
        " é ü\n中文 <|endoftext|>",
        generate_text(1, 30_000),
    ]
    tokenized_df = create_df(spark, enumerate(texts)).select(
        "doc_id", tokenizer.count("text"), tokenizer.encode("text")
    )
    assert collect_sorted_rows(tokenized_df) == [
        (n, len(encode(text)), encode(text)) for n, text in enumerate(texts)
    ]


def test_sequences_contain_each_token_once_without_conflicts(spark, tokenizer, encode):
    rows = [
        (n, generate_text(n, n % 37), "hot" if n % 3 == 0 else f"s{n % 11}")
        for n in range(1, 300)
    ]
    rows += [(300 + n, "a copy", f"own{n}") for n in range(20)]
    rows += [
        (400, generate_text(0, 3_000), None),
        (401, None, None),
        (None, "no id", "s1"),
        rows[6],
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    )
    packed_df = pack_documents(documents_df, tokenizer, 64, shard_pieces=250)
    sequences = build_token_sequences(packed_df, documents_df, tokenizer).collect()

    rows_by_id = {row[0]: row for row in rows}
    actual_counts = Counter()
    for _, tokens, doc_ids, offsets in sequences:
        assert len(tokens) <= 64
        for column in (1, 2):
            conflict_keys = [
                rows_by_id[n][column]
                for n in doc_ids
                if rows_by_id[n][column] is not None
            ]
            assert len(conflict_keys) == len(set(conflict_keys))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None]):
            actual_counts[doc_id, tuple(tokens[start:end])] += 1

    expected_counts = defaultdict(int)
    for doc_id, text, _ in rows:
        tokens = (*encode(text), tokenizer.end_of_text)
        for start in range(0, len(tokens), 64):
            expected_counts[doc_id, tokens[start : start + 64]] += 1
    assert actual_counts == expected_counts
    assert sum(len(row.tokens) for row in sequences) > 0.95 * 64 * len(sequences)


def test_handles_disabled_conflict_constraints_and_empty_input(spark, tokenizer):
    duplicates_df = create_df(
        spark, [(1, "same", "same")] * 5, DOCUMENT_WITH_SOURCE_SCHEMA
    )
    packed_df = pack_documents(duplicates_df, tokenizer, source=None, cluster=None)
    assert collect_sorted_rows(packed_df, "bin_id") == [(0,)] * 5
    assert (
        pack_documents(
            create_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), tokenizer
        ).collect()
        == []
    )
