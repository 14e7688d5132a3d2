from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from equitide.llm import language_id
from equitide.llm.language_id import Lattice, PieceTrie
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bbbb",
]
WORDS = ["a", "abab", "bababa", "bbbbbb", "é"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie.of(PIECES), pa.array(WORDS))
    likelihoods = np.exp(lattice.log_likelihoods(np.log(probs)))

    expected_counts = np.zeros(len(PIECES))
    for word, likelihood in zip(WORDS, likelihoods):
        segmentations = enumerate_segmentations(f" {word}".encode())
        expected_likelihood = sum(
            math.prod(probs[segmentation]) for segmentation in segmentations
        )
        assert likelihood == pytest.approx(expected_likelihood, rel=1e-9, abs=0)
        for segmentation in segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                math.prod(probs[segmentation, 0]) / likelihood[0],
            )
    posteriors = lattice.edge_posteriors(np.log(probs[:, 0]))
    assert np.bincount(lattice.piece, posteriors) == pytest.approx(expected_counts)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, language), language)
        for n in range(10)
        for language in SYLLABLES
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, generate_text(0, 20, "cc"), None),
        rows[0],
    ]
    return language_id.train_language_model(
        with_conflicting_columns(
            create_df(spark, rows + edge_cases, LABELLED_DOCUMENT_SCHEMA)
        )
    )


def test_identifies_unseen_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    unseen_rows = [
        (n, generate_text(n, 12, lang).upper(), lang)
        for n in range(100, 120)
        for lang in SYLLABLES
    ]
    dominant_suffix_row = (
        None,
        generate_text(1, 20_000, "aa") + " " + generate_text(1, 60_000, "bb"),
        "bb",
    )
    long_word_row = (1, generate_text(2, 2_000, "cc").replace(" ", ""), "cc")
    non_alphabetic_rows = [
        (2, text, "und") for text in (None, "", " \n", "12 + 3!", "\N{COMBINING TILDE}")
    ]
    rows = [
        *unseen_rows,
        unseen_rows[0],
        dominant_suffix_row,
        long_word_row,
        *non_alphabetic_rows,
    ]

    documents_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, wanted string")
    )
    predictions_df = language_id.identify_languages(
        documents_df.selectExpr("*", "'old' AS score"), model
    )
    actual = collect_sorted_rows(predictions_df, "wanted", "lang_pred", "score")
    assert len(actual) == len(rows)
    for expected, predicted, score in actual:
        assert predicted == expected and (
            score == 0 if expected == "und" else 0.9 < score <= 1
        )


def test_tie_resolves_to_first_language(model):
    tied_model = replace(
        model, log_priors=np.zeros(3), log_probs=model.log_probs[:, [1, 1, 1]]
    )
    assert tied_model.predict(pa.array(["ein"])).to_pylist() == [
        {"lang": "aa", "score": 0.333333333}
    ]


def test_filter_keeps_only_requested_languages(spark, model):
    rows = [(1, generate_text(1, 30, "aa")), (2, generate_text(2, 30, "bb")), (3, None)]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    filtered_df = language_id.filter_by_language(documents_df, model, languages=["bb"])
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents_df.filter("doc_id = 2")
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_df = create_df(spark, [], LABELLED_DOCUMENT_SCHEMA)
    empty_model = language_id.train_language_model(empty_df)
    predictions_df = language_id.identify_languages(
        create_df(spark, [(1, "kama")]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert language_id.identify_languages(empty_df, model).collect() == []
