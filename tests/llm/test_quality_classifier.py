from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from equitide.llm.quality_classifier import (
    FEATURE_COUNT,
    fit_linear_svm,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def example(number: int) -> tuple[int, str]:
    """Build a document row: prose for odd IDs, one of three low-quality patterns for even IDs."""
    words = generate_text(number, 40).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * 40),
    ]
    return number, (
        " ".join(words) + "." if number % 2 else low_quality_texts[number % 3]
    )


def extract_features(text: str | None) -> list[int]:
    [(features, _)] = extract_ngram_features(pa.array([text], pa.string()))
    return features.tolist()


def test_features_are_deduplicated_and_respect_document_boundaries():
    texts = ["ka mo ka mo", None, "", "Ri!"]
    [(features, offsets)] = extract_ngram_features(pa.array(texts))
    batch_features = [
        doc_features.tolist() for doc_features in np.split(features, offsets[1:-1])
    ]
    assert batch_features == [extract_features(text) for text in texts]
    # Two unigrams, two bigrams, and one token-shape n-gram for each of n = 1, 2 and 3.
    assert len(extract_features(texts[0])) == 7


def test_coordinate_descent_maximizes_margin():
    rows = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -7.0)]
    weights, bias = fit_linear_svm(
        rows, [1, 1, -1, -1], cost=10, epochs=500, tolerance=1e-9
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-6)
    # With a small cost, every dual variable is clipped to that upper bound.
    weights, _ = fit_linear_svm(rows, [1, 1, -1, -1], cost=0.001, epochs=500)
    assert weights[0] == pytest.approx(0.001 * (2 + 5 + 2 + 7))


def test_classifies_held_out_text_and_computes_ratios_from_all_examples(spark):
    train_rows = [*map(example, range(80)), (80, None)]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in train_rows]
    ignored_labels = [labels[0], (None, 1), (100, None), (101, 7), (102, 0), (102, 1)]
    long_text = " ".join(example(doc_id)[1] for doc_id in range(1_001, 6_000, 2))
    held_out_rows = [*map(example, range(100, 140)), example(101), (141, long_text)]
    documents_df = with_conflicting_columns(
        create_df(spark, [*train_rows, *held_out_rows, (None, ""), (None, None)])
    )
    model = train_quality_model(
        documents_df,
        create_df(spark, labels + ignored_labels, LABEL_SCHEMA),
        fit_rows=50,
    )

    counts = np.ones((2, FEATURE_COUNT))
    for doc_id, text in train_rows:
        counts[doc_id % 2, extract_features(text)] += 1
    negative_probs, positive_probs = counts / counts.sum(axis=1, keepdims=True)
    is_observed = counts.sum(axis=0) > 2
    assert np.allclose(
        model.ratios[is_observed], np.log(positive_probs / negative_probs)[is_observed]
    )

    scored_rows = collect_sorted_rows(
        score_quality(documents_df, model), "doc_id", "score", "predicted"
    )
    assert (
        len(scored_rows) == len(train_rows) + len(held_out_rows) + 2
        and scored_rows[0] == scored_rows[1]
    )
    for doc_id, score, predicted in scored_rows:
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        assert doc_id is None or doc_id < 100 or predicted == doc_id % 2


def test_empty_training_data_yields_neutral_score(spark):
    model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_quality(create_df(spark, [example(1)]), model)
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)]
    assert score_quality(create_df(spark, []), model).collect() == []
