"""Text quality classification using an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: token unigrams and bigrams, plus 1- to 3-grams
of token *shapes*, which capture capitalisation, digits, punctuation and repeated tokens in any
language. Spark computes each n-gram's document frequency per class. The binary features are scaled
by the log-count ratio, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.llm.batches import (
    sizes_to_offsets,
    ranges_by_size,
    find_run_starts,
    sum_segments,
    tokenize,
)
from equitide.llm.rows import broadcast_if_small, hash_to_unit_interval

FEATURE_BITS = 20
FEATURE_COUNT = 1 << FEATURE_BITS
TOKEN_BATCH_SIZE = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REPEAT_SHAPE = np.uint64(1)

SEPARATORS = r"[^\pL\pM\pN]+"
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-feature log-count ratios and weights, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).dictionary_encode()
    values = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)[
        encoded.indices
    ]


def extract_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(features, offsets)`` for each batch of texts, deduplicating features per text."""
    tokens = tokenize(
        texts, lambda parts: pc.replace_substring_regex(parts, SEPARATORS, r" \0 ")
    )
    shapes = tokens.vocabulary
    for pattern, shape in SHAPE_RULES:
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(encoded.dictionary, pattern, shape)
        shapes = shapes.take(encoded.indices)
    word_hashes = _hash_strings(pc.utf8_lower(tokens.vocabulary))
    shape_hashes = ~_hash_strings(shapes)

    sizes = np.diff(tokens.offsets)
    for start, end in ranges_by_size(sizes, TOKEN_BATCH_SIZE):
        token_ids = tokens.ids[tokens.offsets[start] : tokens.offsets[end]]
        bounds = np.arange(end - start + 1, dtype=np.uint64) << FEATURE_BITS
        row_bits = np.repeat(bounds[:-1], sizes[start:end])
        word_seq = word_hashes.take(token_ids)
        shape_seq = shape_hashes.take(token_ids)
        shape_seq[1:][
            (word_seq[1:] == word_seq[:-1]) & (row_bits[1:] == row_bits[:-1])
        ] = REPEAT_SHAPE

        keys = []
        for sequence, max_n in ((word_seq, 2), (shape_seq, 3)):
            ngrams = sequence * HASH_MULTIPLIER
            keys.append(row_bits | ngrams >> (64 - FEATURE_BITS))
            for shift in range(1, max_n):
                ngrams = (ngrams[:-1] + sequence[shift:]) * HASH_MULTIPLIER
                same_row = row_bits[shift:] == row_bits[:-shift]
                keys.append(
                    (row_bits[shift:] | ngrams >> (64 - FEATURE_BITS))[same_row]
                )
        keys = np.sort(np.concatenate(keys))
        keys = keys[find_run_starts(keys)]
        yield (keys & (FEATURE_COUNT - 1)).astype(np.int32), np.searchsorted(
            keys, bounds
        )


def _scale_features(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scale binary features by log-count ratio, then L2-normalise so long texts don't dominate."""
    values = ratios.take(features)
    norms = np.sqrt(sum_segments(values * values, offsets))
    return values / np.repeat(np.maximum(norms, 1e-12), np.diff(offsets))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURE_COUNT), np.int64)
    for batch in batches:
        for label in (0, 1):
            for features, _ in extract_ngram_features(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                np.add.at(counts[label], features, 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency for labels 0 and 1."""
    partial_counts = examples.mapInArrow(
        _count_features, "feature bigint, bad bigint, good bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    )
    counts = np.zeros((2, FEATURE_COUNT))
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return counts


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch.drop_columns("text")
        for features, offsets in extract_ngram_features(batch["text"]):
            feature_lists = pa.ListArray.from_arrays(offsets, features)
            yield remaining[: len(feature_lists)].append_column(
                "features", feature_lists
            )
            remaining = remaining[len(feature_lists) :]


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: list[int],
    cost: float,
    epochs: int,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return the weights and intercept.

    ``rows`` are sparse ``(features, values)`` vectors and ``targets`` are -1 or +1. Each step
    optimises one row's Lagrange multiplier within ``[0, cost]``. Training stops when no projected
    gradient exceeds ``tolerance``, or after ``epochs`` passes.
    """
    weights = np.zeros(FEATURE_COUNT)
    bias = 0.0
    multipliers = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = targets[i] * (float(weights.take(features) @ values) + bias) - 1
            new_multiplier = min(
                max(multipliers[i] - gradient / hessian_diag[i], 0.0), cost
            )
            if new_multiplier != multipliers[i]:
                step = (new_multiplier - multipliers[i]) * targets[i]
                weights[features] += step * values
                bias, multipliers[i] = bias + step, new_multiplier
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, bias


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    fit_rows: int = 20_000,
    fit_features: int = 8_000_000,
    cost: float = 1.0,
    epochs: int = 15,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Log-count ratios use all labelled documents. The SVM is fitted on a hash-based sample of about
    ``fit_rows`` untruncated documents, or fewer if their total feature count would exceed
    ``fit_features``. Null and invalid labels are ignored, duplicate labels count once, and
    documents with conflicting labels are excluded. With no examples, every score is 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(valid_labels.drop("highest")), "doc_id"
    )
    sample_key = hash_to_unit_interval("doc_id", "text").alias("draw")
    examples = texts.select(
        sample_key, "label", F.make_valid_utf8("text").alias("text")
    )

    counts = _count_features_by_class(examples.drop("draw"))
    p_bad, p_good = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.where(counts.any(axis=0), np.log(p_good / p_bad), 0.0)

    sample_fraction = min(
        fit_rows / max(texts.count(), 1), fit_features / max(counts.sum(), 1)
    )
    sample = (
        examples.filter(F.col("draw") < sample_fraction)
        .mapInArrow(_extract_features, "draw double, label int, features array<int>")
        .toArrow()
    )
    rows = []
    order = pc.sort_indices(sample["draw"]).to_numpy()
    for i in order:
        features = sample["features"][i].values.to_numpy()
        values = _scale_features(ratios, features, sizes_to_offsets([len(features)]))
        rows.append((features, values.astype(np.float32)))
    targets = (2 * sample["label"].to_numpy()[order] - 1).tolist()
    return QualityModel(ratios, *fit_linear_svm(rows, targets, cost, epochs))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` columns, based only on the full ``text``.

    The score is ``sigmoid(2 * margin)``, so 0.5 lies on the decision boundary and is classified as
    1. Null and empty texts have no features and are scored by the intercept alone. All rows are
    kept, including duplicates, and no shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def quality_margin(texts: pa.Array) -> pa.Array:
        model = QualityModel(**broadcast_model.value)
        margins = [np.zeros(0)]
        for features, offsets in extract_ngram_features(texts):
            terms = model.weights.take(features) * _scale_features(
                model.ratios, features, offsets
            )
            margins.append(sum_segments(terms, offsets) + model.bias)
        return pa.array(np.concatenate(margins))

    score = (1 + F.tanh(quality_margin(F.make_valid_utf8("text")))) / 2
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
