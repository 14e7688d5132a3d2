"""Language identification using unigram models that sum over all segmentations of a text.

Each language assigns a probability to every subword piece in a fixed, public, byte-level
vocabulary. The likelihood of a word is the product of its piece probabilities, summed over all
segmentations; the forward algorithm computes it in linear time. A word is a lowercased run of
letters prefixed with a space, and the likelihood of a text is the product over all its words.

Training uses expectation maximisation (EM). Spark counts the words of each language once. Each
iteration then computes the expected piece counts of all words in parallel and sums them per
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.llm.batches import (
    byte_lengths,
    concat_bytes,
    tokenize_lowercase,
    ranges_by_size,
    find_run_starts,
    sum_segments,
)
from equitide.llm.rows import hash_to_unit_interval
from equitide.llm.vocabulary import read_pieces
from equitide.scratch import checkpoint

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the size of the model broadcast to executors.
MAX_LANGUAGES = 500
NON_LETTERS = r"[^\pL\pM]+"
# Size budget for one lattice, in bytes times languages.
LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie in which ``steps[i] = 256 * parent + byte`` leads to node ``i + 1``."""

    steps: np.ndarray
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: list[bytes]) -> PieceTrie:
        piece_ids = {piece: index for index, piece in enumerate(vocabulary)}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("The vocabulary must hold every single byte")
        prefixes = {
            piece[: end + 1] for piece in piece_ids for end in range(len(piece))
        }
        prefixes = sorted(sorted(prefixes), key=len)
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        transitions = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        return cls(
            transitions,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(vocabulary),
        )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = concat_bytes(pc.utf8_replace_slice(words, 0, 0, " "))
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        word_ends = offsets[byte_to_word + 1]

        # Traverse the trie from every byte offset at once, one level per iteration.
        edges, length = [], 0
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            transitions = 256 * nodes + data[starts + length]
            match_idx = np.minimum(
                np.searchsorted(trie.steps, transitions), len(trie.steps) - 1
            )
            is_active = trie.steps[match_idx] == transitions
            length = length + 1
            is_piece = is_active & (trie.pieces[match_idx] >= 0)
            edges.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    trie.pieces[match_idx[is_piece]],
                )
            )
            is_active &= starts + length < word_ends[starts]
            starts = starts[is_active]
            nodes = match_idx[is_active] + 1

        starts, ends, self.piece = map(np.concatenate, zip(*edges))
        self.word = byte_to_word[starts]
        self._source, self._target = starts + self.word, ends + self.word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def _sweep(self, log_probs, origins, source, target) -> np.ndarray:
        """Return the log of the total path probability from the origin, per node and language."""
        distance = np.abs(target - origins[self.word])
        order = np.argsort(distance * len(origins) + self.word)
        source = source[order]
        target = target[order]
        weights = log_probs[self.piece[order]]
        target_starts = find_run_starts(target)
        levels = [*find_run_starts(distance[order]).tolist(), len(order)]
        bounds = np.searchsorted(target_starts, levels).tolist()

        totals = np.zeros((self._last[-1] + 1, log_probs.shape[1]))
        for edge_start, edge_end, group_start, group_end in zip(
            levels, levels[1:], bounds, bounds[1:]
        ):
            path_scores = (
                totals[source[edge_start:edge_end]] + weights[edge_start:edge_end]
            )
            groups = target_starts[group_start:group_end]
            totals[target[groups]] = np.logaddexp.reduceat(
                path_scores, groups - edge_start
            )
        return totals

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on (piece, language) inputs to score each (word, language)."""
        return self._sweep(log_probs, self._first, self._source, self._target)[
            self._last
        ]

    def edge_posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability for one language, using forward-backward."""
        forward = self._sweep(
            log_probs[:, None], self._first, self._source, self._target
        )[:, 0]
        backward = self._sweep(
            log_probs[:, None], self._last, self._target, self._source
        )[:, 0]
        log_joint = (
            forward[self._source] + log_probs[self.piece] + backward[self._target]
        )
        return np.exp(log_joint - forward[self._last][self.word])


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, log priors, and log probabilities by piece and language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(rows_with_letters):
            words = tokenize_lowercase(texts, NON_LETTERS)
            cells = byte_lengths(words.vocabulary) * np.int64(len(self.languages))
            word_log_probs = np.concatenate(
                [
                    Lattice(self.trie, words.vocabulary[start:end]).log_likelihoods(
                        self.log_probs
                    )
                    for start, end in ranges_by_size(cells, LATTICE_CELLS)
                ]
            )
            text_log_probs = [
                sum_segments(column.take(words.ids), words.offsets)
                for column in word_log_probs.T
            ]
            log_joint = (
                np.column_stack(text_log_probs)[rows_with_letters] + self.log_priors
            )
            best_idx[rows_with_letters] = log_joint.argmax(axis=1)
            score[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score.round(9))], ["lang", "score"]
        )


def train_language_model(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    *,
    documents_per_language: int = 10_000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit per-language piece probabilities from the ``text`` and ``lang`` columns.

    Rows with a null language are ignored; if none remain, the model has no languages. A language
    with more than ``documents_per_language`` rows is downsampled to about that many by row hash.
    Priors are computed from all labelled rows, including duplicates. ``smoothing`` is the
    probability mass distributed uniformly over all pieces.
    """
    trie = PieceTrie.of(read_pieces(vocabulary_path))
    labelled = documents.filter(F.col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_probs = np.full((trie.size, len(doc_counts)), -np.log(trie.size))
    if not doc_counts:
        return LanguageModel(trie, [], np.zeros(0), log_probs)

    language_idx = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_fraction = F.lit(
        [documents_per_language / count for count in doc_counts.values()]
    )[language_idx]
    sample = labelled.filter(hash_to_unit_interval("doc_id", "text") < sample_fraction)
    words = checkpoint(
        sample.select(
            language_idx.alias("language"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(_count_words, "language int, word string, uses bigint")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    for _ in range(iterations):
        counts = _expected_counts(words, trie, log_probs)
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_probs = np.log((1 - smoothing) * probs + smoothing / trie.size)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(trie, list(doc_counts), np.log(priors), log_probs)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        words = tokenize_lowercase(batch["text"], NON_LETTERS)
        word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        languages = np.full(len(word_counts), language, np.int32)
        yield pa.record_batch(
            {"language": languages, "word": words.vocabulary, "uses": word_counts}
        )


def _expected_counts(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the current probabilities (the E-step)."""
    broadcast_model = words.sparkSession.sparkContext.broadcast((vars(trie), log_probs))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(**broadcast_model.value[0])
        log_probs = broadcast_model.value[1]
        for language, batch in _split_by_language(batches):
            counts = np.zeros(trie.size)
            word_counts = batch["uses"].to_numpy()
            for start, end in ranges_by_size(
                byte_lengths(batch["word"]), LATTICE_CELLS
            ):
                lattice = Lattice(trie, batch["word"][start:end])
                posteriors = lattice.edge_posteriors(log_probs[:, language])
                edge_counts = posteriors * word_counts[start + lattice.word]
                counts += np.bincount(lattice.piece, edge_counts, trie.size)
            pieces = np.flatnonzero(counts)
            flat_indices = pieces * log_probs.shape[1] + language
            yield pa.record_batch({"cell": flat_indices, "uses": counts[pieces]})

    partial_counts = words.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probs.size)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts.reshape(log_probs.shape)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties are broken alphabetically. All rows are preserved, including
    duplicates, and no shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (vars(model.trie), model.languages, model.log_priors, model.log_probs)
    )

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        trie_fields, *model_params = broadcast_model.value
        return LanguageModel(PieceTrie(**trie_fields), *model_params).predict(texts)

    prediction = predict_language(F.make_valid_utf8("text"))
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    scored = identify_languages(
        documents.select("text", F.struct("*").alias("document")), model
    )
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return scored.filter(is_accepted).select("document.*")
