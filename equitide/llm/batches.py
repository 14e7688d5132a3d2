"""Array helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets; zero where there are none."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges that exceed ``limit`` by less than one item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and their offsets. A null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Tokens:
    """Texts as places in a vocabulary: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``.

    Whatever is dear to compute is computed once per vocabulary entry, not once per token.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split: Callable[[pa.Array], pa.ListArray]) -> Tokens:
        """Split the texts, a few megabytes at a time. A null has no tokens."""
        parts, counts = [], []
        for start, end in [*ranges_by_size(byte_lengths(texts), MAX_SLICE_BYTES)] or [
            (0, 0)
        ]:
            lists = split(texts[start:end])
            parts.append(lists.flatten().dictionary_encode())
            counts.append(lists.value_lengths().fill_null(0).to_numpy())
        encoded = pa.chunked_array(parts).unify_dictionaries().combine_chunks()
        # Arrow would keep its freed pages, on top of those that NumPy is about to take.
        del parts, lists
        pa.default_memory_pool().release_unused()
        offsets = sizes_to_offsets(np.concatenate(counts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def replaced(self, replacements: pa.ListArray) -> Tokens:
        """The same texts with each vocabulary entry replaced by a list of tokens."""
        encoded = replacements.flatten().dictionary_encode()
        sizes = replacements.value_lengths().to_numpy()
        lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), encoded.indices)
        offsets = sizes_to_offsets(sum_segments(sizes[self.ids], self.offsets))
        return Tokens(
            encoded.dictionary, lists.take(self.ids).flatten().to_numpy(), offsets
        )


def split_on_spaces(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space, without empty ones."""
    texts = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    return pa.ListArray.from_arrays(lists.offsets, lists.values)


def tokenize(texts: pa.Array, rewrite: Callable[[pa.Array], pa.Array]) -> Tokens:
    """Split texts on white space, rewrite the distinct parts, and split the results again."""
    parts = Tokens.of(texts, pc.ascii_split_whitespace)
    parts = parts.replaced(split_on_spaces(rewrite(parts.vocabulary)))
    pa.default_memory_pool().release_unused()
    return parts


def tokenize_lowercase(texts: pa.Array, separators: str) -> Tokens:
    """The lower-cased runs of characters between matches of the pattern ``separators``."""
    return tokenize(
        texts,
        lambda parts: pc.replace_substring_regex(pc.utf8_lower(parts), separators, " "),
    )
