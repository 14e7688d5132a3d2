"""Tokenization with public byte-level BPE vocabularies. This module does no training."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from equitide.llm.batches import (
    Tokens,
    byte_lengths,
    concat_bytes,
    ranges_by_size,
    sum_segments,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that matches the one used to build the rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer character runs are encoded in chunks of this length.
MAX_RUN_LENGTH = 2_000
BATCH_BYTES = 4 << 20
MAX_CACHED_CHARACTERS = 2 << 20


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read a ``.tiktoken`` rank file's tokens in id order. Defaults to the multilingual file."""
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], MULTILINGUAL_FILE)
    )
    lines = map(bytes.split, file.read_bytes().splitlines())
    return [
        base64.b64decode(piece)
        for piece, _ in sorted(lines, key=lambda line: int(line[1]))
    ]


def _split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split texts where a space or newline follows a visible ASCII character.

    No token spans such a boundary.
    """
    data, offsets = concat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32) & (data[:-1] < 127)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


class _Encoder(dict):
    """Caching encoder that maps each word to ``transform`` applied to its token ids.

    Words are cached until the cache is full, with no eviction, as frequent words appear early.
    """

    def __init__(self, pieces: list[bytes], transform: Callable[[list[int]], object]):
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        bpe = tiktoken.Encoding(
            "given",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encode = bpe.encode_ordinary
        self._keep = transform
        self._room = MAX_CACHED_CHARACTERS

    def __missing__(self, word: str) -> object:
        tokens = []
        for start in range(0, len(word), MAX_RUN_LENGTH):
            tokens += self._encode(word[start : start + MAX_RUN_LENGTH])
        result = self._keep(tokens)
        if len(word) <= self._room:
            self[word], self._room = result, self._room - len(word)
        return result

    def words_of(self, batches: Iterator[pa.Array]) -> Iterator[tuple[Tokens, list]]:
        """For each size-limited batch of texts, yield its words and a result per distinct word."""
        for texts in batches:
            for start, end in ranges_by_size(byte_lengths(texts), BATCH_BYTES):
                words = Tokens.of(texts[start:end], _split_at_word_boundaries)
                distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
                yield words, [self[word] for word in distinct_words]


class Tokenizer:
    """Column functions for byte-level BPE tokenization. Null text produces no tokens."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        pieces = read_pieces(path)
        self.end_of_text = len(pieces)
        self._pieces = spark.sparkContext.broadcast(pieces)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""
        pieces = self._pieces

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words, counts in _Encoder(pieces.value, len).words_of(batches):
                yield pa.array(
                    sum_segments(np.array(counts, np.int32)[words.ids], words.offsets)
                )

        return count_tokens(F.make_valid_utf8(text))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""
        pieces = self._pieces

        @F.arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words, tokens in _Encoder(pieces.value, tuple).words_of(batches):
                encoded = words.replaced(pa.array(tokens, pa.list_(pa.int32())))
                yield pa.ListArray.from_arrays(
                    encoded.offsets, encoded.vocabulary.take(encoded.ids)
                )

        return encode_tokens(F.make_valid_utf8(text))
