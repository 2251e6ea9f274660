"""Batch tokenisation of texts into words and word n-grams, as byte offsets and 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lagwood.llm.arrays import counts_to_offsets, splitmix64, expand_run_lengths

_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def build_normalization_table(separator_pattern: bytes) -> bytes:
    """Return a byte translation table that lower-cases A-Z and maps ASCII separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


class WordNgrams(NamedTuple):
    """Word n-grams in text order, each with its text index, word range and hash."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


class TokenizedTexts:
    """A batch of tokenised texts, concatenated into one normalised buffer.

    Text ``i`` starts at byte ``offsets[i]`` of ``folded`` and contains words ``bounds[i]`` up to
    ``bounds[i + 1]``. Word ``j`` is ``folded[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        self.folded = b" ".join([b"", *texts, b" " * 8]).translate(table)
        self.offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        is_word_byte = np.frombuffer(self.folded, np.uint8) != _SPACE_BYTE
        boundaries = 1 + np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash every word in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_run_lengths(n_chunks)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining = self.ends[word_idx] - chunk_starts
        chunks = splitmix64(
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            splitmix64(chunks + remaining.view(np.uint64)),
            counts_to_offsets(n_chunks)[:-1],
        )

    def gram_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length from 1 to ``max_length`` with the n-gram hash starting at every word.

        The caller must filter out n-grams that run past the end of their text. The same array
        is updated in place on every iteration.
        """
        word_hashes = self.hashes()
        ngram_hashes = np.zeros_like(word_hashes)
        for length in range(1, max_length + 1):
            shifted_hashes = word_hashes[length - 1 :]
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes[: len(shifted_hashes)] += shifted_hashes
            yield length, ngram_hashes

    def windows(self, n: int) -> WordNgrams:
        """Return all sliding windows of ``n`` words. A text of 1 to ``n - 1`` words yields one."""
        text_window_sizes = np.minimum(self.counts, n)
        text_idx, window_idx = expand_run_lengths(
            np.where(text_window_sizes > 0, self.counts - text_window_sizes + 1, 0)
        )
        starts = self.bounds[text_idx] + window_idx
        lengths = text_window_sizes[text_idx]
        hashes = np.empty(len(starts), np.uint64)
        for length, ngram_hashes in self.gram_hashes(n):
            mask = lengths == length
            hashes[mask] = ngram_hashes[starts[mask]]
        return WordNgrams(text_idx, starts, starts + lengths, hashes)
