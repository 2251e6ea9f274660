"""A minimal perfect hash using about four bits per key (Limasset, Rizk, Chikhi and Peterlongo).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
retried at the next, smaller level. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from lagwood.llm.arrays import counts_to_offsets, splitmix64

_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned 64-bit integers, onto 0 to ``n - 1``."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        self._level_starts = counts_to_offsets(level_words)
        self._ranks = counts_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from one or more distinct keys."""
        levels = []
        while len(keys):
            n_words = 1 + len(keys) // _KEYS_PER_WORD
            bit = _bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or, on a collision, another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words.tolist()):
            bit = _bit_index(keys[pending], level, n_words)
            word_index = self._level_starts[level] + (bit >> 6)
            word = self.words[word_index]
            mask = np.uint64(1) << (bit & 63).view(np.uint64)
            is_set = (word & mask) > 0
            slots[pending[is_set]] = (
                self._ranks[word_index] + np.bitwise_count(word & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots


def _bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] + level)) % (64 * n_words)
    ).view(np.int64)
