"""A packed bit vector with constant-time rank queries."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed into 64-bit ``words``, with a prefix sum of their popcounts. Queries take arrays of positions."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        popcounts = np.bitwise_count(words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Pack a boolean array, with padding so that the position one past the end can be queried."""
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.take(positions >> 6) >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before.take(word_index) + np.bitwise_count(
            self.words.take(word_index) & prefix_mask
        )
