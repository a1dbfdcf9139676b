"""A minimal perfect hash function using about three bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into one bit array per level. A key with no collision sets its bit, and colliding keys
are rehashed into the next, smaller level. A key's slot is the rank of its bit: the number of set bits
before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.bits import BitVector
from tillworks.llm.words import counts_to_bounds, combine

BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for key_column in keys.T:
        hashes = combine(hashes, key_column)
    return (hashes % np.uint64(size)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys, each a row of integers, to slots 0 through ``n - 1``."""

    bits: BitVector
    level_sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash must all be different")
        levels = []
        while len(keys):
            size = BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = BitVector.of(np.concatenate([np.zeros(0, bool), *levels]))
        return cls(bits, np.array([len(level) for level in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot in under two probes on average. Unknown keys return an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(counts_to_bounds(self.level_sizes), self.level_sizes)
        ):
            positions = start + _hash_positions(keys[unresolved], level, size)
            is_set = self.bits[positions]
            slots[unresolved[is_set]] = self.bits.rank(positions[is_set])
            if not len(unresolved := unresolved[~is_set]):
                break
        return slots
