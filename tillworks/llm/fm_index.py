"""FM-index: a compressed full-text index of one shard's passages (Ferragina and Manzini, 2000).

Symbols are positive integers. Every passage is terminated by the sentinel 0, which no match can span.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.bits import BitVector
from tillworks.llm.words import counts_to_bounds

END_SYMBOL = 0
LEAF = -1


class WaveletTree:
    """A frequency-balanced wavelet tree that stores a symbol sequence in space close to its entropy.

    Each node splits its symbol range to balance occurrence counts and stores one bit per occurrence,
    so frequent symbols have short paths. All nodes share one bit vector, laid out level by level.
    """

    def __init__(self, symbols: np.ndarray, cum_counts: np.ndarray) -> None:
        """``cum_counts[c]`` is the number of symbols below ``c``. Requires at least two distinct symbols and no gaps."""
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        levels, splits, children, sizes = [], [], [], []
        node_count = 1
        while len(low):
            middle = (cum_counts[low] + cum_counts[high]) / 2
            split = np.searchsorted(cum_counts, middle)
            split = np.clip(
                split - (cum_counts[split] - middle > middle - cum_counts[split - 1]),
                low + 1,
                high - 1,
            )
            size = cum_counts[high] - cum_counts[low]
            goes_right = symbols >= np.repeat(split, size)

            # The next level holds all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            levels.append(goes_right)
            splits.append(split)
            sizes.append(size)
            children.append(
                np.where(is_internal, node_count + np.cumsum(is_internal) - 1, LEAF)
                .reshape(2, -1)
                .T
            )
            low, high = low[is_internal], high[is_internal]
            node_count += len(low)

        self.bits = BitVector.of(np.concatenate(levels))
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        self._start = counts_to_bounds(np.concatenate(sizes))
        self._ones_before = self.bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in column ``i`` of ``positions``."""
        ranks = np.empty_like(positions)
        query, node = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
        while len(query):
            goes_right = symbols >= self._split.take(node)
            ones = self.bits.rank(
                self._start.take(node) + positions
            ) - self._ones_before.take(node)
            zeros = positions - ones
            positions = zeros + goes_right * (ones - zeros)
            node = self._child.take(2 * node + goes_right)
            if len(finished := np.flatnonzero(node == LEAF)):
                ranks[:, query[finished]] = positions[:, finished]
                active = np.flatnonzero(node != LEAF)
                query, node, symbols, positions = (
                    x.take(active, axis=-1) for x in (query, node, symbols, positions)
                )
        return ranks


def build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and each suffix's longest common prefix length with the next."""
    size, is_end = len(text), text == END_SYMBOL
    ranks = [np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)]
    while True:
        shifted_rank = np.roll(ranks[-1], -(1 << len(ranks) - 1))
        keys = ranks[-1].astype(np.int64) << 32 | shifted_rank
        suffix_array = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = counts_to_bounds(np.diff(keys[suffix_array]) > 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        ranks.append(rank)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << level
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value. The first value must be 0."""
    nearest = np.arange(len(values)) - 1
    active = np.flatnonzero(values)
    while len(active := active[values[nearest[active]] >= values[active]]):
        nearest[active] = nearest[nearest[active]]
    return nearest


class FmIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with its longest common prefix (LCP) array."""

    def __init__(self, text: np.ndarray) -> None:
        suffix_array, lcp = build_suffix_and_lcp_arrays(text)
        self._smaller = counts_to_bounds(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1], self._smaller)
        lcp = np.pad(lcp, 1)
        self._shared = lcp.astype(np.min_scalar_type(lcp.max()))
        self._wider_low = np.where(lcp > 0, _previous_smaller(self._shared), 0).astype(
            np.int32
        )
        next_smaller_from_end = _previous_smaller(self._shared[::-1])[::-1]
        self._wider_high = (
            len(text) - np.where(lcp > 0, next_smaller_from_end, 0)
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least ``min_count`` times.

        Query passages must contain only indexed symbols and no sentinels. All are scanned together from
        right to left. Each backward search step prepends one symbol to a passage's match. If that leaves too
        few occurrences, the match is first shortened to its longest prefix with more occurrences
        (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths = np.zeros(len(symbols), np.int64)
        start, position = bounds[:-1], bounds[1:] - 1
        length = np.zeros(len(start), np.int64)
        interval = np.stack([length, length + self._smaller[-1]])
        while len(active := np.flatnonzero(position >= start)):
            start, position, length, interval = (
                x.take(active, axis=-1) for x in (start, position, length, interval)
            )
            symbol = symbols[position]
            next_interval = self._smaller[symbol] + self._transform.rank(
                symbol, interval
            )
            can_extend = next_interval[1] - next_interval[0] >= min_count
            should_advance = can_extend | (length == 0)

            boundary = np.where(
                self._shared[interval[0]] >= self._shared[interval[1]],
                interval[0],
                interval[1],
            )
            interval = np.where(
                can_extend,
                next_interval,
                [self._wider_low[boundary], self._wider_high[boundary]],
            )
            length = np.where(can_extend, length + 1, self._shared[boundary])
            lengths[position] = length
            position = position - should_advance
        return lengths
