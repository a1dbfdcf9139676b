"""Vectorised text splitting and hashing with Arrow and NumPy, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input, so tasks process text in slices of this size.
SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` bytes of text, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply a row-wise function to each slice from ``iter_slices``, replacing null texts with empty strings."""
    return pa.concat_arrays(
        [
            func(
                texts[row_slice].fill_null(""),
                *(column[row_slice] for column in other_columns),
            )
            for row_slice in iter_slices(texts)
        ]
    )


def group_by_label(labels: pa.Array, texts: pa.Array) -> Iterator[tuple[str, pa.Array]]:
    """Yield each non-null label with its texts, replacing null texts with empty strings."""
    for label in pc.unique(labels).drop_null():
        yield label.as_py(), texts.filter(pc.equal(labels, label)).fill_null("")


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their ``len(strings) + 1`` boundary offsets."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every window of ``window_size`` elements that fits within a single segment."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers to 64 bits."""
    left = left.astype(np.uint64, copy=False)
    right = right.astype(np.uint64, copy=False)
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-null string, deterministic across processes."""
    data, bounds = utf8_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_bounds = counts_to_bounds((np.diff(bounds) + 7) // 8)
    string_ids = segment_ids(chunk_bounds)
    chunk_starts = (bounds - 8 * chunk_bounds)[string_ids] + 8 * np.arange(
        len(string_ids)
    )
    remaining_bytes = bounds[1:][string_ids] - chunk_starts
    chunks = uint64_view[chunk_starts] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).astype(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(combine(remaining_bytes, mix64(chunks)))]
    )
    return np.diff(prefix_sums[chunk_bounds])


def sliding_reduce(
    values: np.ndarray, window_size: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window to one value (a hash by default) by merging subwindows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes any non-empty ``values[start:end]`` in constant time (Karp and Rabin, 1987)."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.cumprod(np.full(len(values), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(values) * powers)]
    )
    return lambda starts, ends: combine(
        ends - starts, (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    )


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(counts_to_bounds(values)[bounds])


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        split_texts = pc.ascii_split_whitespace(texts)
        values = split_texts.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word),
            counts_to_bounds(is_word)[split_texts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.bounds, self.values.cast(pa.string())), " "
        )
