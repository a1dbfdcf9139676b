"""Counter arrays and Bloom filters aggregated over all rows. Their size is bounded, so they are safe to broadcast."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counters are shuffled in blocks of this size to spread the aggregation across many tasks.
BLOCK_SIZE = 4096
BLOCK_SCHEMA = "block int, counts binary"

FILTER_BITS_PER_KEY = 64
MAX_FILTER_BITS = 1 << 28
# Offsets of the 6-bit hash fields that select which bits to set within one word of the Bloom filter.
FILTER_SHIFTS = (40, 46, 52, 58)


def _pack(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    buffers = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "counts": pa.array(buffers, pa.binary()),
        }
    )


def _unpack(packed: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for block, counts in zip(
        packed["block"].to_pylist(), packed["counts"], strict=True
    ):
        data = counts.as_buffer()
        yield block, np.frombuffer(data, f"u{data.size // BLOCK_SIZE}").astype(np.int64)


def count_slots(
    df: DataFrame,
    get_slots: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count occurrences of each index below ``size`` in the arrays that ``get_slots`` returns across all batches."""
    block_count = -(-size // BLOCK_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(block_count * BLOCK_SIZE, np.int64)
        for batch in batches:
            for slots in get_slots(batch):
                np.add.at(counts, slots, 1)
        yield _pack(
            {
                block: values
                for block, values in enumerate(counts.reshape(-1, BLOCK_SIZE))
                if values.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for block, counts in _unpack(batch):
                sums[block] += counts
        yield _pack(sums)

    merged_df = (
        df.mapInArrow(count_partition, BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(merge_counts, BLOCK_SCHEMA)
    )
    totals = np.zeros((block_count, BLOCK_SIZE), np.int64)
    for block, counts in _unpack(merged_df.toArrow()):
        totals[block] = counts
    return totals.ravel()[:size]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter for approximate set membership. Each hash sets a few bits in a single 64-bit word."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a 64-bit hash column. False positives increase once it hits ``MAX_FILTER_BITS``."""
        n_bits = min(FILTER_BITS_PER_KEY * df.count(), MAX_FILTER_BITS)
        n_words = 1 << max(n_bits // 64 - 1, 0).bit_length()
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        by_word = df.groupBy(F.pmod(column, F.lit(n_words)).alias("word"))
        nonzero_words = by_word.agg(F.expr(f"bit_or({mask}) AS bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned hashes for membership, with occasional false positives but no false negatives."""
        words = self.words[(hashes & np.uint64(len(self.words) - 1)).view(np.int64)]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in FILTER_SHIFTS:
            all_bits_set &= words >> ((hashes >> shift) & 63)
        return all_bits_set.astype(bool)

    def passes(self, hashes: Column) -> Column:
        """Apply ``may_contain`` as a column predicate. Only the hashes are sent from the JVM to Python."""

        @F.arrow_udf("boolean")
        def may_contain_udf(values: pa.Array) -> pa.Array:
            return pa.array(self.may_contain(values.to_numpy().view(np.uint64)))

        return may_contain_udf(hashes)
