"""Test the array helpers and succinct data structures against plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillworks.llm import words as W
from tillworks.llm.bits import BitVector
from tillworks.llm.counters import BloomFilter, count_slots
from tillworks.llm.fm_index import FmIndex, WaveletTree
from tillworks.llm.perfect_hash import PerfectHash

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0\x00"), min_size=1),
    st.integers(1, 20),
)
def test_tokenization_and_hashing_are_independent_of_slice_size(texts, slice_size):
    array, hashes = pa.array(texts), {}
    for row_slice in W.iter_slices(array, slice_size):
        words = W.Words.of(array[row_slice])
        assert words.joined().to_pylist() == [
            " ".join(split_words(text)) for text in texts[row_slice]
        ]
        for word, word_hash in zip(
            words.values.to_pylist(), W.hash_strings(words.values), strict=True
        ):
            assert hashes.setdefault(word, word_hash) == word_hash
    assert len(set(hashes.values())) == len(
        {word for text in texts for word in split_words(text)}
    )


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=200))
def test_bit_vector_access_and_rank(bits):
    vector = BitVector.of(np.array(bits, bool))
    assert vector[np.arange(len(bits))].tolist() == bits
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [
        sum(bits[:end]) for end in range(len(bits) + 1)
    ]


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    counts = np.bincount(symbols)
    tree = WaveletTree(symbols, W.counts_to_bounds(counts))
    query_symbols = rng.choice(symbols, 500)
    ends = rng.integers(0, len(symbols) + 1, (1, 500))
    expected = [
        (symbols[:end] == symbol).sum()
        for symbol, end in zip(query_symbols, ends[0], strict=True)
    ]
    assert tree.rank(query_symbols, ends)[0].tolist() == expected
    assert (
        64 * len(tree.bits.words)
        < 1.1 * (counts * np.log2(len(symbols) / counts)).sum()
    )


@hypothesis_settings
@given(
    st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_matching_statistics_equal_brute_force_search(passages, min_count):
    corpus = "".join(f"{passage} " for passage in passages)
    symbols = np.unique(list(corpus), return_inverse=True)[1]

    def longest_match_length(suffix: str) -> int:
        counts = (
            sum(corpus.startswith(suffix[:n], pos) for pos in range(len(corpus)))
            for n in range(1, len(suffix) + 1)
        )
        return sum(count >= min_count for count in counts)

    actual = FmIndex(symbols).matching_statistics(
        symbols[symbols > 0], W.counts_to_bounds(list(map(len, passages))), min_count
    )
    assert actual.tolist() == [
        longest_match_length(passage[start:])
        for passage in passages
        for start in range(len(passage))
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2 - 7, np.arange(count) % 2])
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits.words) <= 3.5 * count + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="different"):
        PerfectHash.of(np.zeros((2, 2), np.int64))


def test_count_slots_aggregates_across_partitions(spark):
    df = spark.range(100_000, numPartitions=3)
    counts = count_slots(df, lambda batch: [batch["id"].to_numpy() ** 2 % 5_000], 5_000)
    assert (
        counts.tolist()
        == np.bincount(np.arange(100_000) ** 2 % 5_000, minlength=5_000).tolist()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    hits = BloomFilter.of(df.filter("id < 1000"), "hash").may_contain(hashes)
    assert hits[:1000].all() and hits[1000:].mean() < 0.005
