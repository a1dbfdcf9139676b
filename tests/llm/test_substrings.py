"""Tests for substring deduplication against a brute-force reference that counts every n-gram."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from tests.comparing import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
    split_words,
)
from tillworks.llm.queries import substring_dedup
from tillworks.llm.recipe import table
from tillworks.llm.substrings import ShardingConfig, remove_repeated_substrings


def reference_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text, *_ in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for _, words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    deduplicated_rows = Counter()
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start in range(len(words))
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        deduplicated_rows[
            doc_id,
            len(words),
            len(removed_indices),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
            deduplicated_text,
        ] += 1
    return deduplicated_rows


def spark_dedup(*args) -> Counter:
    rows = remove_repeated_substrings(*args).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.intervals)), row.text) for row in rows
    )


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (9, ShardingConfig(anchor_words=3, shard_bytes=2_000)),
        (9, ShardingConfig(anchor_words=1, crowd=2)),
        (6, ShardingConfig()),
    ],
)
def test_dedup_matches_reference_on_small_vocabulary(spark, window, sharding):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "é"], k=rng.randrange(60))) for _ in range(150)
    ]
    texts += ["z " * window, "y " * (window + 1), "p q " * window]
    actual = spark_dedup(make_documents(spark, texts), window, sharding)
    assert actual == reference_dedup(list(enumerate(texts)), window)


def test_removes_frequent_passages_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shared_passages = [prose(-1, 60), prose(-2, 34), prose(-3, 100)]
    texts = [
        f"{prose(i, 20)}\n{shared_passages[i % 3] if i % 3 < 2 else apply_random_edits(shared_passages[2], 2, i)}  {i}"
        for i in range(900)
    ]
    actual = spark_dedup(
        make_documents(spark, texts), 35, ShardingConfig(crowd=50, shard_bytes=100_000)
    )
    assert actual == reference_dedup(list(enumerate(texts)), 35)


def test_dedup_matches_reference_on_edge_case_rows(spark):
    assert spark_dedup(make_edge_case_documents(spark), 35) == reference_dedup(
        EDGE_CASE_ROWS, 35
    )


def test_substring_dedup_query_hashes_deduplicated_text(spark, folders):
    deduplicated_rows = reference_dedup(
        table(spark, folders["sf0.01"], "documents").collect(), 35
    )
    expected = Counter(
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in deduplicated_rows
    )
    assert row_multiset(substring_dedup(spark, folders["sf0.01"])) == expected
