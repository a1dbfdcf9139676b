"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    make_documents,
    apply_random_edits,
    frame,
    make_edge_case_documents,
    prose,
    split_words,
)
from tillworks.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tillworks.llm.queries import jaccard_join
from tillworks.llm.recipe import table

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def reference_edges(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[list[set], list[tuple[int, int]]]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = tuple(word.encode().lower() for word in split_words(text))
        shingle_sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    return shingle_sets, [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def reference_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    shingle_sets, edges = reference_edges(rows, shingle_size, threshold_pct)
    components = [{node} for node in range(len(rows))]
    for a, b in edges:
        if a not in components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return Counter(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, components),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(5, 80, sketch_counters=7), Similarity(1, 100)],
)
def test_components_match_reference_for_near_duplicates_chains_and_random_texts(
    spark, similarity
):
    rng = random.Random(0)
    texts = [
        apply_random_edits(prose(seed % 4, 100), seed % 6, seed) for seed in range(200)
    ]
    texts += [
        " ".join(prose(9, 400).split()[start : start + 100])
        for start in range(0, 300, 4)
    ]
    texts += [" ".join(rng.choices("aAbÉé", k=rng.randrange(9))) for _ in range(100)]
    rng.shuffle(texts)
    actual = row_multiset(
        find_similar_components(make_documents(spark, texts), similarity), *COLUMNS
    )
    assert actual == reference_components(
        list(enumerate(texts)), similarity.shingle_words, similarity.percent
    )


def test_clusters_many_near_duplicates_without_original_with_auto_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [
        apply_random_edits(prose(0), 1 + seed % 4, seed) if seed % 3 else prose(1)
        for seed in range(900)
    ]
    actual = row_multiset(
        find_similar_components(make_documents(spark, texts), Similarity(3, 90)),
        *COLUMNS,
    )
    assert actual == reference_components(list(enumerate(texts)), 3, 90)


def test_pairs_and_membership_cover_all_edges(spark):
    texts = [
        *(
            apply_random_edits(prose(seed % 3, 100), seed % 4, seed)
            for seed in range(150)
        ),
        None,
    ]
    shingle_sets, edges = reference_edges(list(enumerate(texts)), 5, 80)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else None for shingles in shingle_sets
    ]
    pairs, membership = find_similar_pairs(make_documents(spark, texts))
    assert row_multiset(pairs) == Counter(
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )
    assert row_multiset(membership) == Counter(enumerate(canonical_ids))


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 10), ("a", 9), ("b", 9), ("b", 8)]
    texts = [" ".join(f"{prefix}{i}" for i in range(size)) for prefix, size in sizes]
    results = index_by_doc_id(
        find_similar_components(make_documents(spark, texts), Similarity(1, 90))
    )
    assert [results[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_edge_case_rows_are_clustered_by_text_only(spark):
    assert row_multiset(
        find_similar_components(make_edge_case_documents(spark)), *COLUMNS
    ) == reference_components(EDGE_CASE_ROWS, 5, 80)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    duplicates_df = frame(
        spark,
        [
            (9, apply_random_edits(prose(3), 1, 0), "en", "z"),
            (1, prose(2), "en", "other"),
        ],
    )
    docs = make_edge_case_documents(spark).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and row_multiset(
        deduped_df
    ) <= row_multiset(docs)
    assert row_multiset(docs, "doc_id") - row_multiset(deduped_df, "doc_id") == Counter(
        {(1,): 2, (None,): 1}
    )


def test_query_components_match_all_pairs_reference(spark, folders):
    rows = table(spark, folders["sf0.001"], "documents").collect()
    assert row_multiset(
        jaccard_join(spark, folders["sf0.001"]), *COLUMNS
    ) == reference_components(rows, 3, 90)
