"""Tests that operators handling skewed keys and large groups match brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import row_multiset
from tillworks.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillworks.operators.graph import connected_components, page_rank
from tillworks.operators.joins import fits_broadcast, find_hot_keys, lookup_join
from tillworks.operators.ordering import exact_percentiles, running_totals
from tillworks.storage.tables import create_small_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(60_000, numPartitions=4).selectExpr(key_expr, "id")


def make_basket_members(spark, baskets: list[set[int]]):
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    return create_small_df(spark, rows, "basket bigint, member bigint")


def reference_itemsets(
    baskets: list[set[int]], sizes: range, min_support: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def test_only_hot_keys_get_salt_buckets(skewed):
    salt_buckets = {
        row.hot_key.key: row.pieces for row in find_hot_keys(skewed, ["key"]).collect()
    }
    assert salt_buckets.keys() == {7, None}
    assert salt_buckets[7] > salt_buckets[None] > 1


def test_broadcast_eligibility_depends_on_size(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(1_000_000_000))


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed", [[7, 7, 8, -1, None], [8, -1]])
def test_salted_lookup_join_matches_plain_join(spark, skewed, configure, how, listed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    dimension_df = create_small_df(
        spark,
        [(key, position) for position, key in enumerate(listed)],
        "key bigint, label int",
    )
    assert row_multiset(lookup_join(skewed, dimension_df, "key", how)) == row_multiset(
        skewed.join(dimension_df, "key", how)
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    duplicates_df = spark.range(60_000, numPartitions=30).selectExpr(
        "id DIV 60000 AS key"
    )
    joined_df = lookup_join(duplicates_df, spark.range(10).toDF("key"), "key")
    assert (
        max(row_multiset(joined_df.select(F.spark_partition_id())).values()) <= 30_000
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(400_000).selectExpr("xxhash64(id) AS key", "id % 11 - 5 AS amount")
    totals_df = running_totals(df, [F.desc("key")], {"so_far": F.col("amount")})
    actual = (
        totals_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .sort_by([("key", "descending")])
        .to_pydict()
    )
    assert len(set(actual["task"])) > 1
    assert actual["so_far"] == list(accumulate(actual["amount"]))
    assert set(actual["so_far_overall"]) == {sum(actual["amount"])}


def test_percentiles_are_exact(spark):
    rng, percents = Random(0), [1, 50, 99, 100]
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-20_000, 20_000), 1 + n % 3)
        for n in range(2000)
    ]
    rows += [
        ("a", 4096, 700),
        ("single", -1, 1),
        ("single", None, 1),
        ("no values", None, 1),
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [] if value is None else [value] * weight

    weighted_df = create_small_df(
        spark, rows, "key string, number bigint, weight bigint"
    )
    assert row_multiset(
        exact_percentiles(weighted_df, ["key"], "number", percents, "weight")
    ) == Counter(
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(percent * len(group) / 100) - 1]
                for percent in percents
            ),
        )
        for key, group in values_by_key.items()
        if group
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pair_counts_are_exact_for_any_basket_size(spark, min_baskets):
    rng = Random(min_baskets)
    baskets = [
        set(rng.sample(range(60), size))
        for size in [60, 40, 25, 25, 9, *[1, 2, 3, 4] * 30]
    ]
    expected = reference_itemsets(baskets, range(2, 3), min_baskets)
    pairs_df = find_frequent_pairs(
        make_basket_members(spark, baskets), min_baskets, block_size=4
    )
    assert row_multiset(pairs_df) == Counter(
        (*pair, count) for pair, count in expected.items()
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    """Enumerating all pairs in basket -1 would produce over a billion rows."""
    members_df = spark.range(50_000).selectExpr(
        "explode(array(-1L, id DIV 2)) AS basket", "id AS member"
    )
    assert row_multiset(find_frequent_pairs(members_df, min_baskets=2)) == Counter(
        (n, n + 1, 2) for n in range(0, 50_000, 2)
    )


def test_frequent_itemsets_match_reference(spark):
    rng = Random(0)
    baskets = [
        set(rng.sample(range(12), rng.choice([1, 2, 3, 5, 12]))) for _ in range(60)
    ]
    itemsets_df = find_frequent_itemsets(
        make_basket_members(spark, baskets), min_baskets=12, max_size=4
    )
    assert row_multiset(itemsets_df) == Counter(
        reference_itemsets(baskets, range(1, 5), 12).items()
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = Random(0).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((7, leaf) for leaf in range(-50, 0)), (8, 9)]
    expected = [
        (node, min(component), len(component))
        for component in (chain, [7, *range(-50, 0)], [8, 9])
        for node in component
    ]
    assert row_multiset(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    ) == Counter(expected)


def test_page_rank_is_unchanged_by_splitting_high_degree_nodes(spark):
    undirected_edges = [
        *((0, leaf, leaf) for leaf in range(1, 12)),
        (1, 2, 30),
        (20, 21, 2),
    ]
    edges = [
        edge
        for a, b, weight in undirected_edges
        for edge in ((a, b, weight), (b, a, weight))
    ]
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node)
        for node, _, _ in edges
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        contributions = {
            node: sum(
                scores[a] * weight / out_weights[a]
                for a, b, weight in edges
                if b == node
            )
            for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }

    ranks_df = page_rank(
        create_small_df(spark, undirected_edges, "a bigint, b bigint, weight bigint"),
        6,
        0.85,
        links_per_row=3,
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(scores)
