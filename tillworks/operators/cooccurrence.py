"""Compute exact co-occurrence counts over baskets without enumerating every pair in large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.storage.scratch import materialize

# Baskets with more members than this are considered large and are split into blocks of about this size.
BLOCK_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find pairs ``a < b`` that co-occur in at least ``min_baskets`` baskets, with the exact count in ``together``.

    ``basket_items`` has one row per ``basket`` and ``member`` and is scanned several times.

    This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each member
    defers its ``min_baskets - 1`` largest baskets. A frequent pair must also share a basket that
    neither member deferred, so candidates are generated only from those; the largest baskets overall
    generate none, regardless of size. The deferred baskets are then probed for each candidate.
    """
    frequent_members = (
        basket_items.groupBy("member")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("member")
    )
    filtered_items = materialize(
        lookup_join(basket_items, frequent_members, "member", "left_semi")
    )
    large_baskets = (
        filtered_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size)
    )
    items_with_size = lookup_join(filtered_items, materialize(large_baskets), "basket")

    large_basket_items = items_with_size.filter("size IS NOT NULL")
    size_window = Window.partitionBy("member").orderBy(F.desc("size"), "basket")
    deferred = materialize(
        large_basket_items.withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") < min_baskets)
        .select("basket", "member")
    )
    candidates = materialize(
        _pairs_by_block(
            items_with_size.join(deferred, ["basket", "member"], "left_anti"),
            block_size,
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("together"))
    )
    return (
        candidates.unionByName(
            _find_shared_deferred_baskets(candidates, deferred, large_basket_items)
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= min_baskets)
    )


def _pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate one row per candidate pair and basket. Each pair of blocks in a large basket is grouped separately."""
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    block_pairs = (
        basket_items.withColumn("block", F.pmod(F.xxhash64("member"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            "basket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(
            F.collect_list(
                F.when(F.col("block") <= F.col("other"), F.col("member"))
            ).alias("lows"),
            F.collect_list(
                F.when(F.col("block") >= F.col("other"), F.col("member"))
            ).alias("highs"),
        )
    )
    return (
        block_pairs.selectExpr(
            "low != high AS across_blocks", "highs", "explode(lows) AS x"
        )
        .selectExpr("across_blocks", "x", "explode(highs) AS y")
        .filter("across_blocks OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _find_shared_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that at least one of the two members deferred."""
    directed_pairs = candidates.selectExpr("stack(2, a, b, b, a) AS (member, partner)")
    return (
        lookup_join(directed_pairs, deferred, "member", "inner")
        .join(
            large_basket_items.selectExpr("basket", "member AS partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .selectExpr(
            "least(member, partner) AS a", "greatest(member, partner) AS b", "basket"
        )
        .distinct()
        .selectExpr("a", "b", "1L AS together")
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of up to ``max_size`` members that occur in at least ``min_baskets`` baskets.

    Returns the sorted ``members`` and the exact support count in ``baskets``. Best suited to low-cardinality
    values such as categories, since identical baskets are aggregated first. Only frequent itemsets are
    extended, one member at a time (Apriori; Agrawal and Srikant, 1994). MLlib's FP-growth has no itemset
    size limit, so a few baskets containing every category would make it enumerate all their subsets.
    """
    singletons = materialize(
        basket_items.groupBy("member").count().filter(F.col("count") >= min_baskets)
    )
    all_itemsets = singletons.select(
        F.array("member").alias("members"), F.col("count").alias("baskets")
    )
    current_itemsets = all_itemsets
    occurrences = _extend_itemsets(
        lookup_join(basket_items, singletons.select("member"), "member", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("member")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
        .withColumn("members", F.slice("rest", 1, 0))
    )
    for _ in range(max_size - 1):
        occurrences = materialize(
            _extend_itemsets(
                occurrences.join(
                    current_itemsets.select("members"), "members", "left_semi"
                )
            )
        )
        support_counts = occurrences.groupBy("members").agg(
            F.sum("baskets").alias("baskets")
        )
        current_itemsets = support_counts.filter(F.col("baskets") >= min_baskets)
        all_itemsets = all_itemsets.unionByName(current_itemsets)
    return all_itemsets


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with each subsequent member (``rest``) of the basket it occurs in."""
    return occurrences.select("*", F.posexplode("rest")).selectExpr(
        "array_append(members, col) AS members",
        "slice(rest, pos + 2, size(rest)) AS rest",
        "baskets",
    )
