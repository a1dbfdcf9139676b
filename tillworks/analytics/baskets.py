"""Market basket analysis. A basket is the set of products in an order's latest item records, with no size limit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS
from tillworks.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillworks.operators.enrichment import join_items_to_products
from tillworks.operators.graph import symmetrise_edges, connected_components, page_rank
from tillworks.operators.joins import lookup_join
from tillworks.operators.versions import get_latest_rows
from tillworks.storage.scratch import materialize


def _basket_members(items: DataFrame) -> DataFrame:
    latest_items = get_latest_rows(items, ITEMS, "order_id", "product_id")
    return materialize(
        latest_items.selectExpr("order_id AS basket", "product_id AS member")
        .dropna()
        .distinct()
    )


def _pairs_with_product_counts(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs with each product's basket count as ``orders_a`` and ``orders_b``."""
    pairs = materialize(find_frequent_pairs(members, min_baskets))
    product_counts = members.groupBy("member").count()
    pairs_with_count_a = lookup_join(
        pairs, product_counts.toDF("a", "orders_a"), "a", "inner"
    )
    return lookup_join(
        pairs_with_count_a,
        product_counts.toDF("b", "orders_b"),
        "b",
        "inner",
        key_source=pairs,
    )


def find_copurchase_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return co-purchased product pairs with their lift, the ratio of observed to expected co-occurrence."""
    members = _basket_members(items)
    total_baskets = members.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("together").cast("double")
        * total_baskets
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        _pairs_with_product_counts(members, min_baskets)
        .select("a", "b", "together", "orders_a", "orders_b", lift.alias("lift"))
        .withColumnsRenamed(
            {"a": "product_a", "b": "product_b", "together": "pair_orders"}
        )
    )


def cluster_products(
    items: DataFrame, min_baskets: int = 3, min_percent: int = 5
) -> DataFrame:
    """Cluster products into connected components of the co-purchase graph.

    An edge is kept only if the pair appears in at least ``min_percent`` percent of each product's
    baskets. This prevents a best seller from merging the whole catalogue into one component.
    """
    members = _basket_members(items)
    meets_min_confidence = (
        F.col("together") * 100 >= F.greatest("orders_a", "orders_b") * min_percent
    )
    edges = materialize(
        _pairs_with_product_counts(members, min_baskets)
        .filter(meets_min_confidence)
        .select("a", "b")
    )
    return (
        members.select(F.col("member").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(symmetrise_edges(edges).groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS product_id",
            "coalesce(component, node) AS group_id",
            "coalesce(component_size, 1) AS group_size",
            "coalesce(count, 0) AS links",
        )
    )


def compute_product_pagerank(
    items: DataFrame, min_baskets: int = 2, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by the number of shared baskets."""
    edges = find_frequent_pairs(_basket_members(items), min_baskets).withColumnRenamed(
        "together", "weight"
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return the category itemsets that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    enriched_items = join_items_to_products(items, products, ["order_id"], ["category"])
    members = materialize(
        enriched_items.selectExpr("order_id AS basket", "category AS member")
        .dropna()
        .distinct()
    )
    total_baskets = members.select("basket").distinct().count()
    return find_frequent_itemsets(
        members, max(min_baskets, math.ceil(min_support * total_baskets)), max_size
    ).select(
        *(
            F.get("members", position).alias(f"category_{position + 1}")
            for position in range(max_size)
        ),
        F.size("members").alias("set_size"),
        F.col("baskets").alias("order_count"),
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
