"""Recommend products using co-purchase association rules and popularity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS
from tillworks.functions.dates import utc_day
from tillworks.operators.cooccurrence import find_frequent_pairs
from tillworks.operators.joins import SALT_BUCKETS_PER_PARTITION, lookup_join
from tillworks.operators.ordering import running_totals
from tillworks.operators.versions import get_latest_rows
from tillworks.storage.scratch import materialize

# Ranked lists are joined in fixed-size blocks of ranks. For long lists, block ids are generated in chunks.
RANKS_PER_BLOCK = 16
BLOCKS_PER_CHUNK = 1_024

# Rules and candidates compress so well that sizing partitions by shuffle bytes would give each task too many rows.
ROWS_PER_TASK = 1_000_000


def _num_partitions(spark: SparkSession, rows: int) -> int:
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product as a ``suggestion``, with a zero-based ``rank`` and its share of purchases as ``score``."""
    sum_exprs = {"place": F.lit(1), "buyers": F.col("count")}
    ranked = running_totals(
        purchases.groupBy("product_id").count(),
        [F.desc("count"), "product_id"],
        sum_exprs,
    )
    return materialize(
        ranked.selectExpr(
            "product_id AS suggestion",
            "place - 1 AS rank",
            "count / buyers_overall AS score",
        )
    )


def _count_copurchases(history: DataFrame) -> DataFrame:
    """Count the orders, of any size, that contain each product pair. Pairs are returned in both directions."""
    basket_items = materialize(
        history.selectExpr("order_id AS basket", "product_id AS member")
        .dropna()
        .distinct()
    )
    return find_frequent_pairs(basket_items, min_baskets=1).selectExpr(
        "stack(2, a, b, b, a) AS (product_id, suggestion)", "together AS count"
    )


def _build_association_rules(
    pairs: DataFrame, popularity: DataFrame, discount: float, shrinkage: float
) -> tuple[DataFrame, DataFrame]:
    """Return a rule per pair, with its ``score`` and per-product ``rank``, and each product's rule count (``listed``)."""
    product_stats = pairs.groupBy("product_id").agg(
        F.sum("count").alias("strength"), F.count("*").alias("listed")
    )
    product_stats = materialize(
        running_totals(product_stats, ["product_id"], {"last_place": F.col("listed")})
    )
    scored = lookup_join(
        lookup_join(pairs, product_stats, "product_id", "inner"),
        popularity,
        "suggestion",
        "inner",
        key_source=pairs,
    )
    scored = scored.withColumn(
        "score", F.expr(f"score + (count - {discount}D) / (strength + {shrinkage}D)")
    )
    num_partitions = _num_partitions(pairs.sparkSession, pairs.count())
    ranked = running_totals(
        scored,
        ["product_id", F.desc("score"), "suggestion"],
        {"place": F.lit(1)},
        num_partitions,
    )
    rules = ranked.selectExpr(
        "product_id", "suggestion", "place - 1 - (last_place - listed) AS rank", "score"
    )
    return materialize(rules), product_stats.select("product_id", "listed")


def _take_top_suggestions(
    requests: DataFrame, ranked: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Return the top ``depth`` suggestions for each requested ``user_id``, joining to ``ranked`` on ``keys``.

    ``rows`` is the sum of ``depth`` over all requests.
    """
    blocks = (
        requests.withColumn("last", F.expr(f"(depth - 1) DIV {RANKS_PER_BLOCK}"))
        .withColumn("lot", F.expr(f"explode(sequence(0L, last, {BLOCKS_PER_CHUNK}L))"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(lot, least(lot + {BLOCKS_PER_CHUNK - 1}, last)))"
            ),
        )
    )
    ranked = ranked.withColumn("block", F.expr(f"rank DIV {RANKS_PER_BLOCK}"))
    num_partitions = (
        _num_partitions(requests.sparkSession, rows) if rows > ROWS_PER_TASK else None
    )
    suggestions = lookup_join(
        blocks, ranked, [*keys, "block"], "inner", tasks=num_partitions
    ).filter("rank < depth")
    return suggestions.selectExpr(
        "user_id", "reach", "suggestion AS product_id", "score", "false AS owned"
    )


def _top_unpurchased(candidates: DataFrame, places: int, tasks: int) -> DataFrame:
    """Return each customer's top unpurchased candidates. ``reach`` is an upper bound on their candidate count.

    To limit skew, customers with many candidates are salted by product; only each bucket's top rows are merged.
    """

    def top_k_per_group(rows: DataFrame, *keys: str) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(F.desc("score"), "product_id")
        return rows.withColumn("position", F.row_number().over(rank_window)).filter(
            F.col("position") <= places
        )

    num_salt_buckets = F.ceil(
        F.least(F.col("reach") / ROWS_PER_TASK, F.lit(tasks))
        * SALT_BUCKETS_PER_PARTITION
    )
    unpurchased = (
        candidates.withColumn(
            "piece", F.pmod(F.xxhash64("product_id"), num_salt_buckets)
        )
        .repartition(tasks, "user_id", "piece")
        .groupBy("user_id", "piece", "product_id")
        .agg(F.max("score").alias("score"), F.bool_or("owned").alias("owned"))
        .filter("NOT owned")
    )
    return top_k_per_group(
        top_k_per_group(unpurchased, "user_id", "piece"), "user_id"
    ).select("user_id", "position", "product_id")


def recommend_products(
    items: DataFrame,
    before: date,
    places: int = 10,
    discount: float = 0.95,
    shrinkage: float = 30,
) -> DataFrame:
    """Recommend the top ``places`` unpurchased products per customer, using all sales prior to ``before``.

    A product's score is its popularity plus the weight of the strongest association rule from any of the
    customer's purchases. Low-support rules are down-weighted rather than pruned: ``discount`` is subtracted
    from each pair's count, and ``shrinkage`` is added to the antecedent product's total co-purchase count.

    The result is the exact top-k without cross-joining customers and products: for a customer with
    ``n`` purchases, only the first ``n + places`` entries of any ranked list can affect the result.
    These entries are counted up front so that the number of tasks scales with them while task size does not.
    """
    history = materialize(
        get_latest_rows(items, ITEMS, "order_id", "user_id", "product_id", "created_at")
        .filter(utc_day("created_at") < before)
        .select("user_id", "order_id", "product_id")
        .dropna(subset=["user_id", "product_id"])
    )
    purchases = materialize(history.select("user_id", "product_id").distinct())
    popularity = _rank_by_popularity(purchases)
    rules, rule_counts = _build_association_rules(
        materialize(_count_copurchases(history)), popularity, discount, shrinkage
    )

    users = purchases.groupBy("user_id").agg((F.count("*") + places).alias("depth"))
    users = materialize(users.withColumn("reach", F.pow(F.col("depth") + 1, 2)))
    antecedents = lookup_join(
        lookup_join(purchases, users, "user_id", "inner"),
        rule_counts,
        "product_id",
        key_source=purchases,
    )
    antecedents = materialize(
        antecedents.selectExpr(
            "user_id",
            "reach",
            "product_id",
            "least(depth, coalesce(listed, 0)) AS depth",
        )
    )
    num_rule_candidates, num_purchases = antecedents.agg(
        F.zeroifnull(F.sum("depth")), F.count("*")
    ).first()
    num_popular_candidates = num_purchases + places * users.count()
    candidates = (
        _take_top_suggestions(
            antecedents.filter("depth > 0"), rules, ["product_id"], num_rule_candidates
        )
        .union(_take_top_suggestions(users, popularity, [], num_popular_candidates))
        .union(antecedents.selectExpr("user_id", "reach", "product_id", "0D", "true"))
    )
    return _top_unpurchased(
        candidates,
        places,
        _num_partitions(
            items.sparkSession,
            num_rule_candidates + num_popular_candidates + num_purchases,
        ),
    )
