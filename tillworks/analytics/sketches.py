"""Approximate aggregations and samples with documented error, for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS
from tillworks.functions.dates import month_start, explode_periods, utc_day
from tillworks.functions.money import total
from tillworks.operators.enrichment import join_items_to_products
from tillworks.operators.versions import get_latest_rows

# 2**14 HyperLogLog registers take at most 16 KB and give a relative error of about 0.8%.
CUSTOMER_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Buckets for the first merge of frequent-items sketches: roughly the square root of a very large scan's task count.
SKETCH_BUCKETS = 512


def build_daily_customer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each day's current orders that have items and build a mergeable HyperLogLog sketch of their customers."""
    order_ids_with_items = (
        get_latest_rows(items, ITEMS, "order_id").select("order_id").distinct()
    )
    return (
        get_latest_rows(orders, ORDERS, "user_id", "created_at")
        .dropna()
        .join(order_ids_with_items, "order_id", "left_semi")
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("user_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )


def estimate_customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate unique customers per day, week, month and overall by merging the daily sketches."""
    return (
        daily_sketches.select(
            "*", explode_periods("day", "day", "week", "month", "all")
        )
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_order_value_quantiles(
    items: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of per-order spend within each category and month."""
    quantiles = F.percentile_approx(
        "order_value",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        join_items_to_products(
            items, products, ["order_id", "created_at", "sale_price"], ["category"]
        )
        .dropna(subset=["order_id", "created_at", "sale_price"])
        .groupBy(
            "category", month_start(utc_day("created_at")).alias("month"), "order_id"
        )
        .agg(total("sale_price").alias("order_value"))
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percentile", "order_value"))
        .select("category", "month", "percentile", "order_count", "order_value")
    )


def find_best_sellers(items: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find products in at least ``1 / inverse_support`` of the ingested item rows, using a frequent-items sketch.

    Each task keeps ``20 * inverse_support`` counters regardless of catalogue size. Sketches are merged per
    bucket and the bucket estimates are summed, so no single task merges them all. The estimation error is less
    than a quarter of the threshold, and the threshold is lowered by that margin, so there are no false negatives.
    """
    top_k_by_bucket = (
        items.filter("product_id IS NOT NULL")
        .select("product_id", (F.spark_partition_id() % SKETCH_BUCKETS).alias("lot"))
        .groupBy("lot")
        .agg(
            F.expr(
                f"approx_top_k(product_id, {20 * inverse_support}, {20 * inverse_support}) AS top"
            )
        )
    )
    return (
        top_k_by_bucket.selectExpr("inline(top) AS (product_id, estimate)")
        .groupBy("product_id")
        .agg(F.sum("estimate").alias("approx_rows"))
        .withColumn("total_rows", items.agg(F.count("product_id")).scalar())
        .filter(4 * inverse_support * F.col("approx_rows") >= 3 * F.col("total_rows"))
    )


def audit_sample(items: DataFrame, sample_size: int = 500, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of each batch's current items by taking the lowest ID hashes.

    Each task applies the limit locally before the shuffle, so a large batch is never sent in full to one task.
    """
    columns = [
        "batch_no",
        "order_id",
        "product_id",
        "status",
        "created_at",
        "sale_price",
    ]
    current_items = get_latest_rows(items, ITEMS, *columns)
    sample_window = Window.partitionBy("batch_no").orderBy(
        F.xxhash64("id", "batch_no", F.lit(seed)), "id"
    )
    batch_sizes = (
        get_latest_rows(items, ITEMS, "batch_no")
        .groupBy("batch_no")
        .agg(F.count("*").alias("batch_items"))
    )
    return (
        current_items.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= sample_size)
        .join(batch_sizes, "batch_no")
        .select("id", *columns, "batch_items")
    )
