"""Queries that maintain the order, item and product tables and audit their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import feed_quality
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.jobs.batches import split_into_batches, run_steps
from tillworks.jobs.cumulative import count_merges, merge_counts, merge_histories
from tillworks.jobs.product_stage import ProductStagingTable
from tillworks.operators.enrichment import build_item_facts
from tillworks.operators.versions import deduplicate_rows, build_version_history
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.warehouse import Warehouse


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every batch into the product staging table and return the table.

    Batches contain only new and changed products, so only the staging table holds the full catalogue.
    """
    staging = ProductStagingTable(Warehouse.scratch(spark, ID_TYPE))
    for batch in split_into_batches(products=Shop(spark, folder).products):
        staging.upsert(batch.products, batch.number)
    return staging.table.read()


def merge_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch into the order and item histories and count the rows inserted, updated and skipped.

    Every input row is counted, so batches that are mostly duplicates or rejects are easy to spot.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    run_steps(
        warehouse,
        [merge_histories, count_merges],
        split_into_batches(orders=shop.orders, items=shop.items),
    )
    return merge_counts(warehouse).read()


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SCD Type 2 product history, with the range of batches in which each version was valid.

    Use it to look up a product's category or cost at the time of a sale.
    """
    return Warehouse.scratch(spark).publish(
        "product_versions",
        build_version_history(Shop(spark, folder).products, PRODUCTS),
    )


def curated_item_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact table of sold items, enriched with order and product attributes.

    It has exactly one row per current item, so analysts can aggregate it without deduplicating or joining.
    """
    shop = Shop(spark, folder)
    return Warehouse.scratch(spark).publish(
        "item_facts", build_item_facts(shop.items, shop.orders, shop.products)
    )


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order rows, each with its occurrence count and first and last batch.

    Only exact duplicates are removed; versions of an order that differ in any column are all kept.
    """
    return deduplicate_rows(Shop(spark, folder).orders, ORDERS)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with no matching items in any batch.

    These orders are excluded from all KPIs. Their age in runs and days helps distinguish late from missing data.
    """
    shop = Shop(spark, folder)
    return feed_quality.find_orders_without_items(
        shop.orders, shop.items, shop.schedule
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find order, item and product keys that were received more than once.

    Exact duplicates and updates are expected; conflicting rows for a key in one batch suggest an upstream bug.
    """
    shop = Shop(spark, folder)
    return (
        feed_quality.find_duplicate_keys(shop.orders, ORDERS)
        .union(feed_quality.find_duplicate_keys(shop.items, ITEMS))
        .union(feed_quality.find_duplicate_keys(shop.products, PRODUCTS))
    )


def orphan_items_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's matched and orphaned revenue when items are joined to orders one run at a time.

    In batch mode, an item is orphaned if its order is late, missing, or no longer pending after an earlier match.
    """
    shop = Shop(spark, folder)
    return feed_quality.count_orphan_items(shop.orders, shop.items)


def order_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders with their items and return the mismatches.

    Either side may be missing, or the two may differ in item count, customer or return status.
    """
    shop = Shop(spark, folder)
    return feed_quality.reconcile_orders(shop.orders, shop.items)


def row_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders and items with invalid timestamps, statuses or amounts.

    These rows pass file validation, which checks only for missing columns and nulls.
    """
    shop = Shop(spark, folder)
    return feed_quality.find_rule_violations(shop.orders, ORDERS).union(
        feed_quality.find_rule_violations(shop.items, ITEMS)
    )


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the arrival latency of orders and items, in days until they reach a run.

    The upper percentiles show how long a day's metrics keep changing, and therefore when they can be finalised.
    """
    shop = Shop(spark, folder)
    order_latency_df = feed_quality.compute_arrival_latency(
        shop.orders, ORDERS, shop.schedule
    )
    return order_latency_df.union(
        feed_quality.compute_arrival_latency(shop.items, ITEMS, shop.schedule)
    )
