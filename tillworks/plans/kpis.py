"""Queries for the KPI tables and the transform job that publishes them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import kpi_audits
from tillworks.concurrency import run_concurrently
from tillworks.jobs import backfill, transform
from tillworks.jobs.batches import split_into_batches, run_steps
from tillworks.operators import kpis
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse


def order_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily orders, units, return rate, customers and revenue, treating all input as one batch.

    Item rows are grouped by their order's date, which is null for items with no matching order. The metrics
    are defined in ``operators.kpis``.
    """
    shop = Shop(spark, folder)
    return kpis.order_daily_kpis(shop.orders, shop.items)


def category_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue, average order value and return rate per category, treating all input as one batch.

    Item rows are dated by their own timestamp, and unknown products are grouped under a null category.
    """
    shop = Shop(spark, folder)
    return kpis.category_daily_kpis(shop.items, shop.products).drop("total_orders")


def order_grain_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily KPIs at order grain.

    The published KPIs count item rows, which inflates units and return rates. This query counts each order
    once.
    """
    shop = Shop(spark, folder)
    return kpis.order_grain_kpis(shop.orders, shop.items)


def transform_run_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform once per batch and return the stored order KPI table.

    Each run joins its own items to its new and pending orders, and overwrites the affected days.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    items_df = shop.items.select("order_id", "sale_price", "batch_no")
    run_steps(
        warehouse,
        transform.ORDER_STEPS,
        split_into_batches(orders=shop.orders, items=items_df),
    )
    return KpiStore(warehouse).table(ORDER_LEVEL).read()


def transform_run_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform once per batch and return the stored category KPI table.

    Each run uses the catalogue as of its batch, so later category changes do not affect days already stored.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    items_df = shop.items.select(
        "order_id", "product_id", "status", "created_at", "sale_price", "batch_no"
    )
    run_steps(
        warehouse,
        transform.CATEGORY_STEPS,
        split_into_batches(items=items_df, products=shop.products),
    )
    return KpiStore(warehouse).table(CATEGORY_LEVEL).read()


def carry_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders still waiting for items after one run per batch.

    Orders often arrive one batch before their items, so they are carried forward to supply the order date.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    for batch in split_into_batches(
        orders=shop.orders, items=shop.items.select("order_id", "batch_no")
    ):
        transform.carry_pending_orders(warehouse, batch)
    return (
        transform.pending_orders_table(warehouse)
        .read()
        .withColumnRenamed("batch_no", "pending_since")
    )


def rebuilt_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the order KPI table from history, upserting the rows of all runs in a single pass."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    transform.rebuild_order_kpis(warehouse, shop.orders, shop.items)
    return KpiStore(warehouse).table(ORDER_LEVEL).read()


def rebuilt_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the category KPI table from history, upserting the rows of all runs in a single pass."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    transform.rebuild_category_kpis(warehouse, shop.items, shop.products)
    return KpiStore(warehouse).table(CATEGORY_LEVEL).read()


def kpi_sink_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the KPI store rejected in each run, with the rejection reason.

    Their revenue is missing from the published tables, usually because they have no order or category.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    run_concurrently(
        spark,
        lambda: transform.rebuild_order_kpis(warehouse, shop.orders, shop.items),
        lambda: transform.rebuild_category_kpis(warehouse, shop.items, shop.products),
    )
    return KpiStore(warehouse).all_rejects()


def backfill_order_kpis(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 12, 1),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Backfill a date range from full history and return the stored order KPI table.

    This corrects the days for which batch mode kept only the last run's values.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    transform.rebuild_order_kpis(warehouse, shop.orders, shop.items)
    backfill.backfill_order_kpis(warehouse, shop.orders, shop.items, first, last)
    return _with_backfill_flag(KpiStore(warehouse).table(ORDER_LEVEL).read())


def backfill_category_kpis(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 12, 1),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Backfill a date range from full history and return the stored category KPI table."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    transform.rebuild_category_kpis(warehouse, shop.items, shop.products)
    backfill.backfill_category_kpis(warehouse, shop.items, shop.products, first, last)
    return _with_backfill_flag(KpiStore(warehouse).table(CATEGORY_LEVEL).read())


def _with_backfill_flag(stored: DataFrame) -> DataFrame:
    return stored.selectExpr("* EXCEPT (batch_no)", "batch_no IS NULL AS backfilled")


def kpi_restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build a changelog of how each batch restated the daily order counts and revenue.

    Replaying the inserts, updates and deletes in order reproduces the values as of any batch.
    """
    shop = Shop(spark, folder)
    return kpi_audits.build_restatement_log(shop.orders, shop.items)


def kpi_overwrite_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily drift between the last-write-wins KPI table and full history.

    This shows which days need a backfill and whether cumulative mode is worth its cost.
    """
    shop = Shop(spark, folder)
    return kpi_audits.compute_kpi_drift(
        rebuilt_order_kpis(spark, folder), shop.orders, shop.items
    )


def kpi_revenue_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily revenue between the order KPIs and the category KPIs.

    The difference is split into items with no category, items with no order and items dated on another day.
    """
    shop = Shop(spark, folder)
    return kpi_audits.reconcile_revenue(shop.orders, shop.items, shop.products)


def uncategorised_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products whose sales are missing from the category KPIs.

    Each product's affected revenue is included to help catalogue maintainers prioritise fixes.
    """
    shop = Shop(spark, folder)
    return kpi_audits.find_uncategorised_revenue(shop.items, shop.products)
