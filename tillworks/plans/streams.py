"""Replay the shop's batches through the streaming jobs over several triggers, restarting between triggers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.datasets import PRODUCTS
from tillworks.operators.versions import get_latest_rows
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming import ingest, items, orders
from tillworks.streaming.kpis import maintain_kpis
from tillworks.streaming.replay import replay


def stream_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files as a stream and return the loaded and quarantined counts per batch.

    Each file is processed once, on arrival, without waiting for a scheduled run or a validation gate.
    """
    warehouse = Warehouse.scratch(spark)
    replay(ingest.ingest_files, warehouse, objects=Shop(spark, folder).objects)
    return ingest.get_ingestion_counts(warehouse)


def stream_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order KPI table, maintained from the order and item streams.

    Late data is never dropped: a correction restates both its previous date and its new date.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(maintain_kpis, warehouse, items=shop.items, orders=shop.orders)
    return KpiStore(warehouse).table(ORDER_LEVEL).read().drop("batch_no")


def stream_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category KPI table, maintained from the item and product streams.

    When a product arrives late or changes category, its earlier sales are reassigned to its current category.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(maintain_kpis, warehouse, items=shop.items, products=shop.products)
    return KpiStore(warehouse).table(CATEGORY_LEVEL).read().drop("batch_no")


def stream_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily overview of both KPI tables, maintained by one query over all three streams."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(
        maintain_kpis,
        warehouse,
        items=shop.items,
        orders=shop.orders,
        products=shop.products,
    )
    return KpiStore(warehouse).daily_overview()


def stream_dedup_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the item stream.

    Downstream aggregations then count a re-sent row once and still receive actual updates.
    """
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(items.drop_resent_items, warehouse, items=Shop(spark, folder).items)
    return items.distinct_items_table(warehouse).read()


def stream_sliding_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute category revenue over 24-hour windows that slide by six hours.

    This shows changes in sales before the end of the day.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    product_categories = warehouse.publish(
        "product_categories", get_latest_rows(shop.products, PRODUCTS, "category")
    )
    replay(
        partial(items.track_sliding_revenue, product_stage=product_categories),
        warehouse,
        items=shop.items,
    )
    return items.revenue_windows_table(warehouse).read()


def stream_close_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, finalised after seven days, along with late-arriving totals.

    Use this for accounts that must not be restated: late items are recorded separately and never change a closed day.
    """
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(items.close_days, warehouse, items=Shop(spark, folder).items)
    return items.get_daily_totals(warehouse)


def stream_match_orders_items(spark: SparkSession, folder: str) -> DataFrame:
    """Join items to their orders, regardless of which arrives first.

    Both sides are buffered indefinitely, so this keeps the items that per-run matching drops.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(
        orders.match_items_to_orders, warehouse, orders=shop.orders, items=shop.items
    )
    return orders.matched_items_table(warehouse).read()


def stream_order_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order completion events.

    An order is emitted once, when it reaches its declared item count, so that downstream processing can begin.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(
        orders.announce_completed_orders,
        warehouse,
        orders=shop.orders,
        items=shop.items,
    )
    return orders.completed_orders_table(warehouse).read()


def stream_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an event for every order status change.

    The feed sends full order snapshots; these events save consumers from comparing them.
    """
    warehouse = Warehouse.scratch(spark, ID_TYPE)
    replay(orders.emit_status_changes, warehouse, orders=Shop(spark, folder).orders)
    return orders.status_events_table(warehouse).read()
