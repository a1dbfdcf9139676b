"""Batch-mode transform job: each run computes KPIs from its own items and overwrites the stored rows for those days.

If a day's items span several runs, only the last run's KPIs are kept. Use ``jobs.cumulative`` to
aggregate days across runs, or ``jobs.backfill`` to recompute a date range.

Steps are idempotent: each reads the state from before its batch and writes versions keyed by batch
number, so rerunning a batch or resuming an interrupted one produces the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tillworks.datasets import ITEMS, MONEY, ORDERS
from tillworks.jobs.batches import Batch, list_batch_numbers, run_steps
from tillworks.jobs.product_stage import ProductStagingTable
from tillworks.operators.kpis import category_daily_kpis, order_daily_kpis
from tillworks.operators.pending import (
    category_kpis_per_run,
    union_pending_orders,
    order_kpis_per_run,
    find_pending_orders,
)
from tillworks.storage.kpi_store import CATEGORY_LEVEL, LAYOUTS, ORDER_LEVEL, KpiStore
from tillworks.storage.tables import LogTable, SnapshotTable
from tillworks.storage.warehouse import Warehouse

JOURNAL_SCHEMA = (
    "batch_no bigint, order_rows bigint, item_rows bigint, pending_before bigint, pending_after bigint, "
    f"kpi_rows_written bigint, kpi_rows_rejected bigint, revenue_written {MONEY}"
)


def pending_orders_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of orders with no items yet; ``batch_no`` records when each became pending."""
    return warehouse.snapshots("pending_orders", warehouse.schema_of(ORDERS))


def computed_kpis_table(warehouse: Warehouse, kpi_type: str) -> LogTable:
    """Return the table of KPI rows per run, including those the store rejected or later overwrote."""
    return warehouse.log(f"computed_kpis/{kpi_type}", LAYOUTS[kpi_type].computed_schema)


def run_journal_table(warehouse: Warehouse) -> LogTable:
    """Return the audit table of each run's input, pending and published totals."""
    return warehouse.log("run_journal", JOURNAL_SCHEMA)


def _get_orders_for_run(warehouse: Warehouse, batch: Batch) -> DataFrame:
    return union_pending_orders(
        warehouse.or_empty(batch.orders, ORDERS),
        pending_orders_table(warehouse).read(before=batch.number),
    )


def _publish(warehouse: Warehouse, kpi_type: str, batch: Batch) -> None:
    KpiStore(warehouse).upsert(
        kpi_type,
        computed_kpis_table(warehouse, kpi_type).at(batch.number),
        batch.number,
        stored=True,
    )


def carry_pending_orders(warehouse: Warehouse, batch: Batch) -> None:
    """Carry new and pending orders with no items in this batch forward to the next run."""
    pending_orders = find_pending_orders(
        _get_orders_for_run(warehouse, batch), warehouse.or_empty(batch.items, ITEMS)
    )
    pending_orders_table(warehouse).write(pending_orders, batch.number)


def compute_order_kpis(warehouse: Warehouse, batch: Batch) -> None:
    """Compute order KPIs for the batch's items using the new and pending orders."""
    if batch.items is not None:
        kpis = order_daily_kpis(_get_orders_for_run(warehouse, batch), batch.items)
        computed_kpis_table(warehouse, ORDER_LEVEL).write(kpis, batch.number)


def publish_order_kpis(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert the run's order KPIs into the KPI store by day."""
    _publish(warehouse, ORDER_LEVEL, batch)


def update_product_stage(warehouse: Warehouse, batch: Batch) -> None:
    """Create or upsert into the product staging table. A batch without products leaves it unchanged."""
    if batch.products is not None:
        ProductStagingTable(warehouse).upsert(batch.products, batch.number)


def compute_category_kpis(warehouse: Warehouse, batch: Batch) -> None:
    """Compute category KPIs for the batch's items using the product staging table as of this batch."""
    if batch.items is not None:
        kpis = category_daily_kpis(
            batch.items,
            ProductStagingTable(warehouse).table.read(before=batch.number + 1),
        )
        computed_kpis_table(warehouse, CATEGORY_LEVEL).write(kpis, batch.number)


def publish_category_kpis(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert the run's category KPIs into the KPI store by category and day."""
    _publish(warehouse, CATEGORY_LEVEL, batch)


def write_run_journal(warehouse: Warehouse, batch: Batch) -> None:
    """Write the batch's audit metrics for ``ORDER_STEPS``, computed from the stored tables."""
    store = KpiStore(warehouse)
    pending_table = pending_orders_table(warehouse)
    written_kpis = (
        store.table(ORDER_LEVEL).at(batch.number).filter(f"batch_no = {batch.number}")
    )
    metric_sources = {
        "order_rows": warehouse.or_empty(batch.orders, ORDERS),
        "item_rows": warehouse.or_empty(batch.items, ITEMS),
        "pending_before": pending_table.read(before=batch.number),
        "pending_after": pending_table.at(batch.number),
        "kpi_rows_written": written_kpis,
        "kpi_rows_rejected": store.rejects(ORDER_LEVEL).at(batch.number),
    }
    tagged_dfs = [
        df.selectExpr(
            f"'{name}' AS counter",
            f"{'total_revenue' if df is written_kpis else '0'} AS revenue",
        )
        for name, df in metric_sources.items()
    ]
    entry = reduce(DataFrame.union, tagged_dfs).selectExpr(
        f"{batch.number} AS batch_no",
        *(f"count_if(counter = '{name}') AS {name}" for name in metric_sources),
        f"try_cast(coalesce(sum(revenue), 0) AS {MONEY}) AS revenue_written",
    )
    run_journal_table(warehouse).write(entry, batch.number)


ORDER_STEPS = (carry_pending_orders, compute_order_kpis, publish_order_kpis)
CATEGORY_STEPS = (update_product_stage, compute_category_kpis, publish_category_kpis)
ALL_STEPS = (*ORDER_STEPS, write_run_journal, *CATEGORY_STEPS)


def transform_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Run all steps for one batch, updating pending orders, staged products, both KPI tables and the journal."""
    run_steps(warehouse, ALL_STEPS, [batch])


def rebuild_order_kpis(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> None:
    """Populate a new order KPI table and its rejects in a single pass, matching the output of one run per batch."""
    last_batch_no = max(list_batch_numbers(items), default=0)
    KpiStore(warehouse).upsert(
        ORDER_LEVEL, order_kpis_per_run(orders, items), last_batch_no
    )


def rebuild_category_kpis(
    warehouse: Warehouse, items: DataFrame, products: DataFrame
) -> None:
    """Populate a new category KPI table and its rejects in a single pass, matching the output of one run per batch."""
    last_batch_no = max(list_batch_numbers(items), default=0)
    KpiStore(warehouse).upsert(
        CATEGORY_LEVEL, category_kpis_per_run(items, products), last_batch_no
    )
