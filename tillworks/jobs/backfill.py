"""Backfill a date range of a KPI table from full history, leaving other dates unchanged.

Rows in the range that the history no longer produces are deleted. The date filter is applied only
to current records, because a correction can move an order or item into or out of the range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillworks.operators.kpis import full_history_category_kpis, full_history_order_kpis
from tillworks.storage.kpi_store import (
    CATEGORY_LEVEL,
    ORDER_LEVEL,
    KpiStore,
    order_date_between,
)
from tillworks.storage.warehouse import Warehouse


def backfill_order_kpis(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, first: date, last: date
) -> None:
    """Recompute the order KPIs from ``first`` to ``last`` inclusive."""
    _overwrite_date_range(
        warehouse, ORDER_LEVEL, full_history_order_kpis(orders, items), first, last
    )


def backfill_category_kpis(
    warehouse: Warehouse, items: DataFrame, products: DataFrame, first: date, last: date
) -> None:
    """Recompute the category KPIs from ``first`` to ``last`` inclusive, using the current product catalogue."""
    _overwrite_date_range(
        warehouse,
        CATEGORY_LEVEL,
        full_history_category_kpis(items, products),
        first,
        last,
    )


def _overwrite_date_range(
    warehouse: Warehouse, kpi_type: str, kpis: DataFrame, first: date, last: date
) -> None:
    if last < first:
        raise ValueError(f"The range ends on {last}, before it starts on {first}")
    in_range = order_date_between(first, last)
    KpiStore(warehouse).restate(kpi_type, kpis.filter(in_range), clear=in_range)
