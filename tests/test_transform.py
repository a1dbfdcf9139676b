"""Tests for the KPI definitions and both transform modes, using hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests import examples
from tests.comparing import row_multiset, read_stored_kpis
from tests.examples import make_example_batch, frame, make_item, order, make_product
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.jobs.backfill import backfill_order_kpis
from tillworks.jobs.batches import Batch, list_batch_numbers
from tillworks.jobs.cumulative import compact_logs, update_all_kpis
from tillworks.jobs.transform import (
    pending_orders_table,
    run_journal_table,
    transform_batch,
)
from tillworks.operators.kpis import category_daily_kpis, order_daily_kpis
from tillworks.sources.shop import Shop
from tillworks.storage.kpi_store import ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def test_order_kpis_count_item_rows_and_group_orphans_under_null_date(spark):
    batch = make_example_batch(spark, 1)
    assert row_multiset(order_daily_kpis(batch.orders, batch.items)) == Counter(
        [
            (MARCH_1, 2, 6, Decimal(100), 1, Decimal("40.05")),
            (None, 1, None, Decimal(0), 0, Decimal(7)),
        ]
    )


def test_category_kpis_use_item_date_and_status(spark):
    batch = make_example_batch(spark, 1)
    assert row_multiset(
        category_daily_kpis(batch.items, batch.products).drop("total_orders")
    ) == Counter(
        [
            ("Books", MARCH_1, Decimal("20.05"), Decimal("20.05"), Decimal(200)),
            ("Toys", MARCH_2, Decimal(20), Decimal(20), Decimal(0)),
            (None, MARCH_2, Decimal(7), Decimal(7), Decimal(0)),
        ]
    )


def test_batch_mode_is_last_write_wins_and_idempotent(spark, warehouse):
    for batch_no in (1, 2, 1, 2):
        transform_batch(warehouse, make_example_batch(spark, batch_no))

    assert read_stored_kpis(warehouse) == (
        examples.LAST_RUN_ORDER_KPIS,
        examples.LAST_RUN_CATEGORY_KPIS,
    )
    assert row_multiset(pending_orders_table(warehouse).read(), "order_id") == Counter(
        [("o4",)]
    )
    assert row_multiset(
        KpiStore(warehouse).rejects(ORDER_LEVEL).read(), "batch_no", "reason", "revenue"
    ) == Counter([(1, "null_date", Decimal(7)), (2, "null_date", Decimal(3))])
    assert row_multiset(run_journal_table(warehouse).read()) == Counter(
        [(1, 3, 4, 0, 1, 1, 1, Decimal("40.05")), (2, 2, 2, 1, 1, 1, 1, Decimal(5))]
    )


def test_pending_orders_match_items_from_later_batch(spark, warehouse):
    transform_batch(warehouse, Batch(1, orders=make_example_batch(spark, 1).orders))
    assert KpiStore(warehouse).table(ORDER_LEVEL).latest() is None
    transform_batch(warehouse, Batch(2, items=make_example_batch(spark, 2).items))
    assert read_stored_kpis(warehouse)[0] == Counter(
        [("2024-03-01", 2, 3, Decimal(0), 2, Decimal(8))]
    )
    assert row_multiset(
        pending_orders_table(warehouse).read(), "order_id", "batch_no"
    ) == Counter([("o1", 1)])


def test_cumulative_mode_applies_corrections_and_drops_empty_days(spark, warehouse):
    for batch_no in (1, 2, 2):
        update_all_kpis(warehouse, make_example_batch(spark, batch_no))
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )

    corrections = Batch(
        3,
        orders=frame(
            spark, ORDERS, [order(3, "o4", "u3", "returned", "2024-03-05 08:00", 1)]
        ),
        items=frame(
            spark,
            ITEMS,
            [make_item(3, "i4", "o4", "p2", "returned", "2024-03-02 08:00", "8.00")],
        ),
        products=frame(spark, PRODUCTS, [make_product(3, "p2", "Games")]),
    )
    update_all_kpis(warehouse, corrections)
    order_kpis, category_kpis = read_stored_kpis(warehouse)
    assert {(day, revenue) for day, *_, revenue in order_kpis} == {
        ("2024-03-01", Decimal("48.05")),
        ("2024-03-05", 8),
    }
    assert {(name, revenue) for name, _, revenue, *_ in category_kpis} == {
        ("Books", Decimal("25.05")),
        ("Games", 31),
    }


def test_backfill_overwrites_only_requested_date_range(spark, warehouse):
    order_dates = {"o8": "2024-02-28", "o9": "2024-02-29"}
    stale_orders = frame(
        spark,
        ORDERS,
        [order(1, key, "u", "shipped", day, 1) for key, day in order_dates.items()],
    )
    stale_items = frame(
        spark,
        ITEMS,
        [
            make_item(1, key, key, "p1", "shipped", day, "1")
            for key, day in order_dates.items()
        ],
    )
    transform_batch(warehouse, Batch(1, stale_orders, stale_items))

    history = [
        frame(spark, dataset, examples.ROWS[dataset]) for dataset in (ORDERS, ITEMS)
    ]
    for _ in range(2):
        backfill_order_kpis(warehouse, *history, first=date(2024, 2, 29), last=MARCH_1)
        assert row_multiset(
            KpiStore(warehouse).read(ORDER_LEVEL), "order_date", "total_revenue"
        ) == Counter([("2024-02-28", Decimal(1)), ("2024-03-01", Decimal("48.05"))])
    with pytest.raises(ValueError, match="before it starts"):
        backfill_order_kpis(warehouse, *history, first=MARCH_2, last=MARCH_1)


def test_late_rows_and_category_changes_read_only_affected_partitions(spark, warehouse):
    def make_monthly_item(batch_no: int, month: int, price: str) -> tuple:
        key = month * 2**20
        return make_item(
            batch_no, f"i{key}", f"o{key}", f"p{key}", "", f"2024-0{month}-01", price
        )

    def make_batch(batch_no: int, orders: list, items: list, products: list) -> Batch:
        tables = zip((ORDERS, ITEMS, PRODUCTS), (orders, items, products), strict=True)
        return Batch(
            batch_no, *(frame(spark, dataset, rows) for dataset, rows in tables)
        )

    months = range(1, 6)
    orders = [
        order(1, f"o{month * 2**20}", "u", "", f"2024-0{month}-01", 1)
        for month in months
    ]
    products = [make_product(1, f"p{month * 2**20}", "Toys") for month in months]
    update_all_kpis(
        warehouse,
        make_batch(
            1, orders, [make_monthly_item(1, month, "1") for month in months], products
        ),
    )

    # Corrupt the unaffected partitions to verify pruning: reading any of these files would fail the run.
    unaffected_partitions = {
        f"key_range={range_id}"
        for month in (2, 4)
        for range_id in (month * 2**20, 202400 + month)
    }
    files_to_corrupt = [
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if path.parent.name in unaffected_partitions
    ]
    assert len(files_to_corrupt) == 14
    for path in files_to_corrupt:
        path.write_bytes(b"unreadable")

    updated_products = [make_product(2, f"p{3 * 2**20}", "Books")]
    update_all_kpis(
        warehouse,
        make_batch(
            2,
            [],
            [make_monthly_item(2, 1, "7"), make_monthly_item(2, 5, "9")],
            updated_products,
        ),
    )
    kpi_rows = sorted(
        (day, category, revenue)
        for category, day, revenue, *_ in read_stored_kpis(warehouse)[1]
    )
    assert [row[1:] for row in kpi_rows] == [
        ("Toys", 7),
        ("Toys", 1),
        ("Books", 1),
        ("Toys", 1),
        ("Toys", 9),
    ]


def test_compaction_between_runs_preserves_kpis(spark, folders):
    shop = Shop(spark, folders["odd"])
    *_, second_last, last = batch_numbers = list_batch_numbers(shop.items)
    predicates = [
        f"batch_no < {batch_numbers[1]}",
        f"batch_no BETWEEN {batch_numbers[1]} AND {second_last}",
        f"batch_no > {second_last}",
    ]
    compacted, full_load = (Warehouse.scratch(spark, "bigint") for _ in range(2))
    for batch_no, predicate in enumerate(predicates):
        compact_logs(compacted)
        batch_dfs = (
            table.filter(predicate)
            for table in (shop.orders, shop.items, shop.products)
        )
        update_all_kpis(compacted, Batch(batch_no, *batch_dfs))
    update_all_kpis(full_load, Batch(last, shop.orders, shop.items, shop.products))
    assert read_stored_kpis(compacted) == read_stored_kpis(full_load)
