"""Two small example batches with hand-checkable KPIs, plus row builders. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillworks.datasets import ITEMS, ORDERS, PRODUCTS, Dataset
from tillworks.jobs.batches import Batch
from tillworks.sources.landing import OBJECT_SCHEMA
from tillworks.storage.tables import create_small_df


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(
    batch_no: int,
    order_id: str | None,
    user_id: str,
    status: str,
    created_at: str,
    n_items: int | None,
) -> tuple:
    return (
        order_id,
        user_id,
        status,
        parse_utc(created_at),
        None,
        None,
        None,
        n_items,
        batch_no,
    )


def make_item(
    batch_no: int,
    item_id: str,
    order_id: str,
    product_id: str,
    status: str,
    created_at: str,
    price: str,
) -> tuple:
    return (
        item_id,
        order_id,
        "u",
        product_id,
        status,
        parse_utc(created_at),
        None,
        None,
        None,
        Decimal(price),
        batch_no,
    )


def make_product(batch_no: int, product_id: str | None, category: str | None) -> tuple:
    return (
        product_id,
        category,
        "name",
        "department",
        "brand",
        Decimal("12.00"),
        Decimal("5.00"),
        batch_no,
    )


# i4 arrives before its order and has an unknown product; i6 arrives after its order was released; o3 is duplicated.
ROWS = {
    PRODUCTS: [make_product(1, "p1", "Books"), make_product(1, "p2", "Toys")],
    ORDERS: [
        order(1, "o1", "u1", "returned", "2024-03-01 09:00", 2),
        order(1, "o2", "u1", "delivered", "2024-03-01 23:50", 2),
        order(1, "o3", "u2", "shipped", "2024-03-01 12:00", 1),
        order(2, "o3", "u2", "shipped", "2024-03-01 12:00", 1),
        order(2, "o4", "u3", "shipped", "2024-03-02 08:00", 1),
    ],
    ITEMS: [
        make_item(1, "i1", "o1", "p1", "returned", "2024-03-01 09:00", "10.00"),
        make_item(1, "i2", "o1", "p1", "returned", "2024-03-01 09:00", "10.05"),
        make_item(1, "i3", "o2", "p2", "delivered", "2024-03-02 00:10", "20.00"),
        make_item(1, "i4", "o4", "p9", "shipped", "2024-03-02 08:00", "7.00"),
        make_item(2, "i5", "o3", "p1", "shipped", "2024-03-01 12:00", "5.00"),
        make_item(2, "i6", "o2", "p2", "delivered", "2024-03-02 00:10", "3.00"),
    ],
}

# Expected KPI tables after both batches, in batch mode and in cumulative mode.
LAST_RUN_ORDER_KPIS = Counter(
    [("2024-03-01", 1, 1, Decimal("0.00"), 1, Decimal("5.00"))]
)
LAST_RUN_CATEGORY_KPIS = Counter(
    [
        ("Books", "2024-03-01", Decimal("5.00"), Decimal("5.00"), Decimal("0.00")),
        ("Toys", "2024-03-02", Decimal("3.00"), Decimal("3.00"), Decimal("0.00")),
    ]
)
COMPLETE_ORDER_KPIS = Counter(
    [
        ("2024-03-01", 3, 9, Decimal("66.67"), 2, Decimal("48.05")),
        ("2024-03-02", 1, 1, Decimal("0.00"), 1, Decimal("7.00")),
    ]
)
COMPLETE_CATEGORY_KPIS = Counter(
    [
        ("Books", "2024-03-01", Decimal("25.05"), Decimal("12.53"), Decimal("100.00")),
        ("Toys", "2024-03-02", Decimal("23.00"), Decimal("23.00"), Decimal("0.00")),
    ]
)


def frame(spark: SparkSession, dataset: Dataset, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, dataset.schema())


def get_batch_rows(dataset: Dataset, batch_no: int) -> list[tuple]:
    return [row for row in ROWS[dataset] if row[-1] == batch_no]


def make_example_batch(spark: SparkSession, batch_no: int) -> Batch:
    """Build example batch 1 or 2. Batch 2 has no products."""
    rows_by_dataset = {
        dataset: get_batch_rows(dataset, batch_no)
        for dataset in (ORDERS, ITEMS, PRODUCTS)
    }
    return Batch(
        batch_no,
        *(
            frame(spark, dataset, rows) if rows else None
            for dataset, rows in rows_by_dataset.items()
        ),
    )


def rows_to_csv(dataset: Dataset, rows: Sequence[tuple]) -> str:
    """Serialize rows as a valid CSV file with a header, omitting the batch number."""
    fields = [
        [
            "" if value is None else str(value).removesuffix("+00:00")
            for value in row[:-1]
        ]
        for row in rows
    ]
    return "".join(",".join(line) + "\n" for line in [dataset.columns, *fields])


def make_example_files(batch_no: int) -> dict[str, str]:
    """Return example batch 1 or 2 as a mapping of object key to CSV content."""
    rows_by_dataset = {dataset: get_batch_rows(dataset, batch_no) for dataset in ROWS}
    return {
        f"{dataset.name}/part{batch_no}.csv": rows_to_csv(dataset, rows)
        for dataset, rows in rows_by_dataset.items()
        if rows
    }


def make_landing_objects(
    spark: SparkSession, files_by_batch: dict[int, dict[str, str | None]]
) -> DataFrame:
    """Build a DataFrame of objects in the ``raw`` bucket from each batch's mapping of object key to content."""
    rows = [
        (f"s3://raw/{key}", batch_no, parse_utc("2024-03-03"), body)
        for batch_no, files in files_by_batch.items()
        for key, body in files.items()
    ]
    return create_small_df(spark, rows, OBJECT_SCHEMA)
