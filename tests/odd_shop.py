"""Generate a small shop dataset of edge cases. All data, including malformed files and reports, is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.datasets import DATASETS, ITEMS, MONEY, ORDERS, PRODUCTS, Dataset
from tillworks.sources.shop import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}

START = datetime(2023, 11, 27, tzinfo=UTC)
BATCHES = [0, 2, 3, 7, 8, 5_000_000_000]
STATUSES = [
    "returned",
    "returned",
    "delivered",
    "shipped",
    "Returned",
    "returned ",
    "on hold",
    "",
]
CATEGORIES = [
    "Toys",
    "toys",
    "Toys ",
    "Café",
    "Cafe\u0301",
    "",
    "\U0001f9f8",
    "\uff21",
    'Pots, "pans"',
]
EDGE_CASE_FIELDS = [
    "",
    "NA",
    '"null"',
    "007",
    "-0",
    "10.005",
    "-10.005",
    '"12,50"',
    "$19.99",
    " 5",
    "1e3",
    "2147483648",
    "9" * 19,
    "2024-02-30 10:00:00",
    "2024-01-05T23:59:59.999999Z",
    "2024-01-05 24:00:00",
    "2024-01-05",
]


def _generate_row(rng: Random, dataset: Dataset) -> dict:
    """Generate a random row. Small ID ranges give most keys multiple versions; one product and one order are hot keys."""
    date_offset = timedelta(weeks=rng.randrange(16), days=rng.choice([0, 0, 6]))
    created_at = (
        START
        + date_offset
        + timedelta(microseconds=rng.choice([0, -1, 3_600_000_001, 21_600_000_000]))
    )
    values = {
        "id": rng.randrange(-2, 30 if dataset is PRODUCTS else 900),
        "order_id": rng.choice([7, *(rng.randrange(-2, 90) for _ in range(4))]),
        "user_id": rng.randrange(25),
        "product_id": rng.choice([3, rng.randrange(34), rng.randrange(12)]),
        "status": rng.choice(STATUSES),
        "created_at": created_at,
        **{
            name: created_at + timedelta(hours=rng.uniform(-20, 200))
            for name in ORDERS.columns[4:7]
        },
        "num_of_item": rng.choice([-1, 0, 1, 2, 3, 9, 2**31 - 1]),
        "category": rng.choice(CATEGORIES),
        "name": rng.choice(["kite", "red kite", "x" * 3000]),
        "department": rng.choice(["Home", "home"]),
        "brand": rng.choice(["Acme", "Bolt"]),
        **{
            name: Decimal(rng.randrange(-500, 9000)) / 100
            for name in ("sale_price", "retail_price", "cost")
        },
    }
    return {
        name: None if rng.random() < 0.08 else values[name] for name in dataset.columns
    }


def _generate_batch_rows(rng: Random, dataset: Dataset, count: int) -> list[dict]:
    batches = rng.sample(BATCHES, len(BATCHES) - 1)
    rows = [_generate_row(rng, dataset) for _ in range(count)]
    return [
        {**row, "batch_no": rng.choice(batches)}
        for row in rows + rng.choices(rows, k=count // 3)
    ]


def _generate_csv_field(rng: Random, value: object, required: bool) -> str:
    if value is None:
        return "1" if required else rng.choice(EDGE_CASE_FIELDS)
    text = str(value.replace(tzinfo=None) if isinstance(value, datetime) else value)
    return (
        '"' + text.replace('"', '""') + '"'
        if "," in text or rng.random() < 0.1
        else text
    )


def _generate_csv_body(rng: Random, dataset: Dataset) -> str | None:
    header = rng.sample(dataset.columns, len(dataset.columns))
    rows = [_generate_row(rng, dataset) for _ in range(rng.choice([0, 5, 40]))]
    lines = [
        ",".join(
            _generate_csv_field(rng, row[name], name in dataset.not_null)
            for name in header
        )
        for row in rows
    ]
    match rng.randrange(24):
        case 0:
            return rng.choice([None, "", "\ufeff", "\r\n\n"])
        case 1:
            header = [f" {name.upper()}" for name in header]
        case 2:
            header[0] = '"' + header[0]
        case 3:
            lines.append(rng.choice(['"open', '"a"b', "," * 20]))
        case 4:
            lines.append("NULL")
        case 5:
            header = [
                name.replace("sale_price", "price").replace("product_id", "sku")
                for name in header
            ]
        case 6 | 7:
            header += ["note", header[0], ""]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join([",".join(header), *lines])
        + rng.choice(["", line_ending])
    )


def _generate_landing_objects(rng: Random) -> list[dict]:
    keys = [
        f"{dataset.name}/{name}.csv"
        for dataset in DATASETS
        for name in ("a", "deep/b c.csv", "é%20")
    ]
    unmatched_keys = [
        "orders_old/a.csv",
        "orders/a.CSV",
        "archive/orders/a.csv",
        "orders",
        "orders.csv",
    ]
    objects = [
        {"uri": "no-bucket.csv", "batch_no": 0, "landed_at": START, "body": "id"}
    ]
    for batch_no in [*BATCHES, 4]:
        for key in rng.sample(keys, rng.choice([2, 6, 8])) + rng.sample(
            unmatched_keys, 1
        ):
            dataset = next(
                (dataset for dataset in DATASETS if key.startswith(f"{dataset.name}/")),
                ORDERS,
            )
            uri = f"s3://raw/{key}"
            body = _generate_csv_body(rng, dataset)
            objects.append(
                {"uri": uri, "batch_no": batch_no, "landed_at": START, "body": body}
            )
    return objects + [
        {**row, "uri": row["uri"].replace("raw", "again")}
        for row in rng.sample(objects[1:], 6)
    ]


def _generate_report(rng: Random) -> str | None:
    def randomly_corrupt_fields(fields: dict) -> dict:
        invalid_values = [None, "true", 1, 2.5, [], {}, [1, "a", None, "a"]]
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.95
        }
        return {
            name: value if rng.random() < 0.85 else rng.choice(invalid_values)
            for name, value in sampled_fields.items()
        }

    summary = {
        "file_type": "orders",
        "total_files": 3,
        "number_validated": 2**40,
        "files_failed_to_validate": ["a", "A", "a"],
        "validation_success": False,
    }
    summaries = [randomly_corrupt_fields(summary) for _ in range(rng.randrange(4))]
    report = randomly_corrupt_fields(
        {"event_id": "17", "validated_status": rng.random() < 0.8, "summary": summaries}
    )
    text = json.dumps(
        {"Validated_Status": True, **report}, indent=rng.choice([None, 2])
    )
    return (
        text
        if rng.random() < 0.8
        else rng.choice([None, "", "null", text[:-1], text + "}", f"[{text}]"])
    )


def _generate_executions(rng: Random) -> list[dict]:
    rows = [
        {
            "execution_id": execution_id,
            "storefront": rng.choice(["north", "North", "south"]),
            "triggered_at": START
            + timedelta(days=rng.randrange(30), microseconds=999_999),
            "file_uri": rng.choice([None, "s3://raw/orders/100%.csv"]),
            "validator_exit": rng.choice([0] * 10 + [1, None]),
            "report": _generate_report(rng),
            "transform_exit": rng.choice([0] * 10 + [-9, None]),
        }
        for execution_id in range(150)
    ]
    return rows + rows[:10]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows keyed by table name. The output is deterministic for a given seed."""
    rng = Random(seed)
    scheduled_batches = [0, 1, 2, 3, 7, 8]
    return {
        "shop_orders": _generate_batch_rows(rng, ORDERS, 200),
        "order_items": _generate_batch_rows(rng, ITEMS, 1200),
        "products": _generate_batch_rows(rng, PRODUCTS, 60),
        "drop_files": _generate_landing_objects(rng),
        "scheduled_runs": [
            {
                "batch_no": batch_no,
                "triggered_at": START + timedelta(weeks=2 * batch_no),
            }
            for batch_no in scheduled_batches
        ],
        "execution_log": _generate_executions(rng),
    }


def generate_skewed_tables(seed: int) -> dict[str, list[dict]]:
    """Return the tables from ``generate_edge_case_tables`` with skewed keys in ``order_items``.

    A third of the items share one order, another third share one product, and half share one user.
    """
    tables = generate_edge_case_tables(seed)
    hot_key_row = next(
        row
        for row in tables["order_items"]
        if None not in (row["order_id"], row["product_id"], row["user_id"])
    )
    skewed_buckets = {"order_id": (0, 3), "product_id": (1, 4), "user_id": (0, 2, 4)}
    tables["order_items"] = [
        row
        | {
            key: hot_key_row[key]
            for key, buckets in skewed_buckets.items()
            if i % 6 in buckets
        }
        for i, row in enumerate(tables["order_items"])
    ]
    return tables


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the shop tables as Parquet files. Any table missing from ``tables`` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, schema.split(", "))
        ]
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            folder / f"{name}.parquet",
        )
    return str(folder)
