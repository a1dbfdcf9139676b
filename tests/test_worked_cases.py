"""Tests for the built-in queries on small synthetic inputs with hand-written expected rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import odd_shop
from tests.comparing import row_multiset
from tests.examples import make_example_files, parse_utc
from tillworks.plans import steps, workflow

PRODUCTS, ORDERS, ITEMS = make_example_files(1).items()
BAD_PRODUCTS = ("products/bad.csv", "id\n1\n")
# No files arrive for runs 2 and 4, and batch 6 has no scheduled run.
DELIVERIES = {
    1: [BAD_PRODUCTS, ORDERS],
    3: [PRODUCTS, ITEMS],
    5: [BAD_PRODUCTS, ITEMS],
    6: [ORDERS],
}
DUPLICATE_KEY_JSON = '{"validated_status":true,"x":1,"x":2,"summary":[{"total_files":3,"y":{"z":1,"z":2}}]}'


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    execution = {
        "storefront": "s",
        "triggered_at": parse_utc("2024-03-01"),
        "validator_exit": 0,
        "transform_exit": 0,
    }
    tables = {
        "drop_files": [
            {
                "uri": f"s3://raw/{key}",
                "batch_no": batch_no,
                "landed_at": parse_utc("2024-03-01"),
                "body": body,
            }
            for batch_no, files in DELIVERIES.items()
            for key, body in files
        ],
        "scheduled_runs": [
            {"batch_no": n, "triggered_at": parse_utc(f"2024-03-{n * n:02} 23:00")}
            for n in range(1, 6)
        ],
        "execution_log": [
            {**execution, "execution_id": 1, "report": DUPLICATE_KEY_JSON}
        ],
    }
    return odd_shop.write(tmp_path_factory.mktemp("worked"), tables)


def test_empty_batch_reports_all_datasets_missing(spark, shop):
    present = {
        (batch_no, key.partition("/")[0])
        for batch_no, files in DELIVERIES.items()
        for key, _ in files
    }
    all_pairs = [
        (batch_no, dataset)
        for batch_no in range(1, 7)
        for dataset in ("products", "orders", "order_items")
    ]
    assert row_multiset(steps.datasets_delivered(spark, shop)) == Counter(
        (*pair, pair in present) for pair in all_pairs
    )


def test_product_fallback_requires_valid_catalogue(spark, shop):
    expected = [
        (1, "missing", None),
        (2, "missing", None),
        (3, "files", 3),
        (4, "table", 3),
        (5, "missing", None),
    ]
    assert row_multiset(steps.product_sources(spark, shop)) == Counter(expected)


def test_gate_wait_times_report_blocking_datasets_per_file(spark, shop):
    assert row_multiset(workflow.gate_wait_times(spark, shop).drop("uri")) == Counter(
        [
            (1, "orders", 3, 2, 8, (), (1, 2), (1, 2)),
            (3, "products", 3, 0, 0, (), (), ()),
            (3, "order_items", 3, 0, 0, (), (), ()),
            (5, "order_items", None, 1, 0, (5,), (), (5,)),
            (6, "orders", None, 0, 0, (), (), ()),
        ]
    )


def test_parses_report_with_duplicate_json_keys(spark, shop):
    parsed = workflow.parse_run_reports(spark.newSession(), shop)
    assert row_multiset(
        parsed, "readable", "validated_status", "total_files"
    ) == Counter([(True, True, 3)])
    assert workflow.run_alerts(spark.newSession(), shop).isEmpty()
