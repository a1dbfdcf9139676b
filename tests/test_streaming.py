"""Tests that streaming output is unaffected by micro-batch boundaries and replays."""

from __future__ import annotations

import pytest

from tests import examples
from tests.comparing import read_stored_kpis
from tests.examples import frame
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.plans import streams
from tillworks.plans.catalog import all_queries
from tillworks.streaming.kpis import maintain_kpis
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import STATE_STORE_DEFAULTS

STREAMING_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == streams.__name__
]


def test_kpis_are_independent_of_batch_arrival_order(spark, warehouse, tmp_path):
    datasets = {"orders": ORDERS, "items": ITEMS, "products": PRODUCTS}
    for batch_no in (2, 1):
        sources = {}
        for name, dataset in datasets.items():
            frame(
                spark, dataset, examples.get_batch_rows(dataset, batch_no)
            ).write.parquet(f"{tmp_path}/{name}", "append")
            sources[name] = spark.readStream.schema(dataset.schema()).parquet(
                f"{tmp_path}/{name}"
            )
        maintain_kpis(warehouse, **sources).awaitTermination()
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_DEFAULTS
    )


def test_maintain_kpis_requires_orders_or_products(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="orders or of products"):
        maintain_kpis(
            warehouse, spark.readStream.schema(ITEMS.schema()).parquet(str(tmp_path))
        )
