"""Tests for versioned tables, history tables and the KPI store."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import row_multiset
from tests.examples import frame, make_product
from tillworks.datasets import MONEY, PRODUCTS
from tillworks.jobs.product_stage import ProductStagingTable
from tillworks.storage.history import HistoryTable
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore
from tillworks.storage.scratch import checkpoint, materialize
from tillworks.storage.tables import schema_of, create_small_df

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_category_kpis(spark, *rows: tuple[str | None, date | None, int | None]):
    base_df = create_small_df(
        spark, rows, "category string, order_date date, amount bigint"
    )
    measures = ("daily_revenue", "avg_order_value", "avg_return_rate")
    return base_df.selectExpr(
        "*",
        "1L AS total_orders",
        *(f"CAST(amount AS {MONEY}) AS {name}" for name in measures),
    )


def test_versioned_writes_are_idempotent_and_ordered(spark, warehouse):
    log = warehouse.log("numbers", "id bigint")
    assert ids(log.read()) == []
    log.write(spark.range(2), version=2)
    log.write(spark.range(50), version=2)
    log.write(spark.range(2, 3), version=10)
    assert (ids(log.read()), ids(log.read(before=10)), ids(log.read(after=2))) == (
        [0, 1, 2],
        [0, 1],
        [2],
    )
    with pytest.raises(ValueError, match="cannot take version 5"):
        log.write(spark.range(1), version=5)


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, warehouse):
    table = warehouse.snapshots("numbers", "id bigint")
    table.write(spark.range(3), version=1)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.write(
            table.read().selectExpr("IF(id = 2, raise_error('stopped'), id) AS id"),
            version=2,
        )
    assert (table.latest(), ids(table.read())) == (1, [0, 1, 2])
    table.write(table.read().filter("id > 0"), version=2)
    assert ids(table.read()) == [1, 2]


def test_rolled_back_version_is_hidden_and_can_be_rewritten(spark, warehouse):
    log = warehouse.log("deep/numbers", "id bigint")
    excluded_log = warehouse.log("spared", "id bigint")
    for table in (log, excluded_log):
        table.write(spark.range(1), version=1)
        table.write(spark.range(1, 2), version=2)
    log.compact()
    warehouse.withdraw(2, but=[excluded_log])
    assert (log.latest(), ids(log.read()), ids(excluded_log.read())) == (1, [0], [0, 1])
    log.write(spark.range(5, 6), version=2)
    assert ids(log.read()) == [0, 5]


def test_log_compaction_preserves_rows_in_fewer_directories(spark, warehouse):
    log = warehouse.log("numbers", "id bigint")
    for number in range(4):
        log.append(spark.range(number, number + 1))
        if number == 2:
            log.compact()
    assert (ids(log.read()), ids(log.read(before=3)), ids(log.read(after=2))) == (
        [0, 1, 2, 3],
        [0, 1],
        [2, 3],
    )
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 2


@pytest.mark.parametrize(
    "key", ["id * 30000 - 99", "xxhash64(id)", "'o' || id * 30000", "md5(string(id))"]
)
def test_clustered_log_lookup_supports_numeric_and_string_keys(spark, warehouse, key):
    df = spark.range(20).selectExpr("id", f"IF(id = 0, NULL, {key}) AS key")
    log = warehouse.clustered_log("rows", schema_of(df), "key")
    log.write(df, version=1)
    assert ids(log.read()) == list(range(20))
    assert ids(log.with_keys(df.filter("id % 9 = 0"))) == [9, 18]
    assert ids(log.near(df.limit(0))) == []


def test_clustered_log_splits_large_key_range_across_tasks(spark, warehouse):
    df = spark.range(45_000_000_000, 45_000_200_000).selectExpr(
        "id", "md5(string(id)) AS content"
    )
    log = warehouse.clustered_log("rows", schema_of(df), "id")
    log.write(df, version=1)
    rows_per_file = dict(log.read().groupBy(F.input_file_name()).count().collect())
    assert len({Path(name).parent for name in rows_per_file}) == 1
    assert (
        sum(rows_per_file.values()) == 200_000 and max(rows_per_file.values()) < 160_000
    )
    assert ids(log.with_keys(df.filter("id % 100000 = 7"))) == [
        45_000_000_007,
        45_000_100_007,
    ]


def test_publish_can_overwrite_its_source_table(spark, warehouse):
    published_df = warehouse.publish("numbers", spark.range(4))
    assert ids(warehouse.publish("numbers", published_df.filter("id % 2 = 1"))) == [
        1,
        3,
    ]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert ids(checkpoint(spark.range(3))) == [0, 1, 2]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_history_keeps_latest_row_regardless_of_arrival_order(spark, warehouse):
    history = HistoryTable(warehouse, PRODUCTS)
    history.merge(
        frame(
            spark,
            PRODUCTS,
            [make_product(5, key, "Toys") for key in ("a", "b", "c", None)],
        ),
        version=1,
    )
    updates = [
        make_product(4, "a", "Zoo"),
        make_product(6, "b", "Toys"),
        make_product(6, "c", None),
        make_product(6, "c", "Books"),
    ]
    history.merge(frame(spark, PRODUCTS, updates), version=2)

    assert row_multiset(history.changes.at(2), "id", "change", "sign") == Counter(
        [
            ("a", "outdated", 0),
            ("b", "unchanged", 0),
            ("c", "updated", 1),
            ("c", "replaced", -1),
        ]
    )
    assert row_multiset(history.current(), "id", "category", "batch_no") == Counter(
        [("a", "Toys", 5), ("b", "Toys", 6), ("c", "Books", 6)]
    )
    assert history.rejects.read().count() == 1


def test_staging_table_is_bootstrapped_once_then_upserted(spark, warehouse):
    staging = ProductStagingTable(warehouse)
    batches = [
        [],
        [make_product(2, "a", "Toys"), make_product(2, "b", "Toys")],
        [make_product(3, "c", "Books")],
    ]
    created = [
        staging.bootstrap(frame(spark, PRODUCTS, rows), batch_no)
        for batch_no, rows in enumerate(batches, start=1)
    ]
    assert created == [False, True, False]

    staging.upsert(
        frame(
            spark,
            PRODUCTS,
            [make_product(4, "a", None), make_product(4, None, "Books")],
        ),
        version=4,
    )
    stored_rows = row_multiset(staging.table.read(), "id", "category", "first_batch_no")
    assert stored_rows == Counter([("a", None, 2), ("b", "Toys", 2)])
    assert row_multiset(staging.rejects.read(), "category") == Counter([("Books",)])


def test_upsert_replaces_by_key_and_records_rejected_rows(spark, warehouse):
    store = KpiStore(warehouse)
    store.upsert(
        CATEGORY_LEVEL,
        make_category_kpis(spark, ("Toys", MARCH_1, 9), ("Toys", MARCH_2, 8)),
        version=1,
    )
    updates = [
        ("Toys", MARCH_1, 1),
        ("Toys", MARCH_2, None),
        (None, MARCH_1, 2),
        (None, None, 3),
        ("Art", MARCH_2, 4),
    ]
    store.upsert(CATEGORY_LEVEL, make_category_kpis(spark, *updates), version=2)

    assert row_multiset(
        store.read(CATEGORY_LEVEL, category="Toys"),
        "order_date",
        "daily_revenue",
        "batch_no",
    ) == Counter([("2024-03-01", Decimal(1), 2), ("2024-03-02", Decimal(8), 1)])
    assert row_multiset(
        store.read(CATEGORY_LEVEL, first=MARCH_2), "category"
    ) == Counter([("Art",), ("Toys",)])
    assert row_multiset(
        store.rejects(CATEGORY_LEVEL).read(), "reason", "revenue"
    ) == Counter(
        [
            ("null_measure", None),
            ("null_category", Decimal(2)),
            ("null_date", Decimal(3)),
        ]
    )
    with pytest.raises(ValueError, match="no categories"):
        store.read(ORDER_LEVEL, category="Toys")


def test_upsert_skips_empty_input_and_unknown_kpi_types(spark, warehouse):
    kpis = make_category_kpis(spark, ("Toys", MARCH_1, 9))
    KpiStore(warehouse).upsert(CATEGORY_LEVEL, kpis.filter("false"), version=1)
    KpiStore(warehouse).upsert("brand_level", kpis, version=1)
    assert not Path(warehouse.root).exists()
