"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import row_multiset, fetch_sql_rows
from tillworks.analytics.sketches import audit_sample, find_best_sellers
from tillworks.jobs.orphan_screen import OrderBloomFilter
from tillworks.plans import reports, steps
from tillworks.plans.sql import load_statement
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.warehouse import Warehouse


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_order_value_quantiles_are_within_one_percent_rank_error(spark, folder):
    groups = fetch_sql_rows(
        """SELECT category, month, list(spent ORDER BY spent) FROM (
               SELECT category, date_trunc('month', day)::DATE AS month, order_id, sum(sale_price) AS spent
               FROM sold_items WHERE order_id IS NOT NULL AND day IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL)
           GROUP BY ALL""",
        folder,
    )
    exact = {
        (category, month, percent): values
        for category, month, values in groups
        for percent in (50, 90, 99)
    }
    actual = {
        row[:3]: row[3:]
        for row in row_multiset(reports.approx_order_value_quantiles(spark, folder))
    }
    assert actual.keys() == exact.keys()
    for key, (count, value) in actual.items():
        values, quantile = exact[key], key[2] / 100
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (quantile + 0.01) * count + 1
        assert bisect_right(values, value) >= (quantile - 0.01) * count - 1


def test_best_sellers_include_heavy_hitters_with_bounded_count_error(spark, folder):
    exact = dict(
        fetch_sql_rows(
            "SELECT product_id, count(*) FROM order_items WHERE product_id NOT NULL GROUP BY 1",
            folder,
        )
    )
    rows = row_multiset(reports.approx_best_sellers(spark, folder))
    total = sum(exact.values())
    assert {product for product, _, _ in rows} >= {
        product for product in exact if exact[product] >= total / 1000
    }
    for product, estimate, total_rows in rows:
        assert total_rows == total
        assert abs(estimate - exact[product]) <= total / 2000 <= exact[product]


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_size(spark):
    items_df = spark.range(1_000_000).selectExpr(
        "IF(id % 1000 < 3, -1 - id % 1000, id) AS product_id"
    )
    actual = {
        row.product_id: row.approx_rows for row in find_best_sellers(items_df).collect()
    }
    assert actual == pytest.approx({-1: 1000, -2: 1000, -3: 1000}, abs=500)


def test_orphan_screen_flags_only_orphans_with_high_recall(spark, folder):
    orphans = fetch_sql_rows(
        """SELECT order_id, count(*), sum(sale_price), min(batch_no)
           FROM order_items ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL GROUP BY ALL""",
        folder,
    )
    flagged = set(row_multiset(reports.approx_orphan_screen(spark, folder)))
    assert flagged <= set(orphans)
    assert len(orphans) - len(flagged) <= max(3, 0.03 * len(orphans))


def test_order_bloom_filter_accumulates_across_batches(spark):
    items_df = spark.range(30_000).selectExpr(
        "id AS order_id", "1.00 AS sale_price", "1L AS batch_no"
    )
    bloom_filter = OrderBloomFilter(Warehouse.scratch(spark, ID_TYPE), capacity=20_000)
    for version in (0, 1):
        bloom_filter.extend(items_df.filter(f"order_id % 3 = {version}"), version)
    flagged = [row.order_id for row in bloom_filter.screen(items_df).collect()]
    assert {order_id % 3 for order_id in flagged} == {2}
    assert len(flagged) >= 9_900


def test_audit_sample_is_uniform_and_independent_of_row_order(spark, folder):
    items_df = Shop(spark, folder).items
    sample_df = audit_sample(items_df)
    assert row_multiset(sample_df) == row_multiset(
        audit_sample(items_df.repartition(5).sortWithinPartitions("sale_price"))
    )

    sampled = set(row_multiset(sample_df, "batch_no", "batch_items", "id"))
    for column in ("id", "created_at", "sale_price"):
        sorted_ids_sql = f"SELECT batch_no, list(id ORDER BY {column} NULLS FIRST, id) FROM current_items GROUP BY ALL"
        for batch, ids in fetch_sql_rows(sorted_ids_sql, folder):
            positions = [
                position
                for position, item_id in enumerate(ids)
                if (batch, len(ids), item_id) in sampled
            ]
            assert len(positions) == min(500, len(ids))
            assert all(
                abs(position / len(ids) - n / len(positions)) <= 0.12
                for n, position in enumerate(positions)
            )


def test_normalised_reports_preserve_correctly_typed_fields(spark, folders):
    columns = (
        "execution_id, position, event_id, validated_status, file_type, total_files"
    )
    expected = fetch_sql_rows(
        f"SELECT {columns} FROM ({load_statement('parse_run_reports')}) WHERE position > 0",
        folders["odd"],
    )
    documents = {
        execution_id: json.loads(text)
        for execution_id, text in row_multiset(
            steps.normalised_reports(spark, folders["odd"])
        )
    }
    assert set(expected) == {
        (
            execution_id,
            position,
            report["event_id"],
            report["validated_status"],
            entry["file_type"],
            entry["total_files"],
        )
        for execution_id, report in documents.items()
        for position, entry in enumerate(report["summary"] or [], start=1)
    }
