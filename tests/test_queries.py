"""Tests that catalog queries return the same results as their reference SQL, where one is defined."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import assert_same_table
from tillworks.plans.catalog import all_queries
from tillworks.plans.sql import load_statement

MAX_CONCURRENT_QUERIES = 6

# Queries that use ``lookup_join``, excluding those that only repeat or select from a query listed here.
QUERIES_WITH_LOOKUPS = """
    backfill_category_kpis backfill_order_kpis carry_pending_orders category_daily_kpis copurchase_product_groups
    copurchase_product_rank curated_item_facts frequent_category_sets gate_wait_times gated_daily_overview
    items_by_order_version items_by_product_row kpi_overwrite_loss kpi_revenue_cross_check kpi_sink_rejects
    load_item_files margin_rollup order_daily_kpis order_item_reconciliation orders_of_latest_run
    products_bought_together rebuilt_category_kpis rebuilt_order_kpis resent_files stream_daily_overview
    stream_ingest_new_files stream_match_orders_items transform_run_category_kpis transform_run_order_kpis
    uncategorised_revenue
""".split()


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since a single query on data this small leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, shop: str) -> pa.Table:
        return all_queries()[name](
            no_broadcast_session if shop == "skewed" else spark, folders[shop]
        ).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["recommend_products", "predict_delivery_hours"])
@pytest.mark.parametrize("shop", ["skewed"])
def test_model_output_matches_with_and_without_broadcast_joins(
    results, spark, folders, name, shop
):
    assert_same_table(
        results[name, shop].result(),
        all_queries()[name](spark, folders[shop]).toArrow(),
    )
