"""Tests for the physical plan properties that determine job cost at scale."""

from __future__ import annotations

import re

import pytest

from tests.examples import make_example_files, make_landing_objects
from tillworks.jobs.batches import Run
from tillworks.jobs.transform import ORDER_STEPS
from tillworks.jobs.workflow import Workflow
from tillworks.plans.catalog import all_queries
from tillworks.sources.shop import Shop
from tillworks.storage.kpi_store import on_days
from tillworks.storage.tables import VersionedTable


@pytest.fixture
def explained(spark, folders, configure, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query) -> str:
        query(spark, folders["sf0.001"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("order_daily_kpis", {"batch_no", "product_id", "id"}),
        ("category_daily_kpis", {"name", "brand", "user_id", "shipped_at"}),
        ("category_weekly_trend", {"name", "brand", "cost"}),
        ("dataset_presence", {"body"}),
        ("approx_best_sellers", {"id", "order_id", "sale_price"}),
    ],
)
def test_scans_prune_unused_columns(explained, name, unread):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explained(all_queries()[name]))
    assert schemas and unread.isdisjoint(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    "name",
    [
        "order_daily_kpis",
        "category_daily_kpis",
        "validate_first_500_rows",
        "csv_column_profile",
        "parse_run_reports",
        "kpi_restatement_log",
        "category_margin_as_of",
        "rolling_order_kpis",
        "fulfilment_times",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(explained, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        explained(all_queries()[name]),
    )


@pytest.mark.parametrize(
    "name", ["top_products_per_category", "sample_items_for_audit"]
)
def test_window_group_limit_is_applied_before_shuffle(explained, name):
    assert re.search("WindowGroupLimit .* Partial", explained(all_queries()[name]))


def test_rollup_expands_only_preaggregated_rows(explained):
    expand_nodes = re.findall(r"Expand .*", explained(all_queries()["margin_rollup"]))
    assert expand_nodes and "order_id" not in " ".join(expand_nodes)


def test_restatement_date_filter_is_pushed_down(explained, warehouse):
    def query_two_days(spark, folder):
        parts_df = warehouse.publish(
            "parts",
            Shop(spark, folder).orders.selectExpr("date(created_at) AS order_date"),
        )
        return parts_df.where(on_days(["2024-03-01", "2024-03-05"]))

    assert "PushedFilters: [In(order_date" in explained(query_two_days)


@pytest.mark.parametrize("name", ["dataset_summaries", "delivery_gates"])
def test_failed_files_are_counted_without_scanning_uri_column(explained, name):
    assert "uri" not in " ".join(
        re.findall(r"ReadSchema: .*", explained(all_queries()[name]))
    )


def test_run_reads_and_parses_raw_bytes_once_without_shuffle(
    spark, warehouse, explained, monkeypatch
):
    saved_dfs = []
    original_save = VersionedTable._save

    def capture_and_save(table, df, version) -> None:
        saved_dfs.append(table._laid_out(df))
        original_save(table, df, version)

    objects_df = warehouse.publish(
        "objects",
        make_landing_objects(
            spark, {batch_no: make_example_files(batch_no) for batch_no in (1, 2)}
        ),
    )
    workflow = Workflow(warehouse, ORDER_STEPS)
    assert workflow.run(objects_df, Run(1, "100"))
    monkeypatch.setattr(VersionedTable, "_save", capture_and_save)
    assert workflow.run(objects_df, Run(2, "200"))

    plans = [explained(lambda *_: df) for df in saved_dfs]
    (landing_plan,), parse_plans = (
        [p for p in plans if re.search(rf"ReadSchema: .*\b{c}:", p)]
        for c in ("body", "bytes")
    )
    assert "GreaterThan(batch_no,1)" in landing_plan
    datasets = [
        re.search(r"PartitionFilters: .* = (\w+)\)\], Pushed", plan)[1]
        for plan in parse_plans
    ]
    assert sorted(datasets) == ["order_items", "orders", "products"]
    assert not any("Exchange" in plan for plan in (landing_plan, *parse_plans))
