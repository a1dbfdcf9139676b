"""Tests for scheduled runs: validation gate, quarantine, archiving, alerts and recovery. Invalid files are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import examples
from tests.comparing import row_multiset, read_stored_kpis
from tests.examples import make_example_files, make_landing_objects
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.jobs import cumulative
from tillworks.jobs.alerts import alert_on_executions
from tillworks.jobs.batches import Run
from tillworks.jobs.drills import InjectedFailure
from tillworks.jobs.repair import repair_quarantine, rescued_rows
from tillworks.jobs.transform import pending_orders_table, transform_batch
from tillworks.jobs.workflow import Workflow
from tillworks.operators.validation import validate_files
from tillworks.sources.landing import (
    filter_data_files,
    read_file_lines,
    reassemble_files,
)
from tillworks.sources.shop import Shop
from tillworks.storage.kpi_store import ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse

RUNS = [Run(batch_no, f"{batch_no}00") for batch_no in (1, 2, 3, 4)]
BAD_PRODUCTS = 'ID ,category,name,department,brand,retail_price,unit_cost\np7,"Pots, ""pans""", x ,,,1,2\n,Toys\n'


def make_faulty_deliveries(spark):
    """Build landing objects where batch 1 lacks items, 2 supplies them, 3 has no valid products and 4 is empty."""
    first_batch = make_example_files(1)
    items = {"order_items/part1.csv": first_batch.pop("order_items/part1.csv")}
    third_batch = {**make_example_files(2), "products/bad.csv": BAD_PRODUCTS}
    return make_landing_objects(
        spark,
        {
            1: {**first_batch, "orders/notes.txt": ""},
            2: items,
            3: third_batch,
            9: make_example_files(2),
        },
    )


def read_stored_bodies(workflow, move_log) -> Counter:
    return row_multiset(
        reassemble_files(workflow.intake.chunks_of(move_log.read()), "final_key"),
        "final_key",
        "body",
    )


def stop(*_) -> None:
    raise InjectedFailure


def test_files_stay_pending_until_gate_passes_in_single_and_catch_up_runs(spark):
    objects = make_faulty_deliveries(spark)
    per_run_workflow, catch_up_workflow = (
        Workflow(Warehouse.scratch(spark), steps=[]) for _ in range(2)
    )
    assert [per_run_workflow.run(objects, run) for run in [*RUNS, RUNS[1]]] == [
        False,
        True,
        False,
        True,
        True,
    ]
    catch_up_workflow.catch_up(objects, RUNS)

    for workflow in (per_run_workflow, catch_up_workflow):
        assert row_multiset(workflow.outcomes.read()) == Counter(
            [
                (1, "100", False, 2, 0, 0, 2, 0, "validation_failed", ("order_items",)),
                (2, "200", True, 3, 0, 3, 0, 9, "succeeded", ()),
                (3, "300", False, 3, 1, 0, 2, 0, "validation_failed", ("products",)),
                (4, "400", True, 2, 0, 2, 0, 4, "succeeded", ()),
            ]
        )
        assert row_multiset(workflow.alerts.read(), "event_id") == Counter(
            [("100",), ("300",)]
        )
        assert row_multiset(
            workflow.intake.whereabouts(objects), "state", "moved_by"
        ) == Counter(
            {
                ("archived", 2): 3,
                ("archived", 4): 2,
                ("quarantined", 3): 1,
                ("waiting", None): 2,
                ("ignored", None): 1,
            }
        )
        archived = {
            f"archive/{key}": body
            for key, body in (make_example_files(1) | make_example_files(2)).items()
        }
        assert read_stored_bodies(workflow, workflow.intake.archive) == Counter(
            archived.items()
        )


def test_run_writes_one_json_report_named_by_event_id(spark, warehouse):
    Workflow(warehouse, steps=[]).run(
        make_landing_objects(
            spark, {1: {**make_example_files(2), "products/bad.csv": None}}
        ),
        RUNS[0],
    )
    (path,) = Path(warehouse.root).glob(
        "reports/**/report=validation_summary_100/**/*.json"
    )
    report = json.loads(path.read_text())
    assert (report["event_id"], report["validated_status"]) == ("100", False)
    assert [list(summary.values()) for summary in report["summary"]] == [
        ["products", 1, 0, ["products/bad.csv"], False],
        ["orders", 1, 1, [], True],
        ["orders_items", 1, 1, [], True],
    ]


def test_run_failing_before_archiving_rolls_back_and_can_be_retried(spark, warehouse):
    objects = make_landing_objects(
        spark, {1: make_example_files(1), 2: make_example_files(2)}
    )
    with pytest.raises(InjectedFailure):
        Workflow(warehouse, [transform_batch, stop]).run(objects, RUNS[0])
    restarted = Workflow(Warehouse(spark, warehouse.root), [transform_batch])
    assert (
        restarted.intake.archive.read().isEmpty()
        and pending_orders_table(warehouse).read().isEmpty()
    )
    assert read_stored_kpis(warehouse) == (Counter(), Counter())
    restarted.catch_up(objects, RUNS[:2])

    assert read_stored_kpis(warehouse) == (
        examples.LAST_RUN_ORDER_KPIS,
        examples.LAST_RUN_CATEGORY_KPIS,
    )
    assert row_multiset(pending_orders_table(warehouse).read(), "order_id") == Counter(
        [("o4",)]
    )
    assert row_multiset(restarted.intake.archive.read(), "moved_by") == Counter(
        {(1,): 3, (2,): 2}
    )
    assert row_multiset(restarted.alerts.read(), "batch_no", "alert_type") == Counter(
        [(1, "transform_error")]
    )
    assert row_multiset(
        KpiStore(warehouse).rejects(ORDER_LEVEL).read(), "batch_no"
    ) == Counter([(1,), (2,)])


def test_catch_up_commits_earlier_runs_and_stops_at_first_failure(spark, warehouse):
    published = []

    def fail_on_second_batch(_, batch) -> None:
        if batch.number == 2:
            raise InjectedFailure

    workflow = Workflow(
        warehouse,
        [fail_on_second_batch, lambda _, batch: published.append(batch.number)],
    )
    with pytest.raises(InjectedFailure):
        workflow.catch_up(
            make_landing_objects(
                spark, dict.fromkeys((1, 2, 3), make_example_files(1))
            ),
            RUNS,
        )
    assert published == [1]
    assert row_multiset(
        workflow.outcomes.read(), "batch_no", "files_archived"
    ) == Counter([(1, 3)])
    assert row_multiset(
        workflow.alerts.read().filter("alert_type = 'transform_error'"), "batch_no"
    ) == Counter([(2,)])


def test_validator_error_triggers_alert_and_run_can_be_retried(spark, warehouse):
    objects = make_landing_objects(spark, {1: make_example_files(1)})
    workflow = Workflow(warehouse, steps=[])
    with pytest.raises(SparkRuntimeException, match="unreachable"):
        workflow.run(
            objects.withColumn("body", F.raise_error("unreachable").cast("string")),
            RUNS[0],
        )
    assert workflow.run(objects, RUNS[0])
    assert row_multiset(workflow.alerts.read(), "alert_type") == Counter(
        [("validator_error",)]
    )


@pytest.mark.parametrize(("late_files", "rows_loaded"), [(True, 4), (False, 0)])
def test_completed_batch_is_rescanned_only_when_late_files_enabled(
    spark, warehouse, late_files, rows_loaded
):
    workflow = Workflow(warehouse, steps=[], late_files=late_files)
    workflow.run(make_landing_objects(spark, {1: make_example_files(1)}), RUNS[0])
    assert (
        workflow.run(
            make_landing_objects(
                spark, {1: make_example_files(1) | make_example_files(2)}
            ),
            RUNS[1],
        )
        == late_files
    )
    assert row_multiset(workflow.outcomes.read(), "batch_no", "rows_loaded") == Counter(
        [(1, 9), (2, rows_loaded)]
    )


def test_consecutive_failures_are_logged_and_alerted_and_next_run_catches_up(
    spark, warehouse
):
    objects = make_landing_objects(
        spark, {1: make_example_files(1), 2: make_example_files(2)}
    )
    for run in RUNS[:3]:
        with pytest.raises(InjectedFailure):
            Workflow(warehouse, [cumulative.merge_histories, stop]).run(objects, run)
    workflow = Workflow(warehouse)
    assert workflow.run(objects, RUNS[3])

    message_template = "Spark transformation failed for file: s3://raw/orders/part1.csv at event time {}00."
    failures = [
        (n, "transform_error", message_template.format(n), 0) for n in (1, 2, 3)
    ]
    logged = row_multiset(
        workflow.executions(), "batch_no", "state", "message", "files_archived"
    )
    assert logged == Counter([*failures, (4, "succeeded", None, 5)])
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )
    with pytest.raises(ValueError, match="cannot follow"):
        workflow.run(objects, RUNS[2])


def test_next_run_recovers_from_killed_run(spark, warehouse):
    objects = make_landing_objects(
        spark, {1: make_example_files(1), 2: make_example_files(2)}
    )
    workflow = Workflow(warehouse)
    workflow.validate(objects, RUNS[:1])
    cumulative.merge_histories(warehouse, examples.make_example_batch(spark, 1))
    assert workflow.run(objects, RUNS[1])
    assert row_multiset(workflow.executions(), "batch_no", "state") == Counter(
        [(1, "transform_error"), (2, "succeeded")]
    )
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )


def test_pending_file_missing_from_bucket_does_not_satisfy_gate(spark, warehouse):
    files = make_example_files(1)
    workflow = Workflow(warehouse, steps=[])
    orders = {"orders/part1.csv": files.pop("orders/part1.csv")}
    buckets = [{1: orders}, {2: files}, {1: orders, 2: files}]
    assert [
        workflow.run(make_landing_objects(spark, bucket), run)
        for bucket, run in zip(buckets, RUNS)
    ] == [False, False, True]
    assert row_multiset(
        workflow.outcomes.read(), "files_waiting", "rows_loaded"
    ) == Counter([(1, 0), (2, 0), (0, 9)])


def test_recovered_rows_are_republished_exactly_once_between_runs(spark, warehouse):
    late_item = examples.make_item(
        1, "i9", "o1", "p1", "returned", "2024-03-01 09:00", "100.00"
    )
    bad_header_csv = examples.rows_to_csv(ITEMS, [late_item]).replace(
        "sale_price", "Price"
    )
    objects = make_landing_objects(
        spark,
        {
            1: {**make_example_files(1), "order_items/bad.csv": bad_header_csv},
            2: make_example_files(2),
        },
    )
    workflow = Workflow(warehouse, cumulative.ORDER_STEPS)
    store = KpiStore(warehouse).table(ORDER_LEVEL)
    workflow.run(objects, RUNS[0])
    with pytest.raises(InjectedFailure):
        Workflow(warehouse, [*cumulative.ORDER_STEPS, stop]).republish_rescued_rows()
    assert store.read().first().total_revenue == Decimal("40.05")

    for _ in range(2):
        workflow.republish_rescued_rows()
        assert (
            store.read().first().total_revenue == Decimal("140.05")
            and len(store.versions()) == 2
        )
    workflow.run(objects, RUNS[1])
    assert row_multiset(store.read(), "total_revenue") == Counter(
        [(Decimal("148.05"),), (Decimal("7.00"),)]
    )


def test_run_succeeds_without_optional_dataset(spark, warehouse):
    files = {
        key: body
        for key, body in make_example_files(1).items()
        if not key.startswith("orders/")
    }
    workflow = Workflow(
        warehouse,
        steps=[],
        datasets=(PRODUCTS, replace(ORDERS, when_absent="skip"), ITEMS),
    )
    assert workflow.run(make_landing_objects(spark, {1: files}), RUNS[0])


@pytest.mark.parametrize("event_id", [None, "", " "])
def test_run_requires_event_id(event_id):
    with pytest.raises(ValueError, match="without an event id"):
        Run(1, event_id)


def test_recovered_rows_pass_validation_and_quarantine_is_unchanged(spark, warehouse):
    workflow = Workflow(warehouse, steps=[])
    workflow.run(
        make_landing_objects(spark, {1: {"products/bad.csv": BAD_PRODUCTS}}), RUNS[0]
    )
    assert row_multiset(
        repair_quarantine(warehouse, 1), "rescued_rows", "outcome"
    ) == Counter([(1, "partial")])

    recovered_files = Path(rescued_rows(warehouse, PRODUCTS).path).rglob("*.csv")
    lines = read_file_lines(
        filter_data_files(
            make_landing_objects(
                spark,
                {
                    2: {
                        f"products/{path.name}": path.read_text()
                        for path in recovered_files
                    }
                },
            )
        )
    )
    assert set(row_multiset(validate_files(lines), "status")) == {("passed",)}
    assert row_multiset(lines.filter("row_no > 0"), "fields") == Counter(
        [(("p7", 'Pots, "pans"', " x ", "", "", "1", "2"),)]
    )
    assert read_stored_bodies(workflow, workflow.intake.quarantine) == Counter(
        [("quarantine/products/bad.csv", BAD_PRODUCTS)]
    )


def test_rescanning_growing_log_does_not_duplicate_alerts(spark, warehouse, folders):
    log = Shop(spark, folders["odd"]).executions
    for log_snapshot in (log.filter("execution_id < 70"), log, log):
        alerts = alert_on_executions(warehouse, log_snapshot)
    assert row_multiset(alerts.read()) == row_multiset(
        alert_on_executions(Warehouse.scratch(spark), log).read()
    )
