"""Run the scheduled workflow over the raw bucket and analyse the scheduler's execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.gates import compute_wait_times
from tillworks.analytics.kpi_audits import diff_revenue_snapshots
from tillworks.jobs import cumulative, transform
from tillworks.jobs.alerts import alert_on_executions
from tillworks.jobs.batches import Step, scheduled_runs
from tillworks.jobs.drills import run_with_outages, run_with_restart
from tillworks.jobs.workflow import Workflow
from tillworks.operators import executions
from tillworks.operators.validation import validate_files
from tillworks.sources.landing import read_file_lines
from tillworks.sources.shop import Shop
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse


def _run_workflow(shop: Shop, steps: Sequence[Step] = ()) -> Workflow:
    workflow = Workflow(Warehouse.scratch(shop.spark), steps)
    workflow.catch_up(shop.objects, scheduled_runs(shop.schedule))
    return workflow


def _read_published_kpis(shop: Shop, steps: Sequence[Step], kpi_type: str) -> DataFrame:
    return KpiStore(_run_workflow(shop, steps).warehouse).table(kpi_type).read()


def gated_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scheduled run's file counts, validation gate result, load counts and alert.

    Every file visible to a run is quarantined, archived or left pending, so the counts reconcile.
    """
    outcomes = _run_workflow(Shop(spark, folder)).executions()
    return outcomes.drop("state", "blocked_by", "subject").withColumnRenamed(
        "message", "alert"
    )


def gate_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many runs and days the validation gate blocked each valid file, and the datasets responsible.

    This identifies the datasets whose invalid or missing files delay all KPIs.
    """
    shop = Shop(spark, folder)
    workflow = _run_workflow(shop)
    new_valid_files = validate_files(
        read_file_lines(workflow.intake.unjudged(shop.files))
    ).filter("status = 'passed'")
    valid_files = workflow.intake.passed().unionByName(
        new_valid_files, allowMissingColumns=True
    )
    return compute_wait_times(valid_files, workflow.outcomes.read(), shop.schedule)


def archive_consumed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of every landed object after all scheduled runs.

    This confirms that no file was lost or archived unread, and shows which are still blocked by the validation gate.
    """
    shop = Shop(spark, folder)
    return _run_workflow(shop).intake.whereabouts(shop.objects)


def gated_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order KPI table that the workflow publishes in batch mode.

    This runs end to end from raw CSV: only valid files in runs that pass the validation gate are included.
    """
    return _read_published_kpis(Shop(spark, folder), transform.ORDER_STEPS, ORDER_LEVEL)


def gated_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category KPI table that the workflow publishes in batch mode.

    A run without a product file falls back to the catalogue stored by earlier runs.
    """
    return _read_published_kpis(
        Shop(spark, folder), transform.CATEGORY_STEPS, CATEGORY_LEVEL
    )


def gated_cumulative_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order KPI table that the workflow publishes in cumulative mode.

    Every day reflects the latest version of all orders and items consumed so far, regardless of arrival
    order.
    """
    return _read_published_kpis(
        Shop(spark, folder), cumulative.ORDER_STEPS, ORDER_LEVEL
    ).drop("batch_no")


def gated_cumulative_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category KPI table that the workflow publishes in cumulative mode.

    When a product arrives late or changes category, its earlier sales are reassigned and empty groups are deleted.
    """
    return _read_published_kpis(
        Shop(spark, folder), cumulative.CATEGORY_STEPS, CATEGORY_LEVEL
    ).drop("batch_no")


def gated_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily overview of both KPI tables after running the full workflow in its default cumulative mode."""
    return KpiStore(
        _run_workflow(Shop(spark, folder), cumulative.ALL_STEPS).warehouse
    ).daily_overview()


def gated_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run journal after interrupting and resuming the second (or only) run that passes the gate.

    This tests recovery: the journal must match that of an uninterrupted workflow.
    """
    shop = Shop(spark, folder)
    runs = scheduled_runs(shop.schedule)
    steps = [*transform.ORDER_STEPS, transform.write_run_journal]
    for run_to_interrupt in (2, 1):
        warehouse = Warehouse.scratch(spark)
        if run_with_restart(warehouse, shop.objects, runs, steps, run_to_interrupt):
            break
    return transform.run_journal_table(warehouse).read()


def gated_outage_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the execution log and alerts when the transform fails in runs 2-4 and the validator fails in run 7.

    This simulates outages: each failure is reported under its own event time and changes no KPI, and the
    next successful run processes the backlog.
    """
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    runs = scheduled_runs(shop.schedule)
    run_with_outages(
        warehouse, shop.objects, runs, transform.ORDER_STEPS, runs[1:4], runs[6:7]
    )
    revenue_by_run = KpiStore(warehouse).revenue_after(
        ORDER_LEVEL, [run.batch_no for run in runs]
    )
    count_columns = ["files_quarantined", "files_archived", "files_waiting"]
    execution_log = (
        Workflow(warehouse)
        .executions()
        .select("batch_no", "state", "subject", "message", *count_columns)
    )
    return execution_log.join(revenue_by_run, "batch_no")


def republish_rescued_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative order KPIs after merging the valid rows of quarantined files into history.

    Each day includes the recovered revenue, which a rescued correction can make negative.
    """
    workflow = _run_workflow(Shop(spark, folder), cumulative.ORDER_STEPS)
    table = KpiStore(workflow.warehouse).table(ORDER_LEVEL)
    previous_kpis = table.read()
    workflow.republish_rescued_rows()
    return diff_revenue_snapshots(previous_kpis, table.read().drop("batch_no"))


def run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for failed executions.

    Each alert identifies the first failure: a validator error, a failed validation or a transform error.
    """
    return alert_on_executions(
        Warehouse.scratch(spark), Shop(spark, folder).executions
    ).read()


def parse_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the logged validation reports into one row per dataset summary.

    A malformed report or a field of the wrong type yields nulls instead of failing the query.
    """
    return executions.explode_report_summaries(Shop(spark, folder).executions)


def run_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each storefront's streaks of consecutive failed executions.

    A streak is an outage of that storefront's KPIs, which lasts until the next successful execution.
    """
    return executions.find_failure_streaks(Shop(spark, folder).executions)
