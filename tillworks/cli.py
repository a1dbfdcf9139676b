"""Validate a shop's CSV drops, publish its daily KPIs and run reports on its tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.jobs import cumulative
from tillworks.jobs import transform as batch_mode
from tillworks.jobs.backfill import backfill_category_kpis, backfill_order_kpis
from tillworks.jobs.batches import Batch, Run, Step, run_steps
from tillworks.jobs.intake import Intake
from tillworks.jobs.repair import repair_quarantine
from tillworks.jobs.restore import restore_files
from tillworks.jobs.workflow import Workflow
from tillworks.operators.run_reports import report_json
from tillworks.plans.catalog import all_queries
from tillworks.session import build_session
from tillworks.sources.folders import LandingFolder
from tillworks.sources.shop import Shop
from tillworks.storage.history import HistoryTable
from tillworks.storage.kpi_store import LAYOUTS, KpiStore
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.ingest import ingest_folder, watch_folder

MODES = {"cumulative": cumulative.ALL_STEPS, "batch": batch_mode.ALL_STEPS}

DEFAULTS = {"mode": "cumulative", "id_type": "string"}

RECORD_READERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "runs": lambda warehouse: Workflow(warehouse).executions(),
    "alerts": lambda warehouse: Workflow(warehouse).alerts.read(),
    "verdicts": lambda warehouse: Intake(warehouse).verdicts.read(),
    "moves": lambda warehouse: Intake(warehouse).ledger(),
    "pending": lambda warehouse: batch_mode.pending_orders_table(warehouse).read(),
    "rejects": lambda warehouse: KpiStore(warehouse).all_rejects(),
}

# Python itself exits with 1 after an error and with 2 after a wrong argument.
EXIT_OK = 0
EXIT_GATE_CLOSED = 3


def _warehouse(args: Namespace, feed: str | None = None) -> Warehouse:
    """Open the warehouse with the choices that it was made with.

    A command that names its ``feed`` also binds the warehouse to that, to its id type and to its mode.
    """
    warehouse = Warehouse(build_session(), args.warehouse)
    settings = DEFAULTS | warehouse.settings()
    if feed:
        choices = {
            name: vars(args)[name] or settings[name]
            for name in DEFAULTS
            if name in args
        }
        warehouse.bind(feed=feed, **choices)
        settings |= choices
    return replace(warehouse, id_type=settings["id_type"])


def _steps(warehouse: Warehouse) -> Sequence[Step]:
    return MODES[warehouse.settings()["mode"]]


def _load_input_tables(warehouse: Warehouse, folder: str) -> list[DataFrame]:
    """The shop's orders, items and products, with the warehouse's id type."""
    shop = Shop(warehouse.spark, folder)
    tables = {ORDERS: shop.orders, ITEMS: shop.items, PRODUCTS: shop.products}
    return [
        rows.to(StructType.fromDDL(warehouse.schema_of(dataset)))
        for dataset, rows in tables.items()
    ]


def _load_history(warehouse: Warehouse) -> list[DataFrame]:
    """All orders, items and products that the warehouse holds, from wherever its feed and mode keep them."""
    intake = Intake(warehouse)
    datasets = (ORDERS, ITEMS, PRODUCTS)
    if HistoryTable(warehouse, ITEMS).changes.latest() is not None:
        return [HistoryTable(warehouse, dataset).current() for dataset in datasets]
    if intake.archive.latest() is not None:
        return [
            intake.rows_of(intake.archive.read(), dataset.name) for dataset in datasets
        ]
    if (
        warehouse.settings().get("feed") == "watch"
        and intake.verdicts.latest() is not None
    ):
        return [intake.rows_of(intake.passed(), dataset.name) for dataset in datasets]
    raise ValueError(
        f"{warehouse.root} holds no history to recompute from; name the shop's tables with --tables"
    )


def _open_landing_folder(args: Namespace) -> LandingFolder:
    return LandingFolder(build_session(), args.landing)


def _output_rows(
    rows: DataFrame, args: Namespace, order_by: Sequence[Column | str] = ()
) -> int:
    if args.output:
        rows.write.parquet(args.output)
    else:
        (rows.orderBy(*order_by) if order_by else rows).show(args.rows, truncate=False)
    return EXIT_OK


def run(args: Namespace) -> int:
    """Carry out one scheduled run: validate, and if the gate opens load, publish and archive."""
    warehouse = _warehouse(args, feed="run")
    is_open = Workflow(warehouse, _steps(warehouse)).run_on_folder(
        _open_landing_folder(args), Run.triggered_at(args.event_time)
    )
    return EXIT_OK if is_open else EXIT_GATE_CLOSED


def validate(args: Namespace) -> int:
    """Do only the validation of a scheduled run, and print its report."""
    workflow = Workflow(_warehouse(args, feed="run"))
    this_run = Run.triggered_at(args.event_time)
    workflow.validate(
        workflow.list_folder(_open_landing_folder(args), this_run), [this_run]
    )
    report = (
        workflow.validator.report_of(this_run)
        .select("validated_status", report_json().alias("document"))
        .first()
    )
    if report is None:
        raise ValueError(
            f"A run later than {args.event_time} has already been validated"
        )
    print(report.document)
    return EXIT_OK if report.validated_status else EXIT_GATE_CLOSED


def transform(args: Namespace) -> int:
    """Publish the KPIs of one delivery in the shop's Parquet tables, which need no validation."""
    warehouse = _warehouse(args, feed="transform")
    rows = [
        table.filter(F.col("batch_no") == args.batch)
        for table in _load_input_tables(warehouse, args.tables)
    ]
    run_steps(warehouse, _steps(warehouse), [Batch(args.batch, *rows)])
    return EXIT_OK


def watch(args: Namespace) -> int:
    """Validate and load files as they land, without schedule or gate."""
    warehouse = _warehouse(args, feed="watch")
    if args.every:
        watch_folder(
            warehouse, _open_landing_folder(args), args.every
        ).awaitTermination()
    else:
        ingest_folder(warehouse, _open_landing_folder(args))
    return EXIT_OK


def backfill(args: Namespace) -> int:
    """Recompute a range of days of both KPI tables from the warehouse's history, or from the shop's tables."""
    warehouse = _warehouse(args)
    orders, items, products = (
        _load_input_tables(warehouse, args.tables)
        if args.tables
        else _load_history(warehouse)
    )
    backfill_order_kpis(warehouse, orders, items, args.first, args.last)
    backfill_category_kpis(warehouse, items, products, args.first, args.last)
    return EXIT_OK


def repair(args: Namespace) -> int:
    """Write the sound rows of the files that one run quarantined as CSV that passes validation."""
    return _output_rows(
        repair_quarantine(_warehouse(args), Run.triggered_at(args.event_time).batch_no),
        args,
    )


def republish(args: Namespace) -> int:
    """Merge the sound rows of all quarantined files into history, and restate the days that they change."""
    warehouse = _warehouse(args)
    if warehouse.settings().get("mode") != "cumulative":
        raise ValueError(
            "Only a warehouse in cumulative mode has a history to merge rescued rows into"
        )
    Workflow(warehouse).republish_rescued_rows()
    return EXIT_OK


def restore(args: Namespace) -> int:
    """Write archived and quarantined files back to a folder, byte for byte."""
    return _output_rows(restore_files(_warehouse(args), args.to, args.where), args)


def compact(args: Namespace) -> int:
    """Fold the logs that runs look things up in, so that their cost stops growing with the number of runs."""
    warehouse = _warehouse(args)
    intake = Intake(warehouse)
    for log in (
        intake.verdicts,
        intake.quarantine,
        intake.archive,
        intake.finished_folders,
    ):
        log.compact()
    cumulative.compact_logs(warehouse)
    return EXIT_OK


def kpis(args: Namespace) -> int:
    """Read published KPIs by day and category."""
    rows = KpiStore(_warehouse(args)).read(
        args.table, args.first, args.last, args.category
    )
    return _output_rows(rows, args, order_by=LAYOUTS[args.table].keys)


def show(args: Namespace) -> int:
    """Read what the runs have recorded, newest first."""
    return _output_rows(
        RECORD_READERS[args.record](_warehouse(args)),
        args,
        order_by=[F.desc("batch_no")],
    )


def query(args: Namespace) -> int:
    """Run a ready-made query on a folder of the shop's Parquet tables."""
    return _output_rows(all_queries()[args.name](build_session(), args.tables), args)


def queries(_: Namespace) -> int:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:32} {inspect.getdoc(function).splitlines()[0]}")
    return EXIT_OK


def _build_parser() -> ArgumentParser:
    warehouse, ids, landing, tables, event, mode, result = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables kept between runs"
    )
    ids.add_argument(
        "--id-type",
        choices=["string", "bigint"],
        help="fixed by the first command; by default string",
    )
    mode.add_argument(
        "--mode",
        choices=MODES,
        help="fixed by the first command; by default cumulative",
    )
    tables.add_argument(
        "--tables", required=True, help="folder of the shop's Parquet tables"
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="folder with orders/, order_items/ and products/",
    )
    event.add_argument(
        "--event-time",
        required=True,
        type=int,
        help="when the run was triggered, in epoch seconds",
    )
    result.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing",
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[Namespace], int], *shared: ArgumentParser
    ) -> ArgumentParser:
        command = commands.add_parser(
            action.__name__,
            parents=shared,
            help=action.__doc__,
            description=action.__doc__,
        )
        command.set_defaults(action=action)
        return command

    add(run, warehouse, ids, landing, event, mode)
    add(validate, warehouse, ids, landing, event)
    command = add(transform, warehouse, ids, tables, mode)
    command.add_argument(
        "--batch", required=True, type=int, help="the delivery's batch_no"
    )
    command = add(watch, warehouse, ids, landing)
    command.add_argument(
        "--every",
        help="interval such as '5 minutes'; without it, take what is there and stop",
    )
    command = add(backfill, warehouse)
    command.add_argument("--first", required=True, type=date.fromisoformat)
    command.add_argument("--last", required=True, type=date.fromisoformat)
    command.add_argument(
        "--tables",
        help="folder of the shop's Parquet tables, to use instead of the stored history",
    )
    add(repair, warehouse, event, result)
    add(republish, warehouse)
    command = add(restore, warehouse, result)
    command.add_argument("--to", required=True, help="new folder for the files")
    command.add_argument(
        "--where", default="true", help="SQL condition on the columns of 'show moves'"
    )
    add(compact, warehouse)
    command = add(kpis, warehouse, result)
    command.add_argument("table", choices=LAYOUTS)
    command.add_argument("--first", type=date.fromisoformat, default=date.min)
    command.add_argument("--last", type=date.fromisoformat, default=date.max)
    command.add_argument("--category")
    command = add(show, warehouse, result)
    command.add_argument("record", choices=RECORD_READERS)
    command = add(query, tables, result)
    command.add_argument("name", choices=all_queries(), metavar="name")
    add(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.action(args)
