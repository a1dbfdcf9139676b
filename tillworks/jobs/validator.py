"""Validator job: validate deliveries, quarantine invalid files and write one JSON report per run.

Files are scanned in a single pass, whether for one run or a backlog of runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import DATASETS, Dataset
from tillworks.functions.object_keys import report_name
from tillworks.jobs.batches import RUN_SCHEMA, Run
from tillworks.jobs.intake import Intake, first_run_at_or_after
from tillworks.operators import run_reports
from tillworks.sources.landing import FILE_KEY
from tillworks.storage.tables import create_small_df
from tillworks.storage.warehouse import Warehouse

OFFER_SCHEMA = "uri string, batch_no bigint, dataset string, row_count bigint, seen_by bigint, offered_to bigint"


class Validator:
    """Validates files and writes ``reports``: one JSON document per run, in a folder named after its event id.

    Reports are written last, so a run with a report has been fully validated and is skipped.

    ``offers`` holds the valid files behind the latest reports. ``offered_to`` is the first of those runs
    to see the file, or null while the file is missing from the landing area.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        datasets: Sequence[Dataset] = DATASETS,
        loads: bool = True,
    ):
        schema = f"{run_reports.REPORT_SCHEMA}, report string, batch_no bigint"
        self.reports = warehouse.log(
            "reports", schema, "report", "batch_no", file_format="json"
        )
        self.offers = warehouse.snapshots("offered_files", OFFER_SCHEMA)
        self._intake = Intake(warehouse, datasets, loads)
        self._spark = warehouse.spark
        self._datasets = datasets

    def report_deliveries(self, files: DataFrame, runs: Sequence[Run]) -> None:
        """Write a report on each run's own delivery, as feedback for its producers.

        Deliveries without a run are also validated, because their products files can serve as a
        fallback for a later delivery that has none.
        """
        if runs := self._validate_for_new_runs(files, runs):
            self._intake.quarantine_failed()
            results = self._intake.verdicts.read()
            runs_df = create_small_df(self._spark, runs, RUN_SCHEMA)
            self._write_reports(
                run_reports.as_standalone_runs(runs_df, results), results, runs[-1]
            )

    def report_waiting_files(self, files: DataFrame, runs: Sequence[Run]) -> None:
        """Write a report on each run's new files and the valid files still pending from earlier runs.

        Pending files that have since been overwritten or removed are excluded, so they cannot trigger the transform.
        """
        if not (runs := self._validate_for_new_runs(files, runs)):
            return
        version = runs[-1].batch_no
        reported_version = self.reports.latest()
        archived_version = self._intake.archive.latest()
        assigned_run = first_run_at_or_after("seen_by", [run.batch_no for run in runs])
        results = self._intake.verdicts.read(after=reported_version).filter(
            f"seen_by <= {version}"
        )
        results = (
            results
            if reported_version is None
            else results.filter(f"seen_by > {reported_version}")
        )
        is_consumed = (F.col("offered_to") <= F.lit(archived_version)).eqNullSafe(True)
        pending_files = (
            self.offers.at(reported_version)
            .filter(~is_consumed)
            .unionByName(results.filter("status = 'passed'"), allowMissingColumns=True)
            .join(files.selectExpr(*FILE_KEY, "true AS present"), FILE_KEY, "left")
            .withColumn("offered_to", F.when(F.col("present"), assigned_run))
        )
        run_concurrently(
            self._spark,
            lambda: self.offers.write(pending_files, version),
            self._intake.quarantine_failed,
        )

        file_statuses = (
            results.filter("status = 'failed'")
            .select("uri", "dataset", "status", "seen_by")
            .union(
                self.offered(version).selectExpr(
                    "uri", "dataset", "'passed'", "seen_by"
                )
            )
            .withColumn("batch_no", assigned_run)
        )
        # Safe to collect: at most two rows per run and dataset.
        count_rows = (
            file_statuses.groupBy("batch_no", "dataset", "status")
            .agg(F.count("*").alias("files"))
            .collect()
        )
        schema = f"{RUN_SCHEMA}, stored array<string>, waiting array<bigint>"
        self._write_reports(
            create_small_df(self._spark, self._handed_down(runs, count_rows), schema),
            file_statuses,
            runs[-1],
        )

    def offered(self, version: int | None = None) -> DataFrame:
        """Return the valid files counted in a report version (the latest by default)."""
        return self.offers.at(
            self.reports.latest() if version is None else version
        ).filter("offered_to IS NOT NULL")

    def offer_summary(self) -> DataFrame:
        """Aggregate the ``offered`` files by ``dataset`` and ``seen_by`` into ``files``, ``rows`` and ``first_uri``."""
        agg_exprs = (
            "count(*) AS files",
            "sum(row_count) AS rows",
            "min(uri) AS first_uri",
        )
        return self.offered().groupBy("dataset", "seen_by").agg(*map(F.expr, agg_exprs))

    def report_of(self, run: Run) -> DataFrame:
        """Return a run's stored report, or an empty DataFrame if it has none."""
        return self.reports.read(after=run.batch_no - 1).filter(
            f"batch_no = {run.batch_no}"
        )

    def _validate_for_new_runs(
        self, files: DataFrame, runs: Sequence[Run]
    ) -> list[Run]:
        if not runs:
            raise ValueError("The validator cannot start without a run")
        reported_version = self.reports.latest()
        new_runs = sorted(
            run
            for run in runs
            if reported_version is None or run.batch_no > reported_version
        )
        if run_numbers := [run.batch_no for run in new_runs]:
            self._intake.validate(
                files.filter(f"batch_no <= {run_numbers[-1]}"), run_numbers
            )
        return new_runs

    def _handed_down(
        self, runs: Sequence[Run], count_rows: Sequence[Row]
    ) -> Iterator[tuple]:
        """Yield each run with the state left by earlier runs: stored datasets and pending file counts per dataset."""
        file_counts = Counter(
            {(row.batch_no, row.dataset, row.status): row.files for row in count_rows}
        )
        dataset_names = [dataset.name for dataset in self._datasets]
        stored_datasets, pending_counts = self._stored_datasets(), Counter()
        for run in runs:
            yield (
                *run,
                sorted(stored_datasets),
                [pending_counts[name] for name in dataset_names],
            )
            pending_counts += Counter(
                {
                    name: file_counts[run.batch_no, name, "passed"]
                    for name in dataset_names
                }
            )
            failed_counts = {
                name: file_counts[run.batch_no, name, "failed"]
                for name in dataset_names
            }
            if all(
                run_reports.dataset_succeeds(
                    pending_counts[name],
                    failed_counts[name],
                    dataset.when_absent,
                    name in stored_datasets,
                )
                for name, dataset in zip(dataset_names, self._datasets, strict=True)
            ):
                stored_datasets, pending_counts = (
                    stored_datasets | pending_counts.keys(),
                    Counter(),
                )

    def _stored_datasets(self) -> set[str]:
        """Return the names of ``use_stored`` datasets that have at least one archived file."""
        if self._intake.archive.latest() is None:
            return set()
        dataset_names = (
            dataset.name
            for dataset in self._datasets
            if dataset.when_absent == "use_stored"
        )
        return {
            name
            for name in dataset_names
            if not self._intake.archive.read(where=F.col("dataset") == name).isEmpty()
        }

    def _write_reports(
        self, runs_df: DataFrame, results: DataFrame, last_run: Run
    ) -> None:
        reports = run_reports.nest_reports(
            run_reports.dataset_summaries(runs_df, results, self._datasets)
        )
        self.reports.write(
            reports.withColumn("report", report_name("event_id")), last_run.batch_no
        )
