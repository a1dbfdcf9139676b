"""End-to-end orchestration of scheduled runs: validate, apply the quality gate, load, publish and archive."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillworks.concurrency import run_pipelined, run_concurrently
from tillworks.datasets import DATASETS, ITEMS, ORDERS, PRODUCTS, Dataset
from tillworks.jobs import cumulative
from tillworks.jobs.alerts import ALERT_TEXT_SCHEMA, append_new_alerts
from tillworks.jobs.batches import RUN_SCHEMA, Batch, Run, Step, run_steps
from tillworks.jobs.intake import Intake
from tillworks.jobs.repair import rescued_rows, recover_typed_rows
from tillworks.jobs.validator import Validator
from tillworks.operators.executions import with_alert_text
from tillworks.sources.folders import LandingFolder, is_listing
from tillworks.sources.landing import filter_data_files
from tillworks.storage.tables import Version, create_small_df
from tillworks.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    f"{RUN_SCHEMA}, validated_status boolean, files_seen bigint, files_quarantined bigint, "
    "files_archived bigint, files_waiting bigint, rows_loaded bigint, state string, blocked_by array<string>"
)

# Version increment between consecutive republications after the same run.
REPUBLICATION_STEP = Decimal("0.0001")


@dataclass(frozen=True)
class _GateResult:
    """A run's stored validation result, with the ``Validator.offer_summary`` rows for the valid files visible to it."""

    run: Run
    is_open: bool
    blocked_by: list[str]
    quarantined: int
    offers: list[Row]

    def outcome(self, state: str) -> tuple:
        """Build the run's ``OUTCOME_SCHEMA`` row for the given final state."""
        n_valid = sum(offer.files for offer in self.offers)
        n_rows = sum(offer.rows for offer in self.offers)
        counts = (n_valid, 0, n_rows) if state == "succeeded" else (0, n_valid, 0)
        return (
            *self.run,
            self.is_open,
            n_valid + self.quarantined,
            self.quarantined,
            *counts,
            state,
            self.blocked_by,
        )


class Workflow:
    """Processes landed objects into published tables, one run at a time in ascending ``batch_no`` order.

    Each run validates the files that no earlier run has moved and quarantines the invalid ones. If its
    validation report passes, the quality gate opens: the valid files go through ``steps`` as one batch
    and are archived afterwards. Otherwise they stay pending for a later run and an alert is raised.

    Archiving is the commit point. A run that fails before it is logged and raises an alert under its own
    event id, and its steps' writes are rolled back. It can be retried, but later runs do not require
    that: they pick up its pending files along with their own.

    Deliveries from a table are assumed complete, so archived ones are never rescanned unless
    ``late_files`` is set. Files in a folder are discovered regardless of their timestamp.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        steps: Sequence[Step] = cumulative.ALL_STEPS,
        datasets: Sequence[Dataset] = DATASETS,
        late_files: bool = False,
    ):
        self.warehouse = warehouse
        self.intake = Intake(warehouse, datasets)
        self.validator = Validator(warehouse, datasets)
        self.outcomes = warehouse.log("run_outcomes", OUTCOME_SCHEMA)
        self.failures = warehouse.log("run_failures", OUTCOME_SCHEMA)
        self.alerts = warehouse.log("run_alerts", f"{RUN_SCHEMA}, {ALERT_TEXT_SCHEMA}")
        self._begun, self._republished = (
            warehouse.log(f"republications/{stage}", "up_to bigint")
            for stage in ("begun", "done")
        )
        self._spark = warehouse.spark
        self._steps = steps
        self._datasets = datasets
        self._late_files = late_files

    def run(self, objects: DataFrame, run: Run) -> bool:
        """Execute one scheduled run unless it has already finished, and return whether it passed validation."""
        self.catch_up(objects, [run])
        outcome = (
            self.outcomes.read(after=run.batch_no - 1)
            .filter(f"batch_no = {run.batch_no}")
            .first()
        )
        if outcome is None:
            raise ValueError(
                f"Run {run.batch_no} cannot follow run {self.validator.reports.latest()}"
            )
        return outcome.validated_status

    def list_folder(self, landing: LandingFolder, run: Run) -> DataFrame:
        """List the objects in a landing folder. A listing failure is recorded as a validator error for the run."""
        with self._validating(run):
            return self.intake.listing(landing)

    def run_on_folder(self, landing: LandingFolder, run: Run) -> bool:
        """Call ``run`` on a landing folder, then record which sealed folders later runs can skip listing."""
        objects = self.list_folder(landing, run)
        passed_validation = self.run(objects, run)
        pending_files = self.intake.unmoved(filter_data_files(objects, self._datasets))
        self.intake.finish_folders(
            objects.filter(F.col("batch_no") <= run.batch_no), pending_files
        )
        return passed_validation

    def catch_up(self, objects: DataFrame, runs: Sequence[Run]) -> None:
        """Execute the unfinished ``runs``. Equivalent to running them one by one and stopping at the first error.

        Steps process the runs in order, because each run builds on the previous one. Files are validated
        and archived for all runs at once, so a backlog does not cause extra scans.
        """
        if any(gate.run in runs for gate in self._unfinished_gates()):
            self._publish(self._take_back_unfinished())
        if self.validate(objects, runs):
            self._publish(self._unfinished_gates())

    def validate(self, objects: DataFrame, runs: Sequence[Run]) -> bool:
        """Validate the new ``runs`` and return whether there were any. Earlier unfinished runs are abandoned."""
        if not runs or self.validator.reports.has_reached(max(runs).batch_no):
            return False
        self._log_endings(self._take_back_unfinished(), attempted=False)
        files = self._open_deliveries(objects)
        with self._validating(max(runs), files):
            self.validator.report_waiting_files(files, runs)
        return True

    def republish_rescued_rows(self) -> None:
        """Run the steps on the rows that ``jobs.repair`` recovers from quarantine. Call this between runs.

        Each row keeps its file's ``batch_no``, so cumulative steps never let it overwrite a later version.
        Only files quarantined since the last call are read, and a failed call is rolled back.
        """
        self._take_back_unfinished()
        last_version = self._republished.latest()
        up_to = self.intake.quarantine.latest()
        watermark = (
            None
            if last_version is None
            else self._republished.at(last_version).first().up_to
        )
        if up_to == watermark:
            return
        if (last_archived := self.intake.archive.latest()) is None:
            last_archived = (
                self.validator.reports.read().agg(F.min("batch_no") - 1).first()[0] or 0
            )
        version = (
            last_archived if last_version is None else max(last_archived, last_version)
        ) + REPUBLICATION_STEP
        log_entry = create_small_df(self._spark, [[up_to]], self._begun.schema)
        self._begun.write(log_entry, version)
        try:
            rows = recover_typed_rows(
                self.warehouse,
                self.intake.quarantined_chunks(watermark, up_to),
                self._datasets,
            )
            run_steps(self.warehouse, self._steps, [_build_batch(version, rows)])
            self._republished.write(log_entry, version)
        finally:
            self._take_back_republication()

    def executions(self) -> DataFrame:
        """Return every run attempt with its ``state`` and, if it did not succeed, the alert subject and message."""
        alerts = self.alerts.read().selectExpr(
            "batch_no", "alert_type AS state", "subject", "message"
        )
        attempts = self.outcomes.read().union(self.failures.read())
        return attempts.join(alerts, ["batch_no", "state"], "left").select(
            *attempts.columns, "subject", "message"
        )

    def _open_deliveries(self, objects: DataFrame) -> DataFrame:
        files = filter_data_files(objects, self._datasets)
        last_archived = self.intake.archive.latest()
        if last_archived is None or self._late_files or is_listing(objects):
            return files
        return files.filter(F.col("batch_no") > last_archived)

    @contextmanager
    def _validating(self, run: Run, files: DataFrame | None = None) -> Iterator[None]:
        """Log and alert on any exception in the block, then re-raise it. Files are counted only if given a listing."""
        try:
            yield
        except Exception:
            self._alert([run], "validator_error")
            pending = None
            try:
                if files is not None:
                    pending = self.intake.unmoved(
                        files.filter(F.col("batch_no") <= run.batch_no)
                    ).count()
            finally:
                self.failures.append(
                    self._outcomes(
                        [
                            (
                                *run,
                                None,
                                pending,
                                0,
                                0,
                                pending,
                                0,
                                "validator_error",
                                None,
                            )
                        ]
                    )
                )
            raise

    def _unfinished_gates(self) -> list[_GateResult]:
        """Return gate results for the latest validation's runs with no outcome. Earlier runs can no longer start."""
        version = self.validator.reports.latest()
        last_finished = self.outcomes.latest()
        if version == last_finished:
            return []
        quarantined_count_sql = (
            "array_size(flatten(summary.files_failed_to_validate)) AS quarantined"
        )
        reports = self.validator.reports.at(version).selectExpr(
            "batch_no",
            "event_id",
            "validated_status",
            "summary.validation_success",
            quarantined_count_sql,
        )
        reports, offers = run_concurrently(
            self._spark, reports.collect, self.validator.offer_summary().collect
        )
        gates = []
        for report in sorted(reports):
            run, is_open = (
                Run(report.batch_no, report.event_id),
                report.validated_status is True,
            )
            dataset_results = zip(
                self._datasets, report.validation_success, strict=True
            )
            blocked_by = [
                dataset.name for dataset, success in dataset_results if not success
            ]
            visible_offers = [
                offer for offer in offers if offer.seen_by <= run.batch_no
            ]
            gates.append(
                _GateResult(
                    run, is_open, blocked_by, report.quarantined, visible_offers
                )
            )
            offers = [
                offer for offer in offers if not is_open or offer not in visible_offers
            ]
        return [
            gate
            for gate in gates
            if last_finished is None or gate.run.batch_no > last_finished
        ]

    def _publish(self, gates: Sequence[_GateResult]) -> None:
        valid_files = self.validator.offered()
        completed = self._ended(gates)
        batches: dict[Run, Batch] = {}

        def load_batch(gate: _GateResult) -> None:
            if gate.is_open:
                seen_by = sorted({offer.seen_by for offer in gate.offers})
                names = {offer.dataset for offer in gate.offers}
                df = valid_files.filter(F.col("seen_by").isin(seen_by))
                rows = {
                    name: self.intake.rows_of(
                        df.filter(F.col("dataset") == name), name, seen_by
                    )
                    for name in names
                }
                batches[gate.run] = _build_batch(gate.run.batch_no, rows)

        def run_step(step: Step, gate: _GateResult) -> None:
            if gate.is_open:
                step(self.warehouse, batches[gate.run])

        try:
            steps = [
                load_batch,
                *(partial(run_step, step) for step in self._steps),
                completed.append,
            ]
            run_pipelined(self._spark, steps, gates[len(completed) :])
        finally:
            try:
                if batch_nos := [
                    gate.run.batch_no for gate in completed if gate.is_open
                ]:
                    self.intake.archive_consumed(
                        valid_files.filter(F.col("seen_by") <= batch_nos[-1]), batch_nos
                    )
            finally:
                self._take_back(gates)
                self._log_endings(gates, attempted=True)

    def _ended(self, gates: Sequence[_GateResult]) -> list[_GateResult]:
        """Return the gates of completed runs: those before the first open gate whose files are not archived."""
        archived = self.intake.archive.latest()
        return list(
            takewhile(
                lambda g: not g.is_open
                or (archived is not None and g.run.batch_no <= archived),
                gates,
            )
        )

    def _withdraw(self, version: Version) -> None:
        audit_tables = [
            self.outcomes,
            self.failures,
            self.alerts,
            self.validator.reports,
            self.validator.offers,
        ]
        recovery_tables = [
            rescued_rows(self.warehouse, dataset) for dataset in self._datasets
        ]
        self.warehouse.withdraw(
            version,
            but=[*self.intake.tables, *audit_tables, *recovery_tables, self._begun],
        )

    def _take_back(self, gates: Sequence[_GateResult]) -> None:
        for gate in reversed(gates[len(self._ended(gates)) :]):
            if gate.is_open:
                self._withdraw(gate.run.batch_no)

    def _take_back_republication(self) -> None:
        if (started_version := self._begun.latest()) != self._republished.latest():
            self._withdraw(started_version)
            self._begun.withdraw(started_version)

    def _take_back_unfinished(self) -> list[_GateResult]:
        """Roll back uncommitted writes left by a killed process, and return the gates of the unfinished runs."""
        gates = self._unfinished_gates()
        self._take_back(gates)
        self._take_back_republication()
        return gates

    def _log_endings(self, gates: Sequence[_GateResult], attempted: bool) -> None:
        """Log completed runs and the failed one. A failure is logged per attempt, or once if the run is abandoned."""
        completed = self._ended(gates)
        if completed:
            self._alert(
                [gate.run for gate in completed if not gate.is_open],
                "validation_failed",
            )
            outcomes = [
                gate.outcome("succeeded" if gate.is_open else "validation_failed")
                for gate in completed
            ]
            self.outcomes.write(self._outcomes(outcomes), completed[-1].run.batch_no)
        for gate in completed:
            logger.info(
                "Run %s finished with its gate %s",
                gate.run.event_id,
                "open" if gate.is_open else "closed",
            )
        if len(completed) == len(gates):
            return
        failed = gates[len(completed)]
        logged_errors = self.failures.read().filter(
            f"batch_no = {failed.run.batch_no} AND state = 'transform_error'"
        )
        if attempted or logged_errors.isEmpty():
            first = min(
                failed.offers,
                key=lambda offer: (offer.dataset != ORDERS.name, offer.first_uri),
                default=None,
            )
            self._alert([failed.run], "transform_error", first and first.first_uri)
            self.failures.append(self._outcomes([failed.outcome("transform_error")]))

    def _outcomes(self, rows: Sequence[tuple]) -> DataFrame:
        return create_small_df(self._spark, rows, OUTCOME_SCHEMA).coalesce(1)

    def _alert(
        self, runs: Sequence[Run], alert_type: str, file_uri: str | None = None
    ) -> None:
        if runs:
            schema = f"{RUN_SCHEMA}, alert_type string, file_uri string"
            failures = create_small_df(
                self._spark, [(*run, alert_type, file_uri) for run in runs], schema
            )
            append_new_alerts(
                self.alerts,
                with_alert_text(failures),
                once_per=["batch_no", "alert_type"],
            )


def _build_batch(version: Version, dataset_dfs: dict[str, DataFrame]) -> Batch:
    return Batch(
        version,
        dataset_dfs.get(ORDERS.name),
        dataset_dfs.get(ITEMS.name),
        dataset_dfs.get(PRODUCTS.name),
    )
