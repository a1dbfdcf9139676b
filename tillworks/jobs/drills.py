"""Fault injection for testing workflow recovery from a crash before archiving and from repeated task failures."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame

from tillworks.jobs.batches import Batch, Run, Step, run_steps
from tillworks.jobs.validator import Validator
from tillworks.jobs.workflow import Workflow
from tillworks.storage.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a failure during a run."""


def run_with_restart(
    warehouse: Warehouse,
    objects: DataFrame,
    runs: Sequence[Run],
    steps: Sequence[Step],
    fail_on_nth_transform: int,
) -> bool:
    """Execute the runs, failing the n-th one that reaches the transform after its steps complete.

    A new workflow then resumes using only the state persisted in the warehouse. The resulting tables
    should match those of an uninterrupted workflow. Returns whether a failure was injected.
    """
    transform_counter = count(1)

    def run_steps_then_fail(target: Warehouse, batch: Batch) -> None:
        run_steps(target, steps, [batch])
        if next(transform_counter) == fail_on_nth_transform:
            raise InjectedFailure(f"Run {batch.number} was stopped before archiving")

    try:
        Workflow(warehouse, [run_steps_then_fail]).catch_up(objects, runs)
    except InjectedFailure:
        Workflow(
            Warehouse(warehouse.spark, warehouse.root, warehouse.id_type), steps
        ).catch_up(objects, runs)
        return True
    return False


class _FailingValidator(Validator):
    def report_waiting_files(self, files: DataFrame, runs: Sequence[Run]) -> None:
        raise InjectedFailure("The validator is out of order")


def run_with_outages(
    warehouse: Warehouse,
    objects: DataFrame,
    runs: Sequence[Run],
    steps: Sequence[Step],
    transform_failure_runs: Collection[Run],
    validator_failure_runs: Collection[Run],
) -> None:
    """Attempt each run once, failing the transform or validator of the specified runs before it writes.

    Runs are not retried. Runs between two outages are processed as one backlog, in which only the last may fail.
    """
    failing_batch_numbers = {run.batch_no for run in transform_failure_runs}

    def inject_transform_failure(_: Warehouse, batch: Batch) -> None:
        if batch.number in failing_batch_numbers:
            raise InjectedFailure(
                f"The transform of run {batch.number} is out of order"
            )

    workflow, failing_validator_workflow = (
        Workflow(warehouse, [inject_transform_failure, *steps]) for _ in range(2)
    )
    failing_validator_workflow.validator = _FailingValidator(warehouse)
    backlog = []
    for run in runs:
        if run not in validator_failure_runs:
            backlog.append(run)
        if (
            run in transform_failure_runs
            or run in validator_failure_runs
            or run == runs[-1]
        ):
            with suppress(InjectedFailure):
                workflow.catch_up(objects, backlog)
            backlog = []
        if run in validator_failure_runs:
            with suppress(InjectedFailure):
                failing_validator_workflow.run(objects, run)
