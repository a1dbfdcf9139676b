"""Units of work: a scheduled run and the batch of typed rows passed to its steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillworks.concurrency import run_pipelined, run_concurrently
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS, Dataset
from tillworks.functions.dates import event_id
from tillworks.storage.scratch import materialize
from tillworks.storage.tables import Version
from tillworks.storage.warehouse import Warehouse

RUN_SCHEMA = "batch_no bigint, event_id string"


@dataclass(frozen=True, order=True)
class Run:
    """A scheduled run covering batches up to ``batch_no``. Its ``event_id`` identifies its report and alerts."""

    batch_no: int
    event_id: str

    def __post_init__(self) -> None:
        if not self.event_id or not self.event_id.strip():
            raise ValueError("A run cannot start without an event id")

    @classmethod
    def triggered_at(cls, epoch_seconds: int) -> Run:
        """Create a run covering the files written to a landing folder up to the end of the given second."""
        return cls(epoch_seconds * 1000 + 999, str(epoch_seconds))

    def __iter__(self) -> Iterator[int | str]:
        """Iterate over the field values in ``RUN_SCHEMA`` order."""
        return iter((self.batch_no, self.event_id))


@dataclass(frozen=True)
class Batch:
    """The input DataFrames for one run; a dataset missing from the batch is ``None``.

    ``number`` is used as the version of every table that the run writes.
    """

    number: Version
    orders: DataFrame | None = None
    items: DataFrame | None = None
    products: DataFrame | None = None

    def rows(self, dataset: Dataset) -> DataFrame | None:
        return {
            ORDERS.name: self.orders,
            ITEMS.name: self.items,
            PRODUCTS.name: self.products,
        }[dataset.name]


# One step of a job. It may read its own output for earlier batches, and the output of upstream steps
# up to the current batch. Writes are versioned by batch number, so steps are idempotent.
Step = Callable[[Warehouse, Batch], None]


def run_steps(
    warehouse: Warehouse, steps: Sequence[Step], batches: Sequence[Batch]
) -> None:
    """Run the steps on each batch in order. A backlog is pipelined, so consecutive batches overlap."""
    run_pipelined(
        warehouse.spark, [partial(step, warehouse) for step in steps], batches
    )


def scheduled_runs(schedule: DataFrame) -> list[Run]:
    """Build a sorted list of runs from a DataFrame of ``batch_no`` and ``triggered_at``."""
    rows = schedule.select("batch_no", event_id("triggered_at")).collect()
    return [Run(*row) for row in sorted(rows)]


def list_batch_numbers(*tables: DataFrame) -> list[int]:
    """Return the sorted, distinct batch numbers across all tables."""
    batch_numbers = reduce(
        DataFrame.union, (df.select("batch_no") for df in tables)
    ).distinct()
    return sorted(row.batch_no for row in batch_numbers.collect())


def split_into_batches(**tables: DataFrame) -> list[Batch]:
    """Split ``orders``, ``items`` or ``products`` by ``batch_no`` so that the batches can be replayed in order.

    Each table is materialized once, partitioned by batch, to avoid a full scan for every batch.
    """

    def partition_by_batch(df: DataFrame) -> dict[int, DataFrame]:
        partitioned_df = materialize(df, "batch_no")
        return {
            number: partitioned_df.filter(f"batch_no = {number}")
            for number in list_batch_numbers(partitioned_df)
        }

    spark = next(iter(tables.values())).sparkSession
    partitions = dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(partition_by_batch, df) for df in tables.values())
            ),
            strict=True,
        )
    )
    batch_numbers = sorted(set().union(*partitions.values()))
    return [
        Batch(number, **{name: dfs.get(number) for name, dfs in partitions.items()})
        for number in batch_numbers
    ]
