"""Replay stored batches through a streaming job to backfill its state."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.concurrency import run_concurrently
from tillworks.jobs.batches import list_batch_numbers
from tillworks.storage.scratch import new_scratch_path
from tillworks.storage.warehouse import Warehouse


def replay(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    max_triggers: int = 3,
    **tables: DataFrame,
) -> None:
    """Run ``job(warehouse, **streams)`` over the tables as file streams, in ascending ``batch_no`` order.

    Batches are written, complete and unmodified, to the source directories in up to ``max_triggers``
    chunks. The job stops after each chunk and resumes from its checkpoint for the next, as it would
    under a scheduler.
    """
    spark = warehouse.spark
    source_dir = new_scratch_path(warehouse.spark, "inbox")
    batch_numbers = list_batch_numbers(*tables.values())

    def write_chunk(name: str, chunk: tuple[int, ...]) -> None:
        tables[name].filter(f"batch_no BETWEEN {chunk[0]} AND {chunk[-1]}").write.mode(
            "append"
        ).parquet(f"{source_dir}/{name}")

    def read_stream(name: str) -> DataFrame:
        return spark.readStream.schema(tables[name].schema).parquet(
            f"{source_dir}/{name}"
        )

    for chunk in batched(
        batch_numbers, max(math.ceil(len(batch_numbers) / max_triggers), 1)
    ):
        run_concurrently(spark, *(partial(write_chunk, name, chunk) for name in tables))
        job(
            warehouse, **{name: read_stream(name) for name in tables}
        ).awaitTermination()
