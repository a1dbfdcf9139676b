"""Submit independent Spark actions concurrently so that their execution overlaps.

The actions inherit the caller's job group, so cancelling the caller cancels them. A failure is
raised only after all in-flight actions have finished, which keeps a retry from racing with a write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, steps: Sequence[Callable], items: Sequence
) -> None:
    """Process the items through the steps as a pipeline, with one thread per step.

    A step starts an item once it has finished the previous item and the item has completed the previous step.
    If an item fails, earlier items still complete all steps, and later items stop before the failed step.
    """

    def run_step(step: Callable, item: object, dependencies: list[Future]) -> None:
        for future in dependencies:
            future.result()
        step(item)

    futures_by_item: list[list[Future]] = [[] for _ in items]
    with ExitStack() as stack:
        for step in steps:
            pool, previous = ThreadPoolExecutor(max_workers=1), []
            stack.callback(pool.shutdown, cancel_futures=True)
            for item, futures in zip(items, futures_by_item, strict=True):
                previous = [
                    pool.submit(
                        inheritable_thread_target(spark)(run_step),
                        step,
                        item,
                        futures + previous,
                    )
                ]
                futures.extend(previous)
        for futures in futures_by_item:
            for future in futures:
                future.result()
