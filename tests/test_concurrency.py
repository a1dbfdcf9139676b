"""Tests for ordering and failure handling in concurrent and pipelined execution."""

from __future__ import annotations

import time
from threading import Barrier

import pytest

from tillworks.concurrency import run_pipelined, run_concurrently


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_run_pipelined_overlaps_steps_and_preserves_order(spark):
    barrier, calls = Barrier(2, timeout=30), []

    def make_step(name: str, barrier_item: int):
        def process_item(item: int) -> None:
            if item == barrier_item:
                barrier.wait()
            calls.append((name, item))

        return process_item

    run_pipelined(
        spark,
        [make_step("first", barrier_item=2), make_step("second", barrier_item=1)],
        [1, 2, 3],
    )
    for name in ("first", "second"):
        assert [item for step_name, item in calls if step_name == name] == [1, 2, 3]
    assert all(
        calls.index(("first", item)) < calls.index(("second", item))
        for item in (1, 2, 3)
    )
