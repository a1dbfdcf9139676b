"""Measure how long failed validation gates delay valid files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.functions.dates import utc_day
from tillworks.operators.joins import lookup_join
from tillworks.sources.landing import FILE_KEY
from tillworks.storage.scratch import materialize


def compute_wait_times(
    valid_files: DataFrame, run_outcomes: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each valid file's consuming run, the runs and days it waited, and the runs that each dataset blocked.

    All files first seen by the same run (``seen_by``, null if not yet seen) have the same result, so it is
    computed once per run and then joined to the files.
    """
    newest_first_window = Window.orderBy(F.desc("batch_no"))
    wait_window = newest_first_window.partitionBy("consumed_by")
    blocked_runs = {
        f"blocked_by_{dataset.name}": F.when(
            F.array_contains("blocked_by", dataset.name), F.col("batch_no")
        )
        for dataset in (ORDERS, ITEMS, PRODUCTS)
    }
    wait_times_by_run = (
        run_outcomes.join(
            schedule.select("batch_no", utc_day("triggered_at").alias("day")),
            "batch_no",
        )
        .withColumn(
            "consumed_by",
            F.min(F.when(F.col("validated_status"), F.col("batch_no"))).over(
                newest_first_window
            ),
        )
        .select(
            F.col("batch_no").alias("seen_by"),
            "consumed_by",
            F.count_if(~F.col("validated_status"))
            .over(wait_window)
            .alias("runs_waited"),
            F.datediff(F.first("day").over(wait_window), "day").alias("days_waited"),
            *(
                F.sort_array(F.collect_list(run).over(wait_window)).alias(name)
                for name, run in blocked_runs.items()
            ),
        )
    )
    return lookup_join(valid_files, materialize(wait_times_by_run), "seen_by").select(
        *FILE_KEY,
        "dataset",
        "consumed_by",
        *(F.zeroifnull(name).alias(name) for name in ("runs_waited", "days_waited")),
        *(F.coalesce(name, F.array()).alias(name) for name in blocked_runs),
    )
