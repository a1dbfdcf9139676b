"""Validate and load files as they land, without waiting for a schedule or readiness check."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.datasets import DATASETS, Dataset
from tillworks.jobs.intake import Intake
from tillworks.sources.folders import LandingFolder
from tillworks.sources.landing import filter_data_files
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.runner import start_query


def _ingest(intake: Intake, files: DataFrame, trigger: int) -> None:
    intake.validate(files, [trigger])
    intake.quarantine_failed()


def ingest_files(
    warehouse: Warehouse,
    objects: DataFrame,
    every: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> StreamingQuery:
    """Append the typed rows of each file in a stream of objects to its dataset's table, or quarantine the file."""
    ingest_batch = partial(_ingest, Intake(warehouse, datasets))
    return start_query(
        warehouse, "ingest", filter_data_files(objects, datasets), ingest_batch, every
    )


def ingest_folder(
    warehouse: Warehouse, landing: LandingFolder, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Load or quarantine every file in the landing folder that has not been validated yet.

    Progress is tracked only through validation results. Unlike Spark's file source, this processes empty
    files, files with old modification times and overwritten files, each exactly once.
    """
    intake = Intake(warehouse, datasets)
    intake.quarantine_failed()
    start_time_ms = time.time_ns() // 10**6
    objects_df = intake.listing(landing)
    new_files_df = intake.unjudged(filter_data_files(objects_df, datasets))
    if not new_files_df.isEmpty():
        _ingest(intake, new_files_df, (intake.verdicts.latest() or 0) + 1)
    intake.finish_folders(
        objects_df.filter(F.col("batch_no") < start_time_ms),
        open_files=new_files_df.limit(0),
    )


def watch_folder(
    warehouse: Warehouse,
    landing: LandingFolder,
    every: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> StreamingQuery:
    """Poll the landing folder by running ``ingest_folder`` at an interval such as ``"5 minutes"``."""
    ticks_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    scratch = Warehouse.scratch(warehouse.spark)
    return start_query(
        scratch,
        "watch",
        ticks_df,
        lambda *_: ingest_folder(warehouse, landing, datasets),
        every,
    )


def get_ingestion_counts(
    warehouse: Warehouse, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count loaded files, quarantined files, loaded rows and distinct ids per dataset and batch."""
    intake = Intake(warehouse, datasets)
    passed_df = intake.passed()
    entry_dfs = [
        passed_df.selectExpr("dataset", "batch_no", "'file' kind", "NULL id"),
        intake.quarantine.read().selectExpr(
            "dataset", "batch_no", "'quarantined'", "NULL"
        ),
        *(
            intake.rows_of(passed_df, d.name).selectExpr(
                f"'{d.name}'", "batch_no", "'row'", d.key
            )
            for d in datasets
        ),
    ]
    return (
        reduce(DataFrame.union, entry_dfs)
        .groupBy("dataset", "batch_no")
        .agg(
            F.expr("count_if(kind = 'file') AS files_loaded"),
            F.expr("count_if(kind = 'quarantined') AS files_quarantined"),
            F.expr("count_if(kind = 'row') AS rows_loaded"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
