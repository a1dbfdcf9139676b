"""Recover valid rows from quarantined files."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import DATASETS, Dataset
from tillworks.functions.csv_text import split_fields
from tillworks.jobs.intake import Intake
from tillworks.operators.loading import parse_lines
from tillworks.operators.validation import (
    referenced_columns,
    missing_columns,
    with_line_error_reason,
)
from tillworks.sources.landing import (
    FILE_KEY,
    explode_chunks_to_lines,
    with_text_columns,
)
from tillworks.storage.scratch import materialize
from tillworks.storage.tables import LogTable
from tillworks.storage.warehouse import Warehouse

# Maps known column aliases used by producers to their canonical names.
COLUMN_SYNONYMS = {"price": "sale_price", "unit_cost": "cost"}


def _normalize_column_name(name: Column) -> Column:
    normalized = F.translate(
        F.trim(name), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.coalesce(
        *(
            F.when(normalized == synonym, canonical)
            for synonym, canonical in COLUMN_SYNONYMS.items()
        ),
        normalized,
    )


def revalidate_with_repaired_header(
    chunks: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    locate: Sequence[str] = (),
) -> DataFrame:
    """Revalidate lines after trimming, lowercasing and resolving synonyms in header names. Line text is unchanged."""
    lines = explode_chunks_to_lines(
        chunks,
        lambda line: F.transform(split_fields(line), _normalize_column_name),
        locate,
    )
    return with_line_error_reason(lines, datasets)


def summarize_repair_outcomes(
    repaired_lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Classify each file by how many rows were recovered: all (``recovered``), some (``partial``) or none (``lost``)."""
    header_ok = F.array_size(missing_columns(datasets)).eqNullSafe(0)
    return (
        repaired_lines.groupBy(*FILE_KEY, "dataset", header_ok.alias("header_ok"))
        .agg(
            F.expr("count_if(row_no > 0) AS total_rows"),
            F.expr("count_if(reason = 'sound') AS rescued_rows"),
        )
        .selectExpr(
            "*",
            """CASE WHEN header_ok AND rescued_rows = total_rows THEN 'recovered'
                    WHEN rescued_rows > 0 THEN 'partial'
                    ELSE 'lost' END AS outcome""",
        )
    )


def recover_typed_rows(
    warehouse: Warehouse, chunks: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> dict[str, DataFrame]:
    """Return valid typed rows from quarantined files, keyed by dataset name. Rows keep their file's ``batch_no``.

    The rows are materialized so that each line is parsed and cast only once, however often a merge reads it.
    """

    def recover_dataset(dataset: Dataset) -> tuple[str, DataFrame]:
        dataset_chunks = chunks.filter(F.col("dataset") == dataset.name)
        lines = revalidate_with_repaired_header(
            dataset_chunks, datasets, referenced_columns(dataset, datasets)
        )
        # Materialize before filtering, or Spark would split each line again for every check in the predicate.
        typed_rows = materialize(
            parse_lines(lines, dataset, warehouse.id_type, keep=["reason"])
        )
        return dataset.name, typed_rows.filter("reason = 'sound'").drop("reason")

    return dict(
        run_concurrently(
            warehouse.spark,
            *(partial(recover_dataset, dataset) for dataset in datasets),
        )
    )


def rescued_rows(warehouse: Warehouse, dataset: Dataset) -> LogTable:
    """Return the table of a dataset's recovered rows, stored as CSV files that pass validation and can be re-ingested."""
    schema = ", ".join(f"{name} string" for name in dataset.columns)
    return warehouse.log(f"rescued/{dataset.name}", schema, file_format="csv")


def repair_quarantine(
    warehouse: Warehouse, version: int, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Write the valid rows from the files quarantined by one run, and return the outcome per file.

    The quarantine is not modified.
    """
    intake = Intake(warehouse, datasets)
    chunks = intake.quarantined_chunks(
        intake.quarantine.latest(before=version), version
    )
    lines = materialize(
        revalidate_with_repaired_header(chunks, datasets).drop("header_line", "line"),
        "dataset",
    )

    def write_recovered_rows(dataset: Dataset) -> None:
        valid_lines = lines.filter(
            (F.col("dataset") == dataset.name) & (F.col("reason") == "sound")
        )
        recovered_rows = with_text_columns(valid_lines, dataset.columns).selectExpr(
            *(f"{name}_text AS {name}" for name in dataset.columns)
        )
        rescued_rows(warehouse, dataset).write(recovered_rows, version)

    run_concurrently(
        warehouse.spark,
        *(partial(write_recovered_rows, dataset) for dataset in datasets),
    )
    return summarize_repair_outcomes(lines, datasets)
