"""Summarise each run's datasets and build the validation report that determines whether the run proceeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import DATASETS, Dataset
from tillworks.functions.columns import string_array
from tillworks.functions.object_keys import object_key

REPORT_SCHEMA = """
    event_id string,
    validated_status boolean,
    summary array<struct<
        file_type: string,
        total_files: bigint,
        number_validated: bigint,
        files_failed_to_validate: array<string>,
        validation_success: boolean
    >>"""

Count = Column | int
Flag = Column | bool


def _explode_datasets(runs: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    rules_sql = ", ".join(
        f"({position}, '{dataset.name}', '{dataset.report_label or dataset.name}', '{dataset.when_absent}')"
        for position, dataset in enumerate(datasets)
    )
    return runs.selectExpr(
        "*", f"inline(array({rules_sql})) AS (position, dataset, label, when_absent)"
    )


def dataset_presence(
    files: DataFrame, runs: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Determine each dataset's source per run (new files, stored table or missing) from the file listing alone."""
    file_counts = files.groupBy("dataset", "batch_no").agg(
        F.count("*").alias("file_count")
    )
    expected_datasets = _explode_datasets(runs.select("batch_no"), datasets)
    cumulative_window = Window.partitionBy("dataset").orderBy("batch_no")
    source = (
        F.when(F.col("file_count") > 0, "files")
        .when(
            (F.col("when_absent") == "use_stored") & F.col("last_batch_no").isNotNull(),
            "table",
        )
        .otherwise("missing")
    )
    is_present_or_optional = (F.col("source") != "missing") | (
        F.col("when_absent") == "skip"
    )
    return (
        expected_datasets.join(file_counts, ["dataset", "batch_no"], "full")
        .fillna(0, ["file_count"])
        .withColumn(
            "last_batch_no",
            F.max(F.when(F.col("file_count") > 0, F.col("batch_no"))).over(
                cumulative_window
            ),
        )
        .filter(F.col("position").isNotNull())
        .withColumn("source", source)
        .withColumn(
            "all_present",
            F.bool_and(is_present_or_optional).over(Window.partitionBy("batch_no")),
        )
        .select(
            "batch_no",
            "dataset",
            "file_count",
            "last_batch_no",
            "source",
            "all_present",
        )
    )


def resolve_dimension_sources(
    validation_results: DataFrame, runs: DataFrame
) -> DataFrame:
    """Resolve each run's ``source`` and that source's ``last_batch_no`` from one dataset's validation results."""
    batch_statuses = validation_results.groupBy("batch_no").agg(
        F.expr("bool_or(status = 'passed') AS passed")
    )
    return (
        runs.selectExpr("batch_no", "true AS scheduled")
        .join(batch_statuses, "batch_no", "full")
        .withColumn(
            "last_passed",
            F.max(F.when(F.col("passed"), F.col("batch_no"))).over(
                Window.orderBy("batch_no")
            ),
        )
        .filter("scheduled")
        .selectExpr(
            "batch_no",
            """CASE WHEN passed THEN 'files'
                    WHEN passed IS NULL AND last_passed IS NOT NULL THEN 'table'
                    ELSE 'missing' END AS source""",
            "IF(source = 'missing', NULL, last_passed) AS last_batch_no",
        )
    )


def dataset_succeeds(
    passed_count: Count, failed_count: Count, when_absent: Column | str, is_stored: Flag
) -> Flag:
    """Return whether a dataset allows its run to proceed. Accepts Python values as well as Columns.

    One valid file is enough, since failed files are never loaded. If there are no files, the dataset's
    ``when_absent`` policy applies.
    """
    may_be_absent = (when_absent == "skip") | (
        (when_absent == "use_stored") & is_stored
    )
    return (passed_count > 0) | ((failed_count == 0) & may_be_absent)


def as_standalone_runs(runs: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Prepare runs for per-batch summaries: no files are pending, and datasets that passed earlier count as stored."""
    first_passed = (
        validation_results.filter("status = 'passed'")
        .groupBy("dataset")
        .agg(F.min("batch_no").alias("since"))
    )
    first_passed_array = first_passed.agg(F.collect_list(F.struct("dataset", "since")))
    return runs.withColumn("firsts", first_passed_array.scalar()).selectExpr(
        *runs.columns,
        "filter(firsts, first -> first.since < batch_no).dataset AS stored",
        "CAST(array() AS array<bigint>) AS waiting",
    )


def dataset_summaries(
    runs: DataFrame,
    validation_results: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Summarise validation results into one row per run and dataset, matching runs on ``batch_no``.

    ``runs`` must contain ``batch_no``, ``event_id``, ``stored`` (names of stored datasets) and
    ``waiting`` (counts of valid files pending from earlier runs, in dataset order). The object keys
    of failed files are collected only if the caller selects them.
    """
    failed_key = F.when(F.expr("status = 'failed'"), object_key("uri"))
    file_counts = validation_results.groupBy("batch_no", "dataset").agg(
        F.expr("count_if(status = 'passed') AS passed"),
        F.expr("count_if(status = 'failed') AS failed"),
        F.sort_array(F.collect_list(failed_key)).alias("failed_keys"),
    )
    success = dataset_succeeds(
        F.col("passed"), F.col("failed"), F.col("when_absent"), F.col("is_stored")
    )
    return (
        _explode_datasets(runs, datasets)
        .join(file_counts, ["batch_no", "dataset"], "left")
        .withColumns(
            {
                "passed": F.expr(
                    "coalesce(passed, 0) + coalesce(get(waiting, position), 0)"
                ),
                "failed": F.expr("coalesce(failed, 0)"),
                "is_stored": F.expr("array_contains(stored, dataset)"),
            }
        )
        .withColumns(
            {"total_files": F.expr("passed + failed"), "validation_success": success}
        )
        .selectExpr(
            "batch_no",
            "event_id",
            "position",
            "dataset",
            """CASE WHEN total_files > 0 THEN label
                    WHEN when_absent = 'use_stored' THEN 'table'
                    ELSE 'files' END AS file_type""",
            "total_files",
            "passed AS number_validated",
            "coalesce(failed_keys, array()) AS files_failed_to_validate",
            "validation_success",
        )
    )


def nest_reports(summaries: DataFrame) -> DataFrame:
    """Build one report per run with summaries in dataset order; it is valid if every dataset succeeded."""
    summary_sql = "struct(file_type, total_files, number_validated, files_failed_to_validate, validation_success)"
    return summaries.groupBy("batch_no", "event_id").agg(
        F.expr("bool_and(validation_success) AS validated_status"),
        F.expr(
            f"sort_array(collect_list(struct(position, {summary_sql} AS summary))).summary AS summary"
        ),
    )


def report_json() -> Column:
    """Serialise the report columns to a JSON string."""
    return F.to_json(
        F.struct("event_id", "validated_status", "summary"),
        {"ignoreNullFields": "false"},
    )


def flatten_reports(
    reports: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Flatten reports into one row per report and dataset."""
    dataset_names = string_array(dataset.name for dataset in datasets)
    return reports.select(
        "batch_no", "event_id", "validated_status", F.posexplode("summary")
    ).select(
        "batch_no",
        F.get(dataset_names, "pos").alias("dataset"),
        "event_id",
        "col.*",
        "validated_status",
    )
