"""Derive reports, failures and alerts from the scheduler's workflow execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import event_id
from tillworks.functions.strict_json import (
    allow_duplicate_keys,
    parse_object,
    cast_variant,
)
from tillworks.operators.ordering import running_totals
from tillworks.operators.run_reports import REPORT_SCHEMA

# Subscribers filter on this alert text. Each alert type maps to a subject title and a message
# template, where %1$s is the run's event ID and %2$s is the file URI.
SUBJECT_PREFIX = "ETL Pipeline Alert: "
ALERT_TEMPLATES = {
    "validator_error": (
        "Validator Task Error",
        "Validator ECS task failed unexpectedly at event time %1$s.",
    ),
    "validation_failed": (
        "Validation Failed",
        "Validation failed at event time %1$s. Check schema or data quality.",
    ),
    "transform_error": (
        "Spark Task Failed",
        "Spark transformation failed for file: %2$s at event time %1$s.",
    ),
}


def with_alert_text(failures: DataFrame) -> DataFrame:
    """Add ``subject`` and ``message`` to rows with ``alert_type``, ``event_id`` and ``file_uri``."""
    subjects, messages = [], []
    file_uri = F.coalesce("file_uri", F.lit("unknown"))
    for alert_type, (title, template) in ALERT_TEMPLATES.items():
        matches_type = F.col("alert_type") == alert_type
        subjects.append(F.when(matches_type, SUBJECT_PREFIX + title))
        messages.append(
            F.when(matches_type, F.format_string(template, "event_id", file_uri))
        )
    return failures.withColumns(
        {"subject": F.coalesce(*subjects), "message": F.coalesce(*messages)}
    )


def _with_parsed_report(execution_log: DataFrame) -> DataFrame:
    allow_duplicate_keys(execution_log.sparkSession)
    return execution_log.withColumn(
        "document", parse_object(F.col("report"))
    ).withColumns(
        {
            "readable": F.col("document").isNotNull(),
            "parsed": cast_variant(
                F.col("document"), StructType.fromDDL(REPORT_SCHEMA)
            ),
        }
    )


def parse_reports(execution_log: DataFrame) -> DataFrame:
    """Parse each execution's report into columns with a ``readable`` flag; type mismatches become null."""
    reports = _with_parsed_report(
        execution_log.select("execution_id", "report").distinct()
    )
    return reports.select("execution_id", "readable", "parsed.*")


def explode_report_summaries(execution_log: DataFrame) -> DataFrame:
    """Return one row per execution and dataset summary; position 0 marks a malformed or empty report."""
    return (
        parse_reports(execution_log)
        .select("*", F.posexplode_outer("summary"))
        .selectExpr(
            "execution_id",
            "coalesce(pos + 1, 0) AS position",
            "readable",
            "event_id",
            "validated_status",
            "col.file_type",
            "col.total_files",
            "col.number_validated",
            "col.validation_success",
            "bigint(array_size(array_distinct(array_compact(col.files_failed_to_validate)))) AS failed_files",
        )
    )


def classify_executions(execution_log: DataFrame) -> DataFrame:
    """Return one row per execution, with ``alert_type`` set to the first failed stage or null on success.

    Log rows are deduplicated after parsing to avoid shuffling the report payloads.
    """
    alert_type_sql = """CASE WHEN NOT (validator_exit <=> 0 AND readable) THEN 'validator_error'
                         WHEN NOT (parsed.validated_status <=> true) THEN 'validation_failed'
                         WHEN NOT (transform_exit <=> 0) THEN 'transform_error' END AS alert_type"""
    return (
        _with_parsed_report(execution_log)
        .selectExpr(
            "execution_id", "storefront", "triggered_at", "file_uri", alert_type_sql
        )
        .groupBy("execution_id", "storefront", "triggered_at", "file_uri")
        .agg(F.min("alert_type").alias("alert_type"))
    )


def build_execution_alerts(execution_log: DataFrame) -> DataFrame:
    """Build one alert per failed execution."""
    failures = (
        classify_executions(execution_log)
        .filter("alert_type IS NOT NULL")
        .withColumn("event_id", event_id("triggered_at"))
    )
    return with_alert_text(failures).select(
        "execution_id", "storefront", "alert_type", "subject", "message"
    )


def find_failure_streaks(execution_log: DataFrame) -> DataFrame:
    """Find each storefront's streaks of consecutive failed executions and their recovery times.

    This is a gaps-and-islands query: the failures in a streak and the execution that ends it share
    the same count of preceding successes. That count comes from a range-partitioned running total,
    so a high-volume storefront is distributed across many tasks.
    """
    executions = classify_executions(execution_log).selectExpr(
        "storefront", "triggered_at", "execution_id", "int(alert_type IS NULL) AS good"
    )
    with_success_counts = running_totals(
        executions,
        ["storefront", "triggered_at", "execution_id"],
        {"good_so_far": F.col("good")},
    )
    return (
        with_success_counts.groupBy("storefront", F.col("good_so_far") - F.col("good"))
        .agg(
            F.expr(
                "min(struct(triggered_at, execution_id)) FILTER (WHERE good = 0) AS first"
            ),
            F.expr("max(triggered_at) FILTER (WHERE good = 0) AS last_failed_at"),
            F.expr("count_if(good = 0) AS failed_runs"),
            F.expr("max(triggered_at) FILTER (WHERE good = 1) AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "first.execution_id AS first_execution_id",
            "storefront",
            "first.triggered_at AS started_at",
            "last_failed_at",
            "failed_runs",
            "recovered_at",
        )
    )
