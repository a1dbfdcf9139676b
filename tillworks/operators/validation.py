"""Validate CSV files against their dataset's rules, checking every row against its file's header.

A file passes if its header has all required columns, no lines are malformed and no not-null
constraint is violated. The functions take *lines* (see ``sources.landing``) from any mix of datasets
and validate them in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import DATASETS, Dataset
from tillworks.functions.columns import sql_string_literals
from tillworks.functions.csv_text import split_fields
from tillworks.sources.landing import FILE_KEY, header_index_sql, with_text_columns

MALFORMED_CONDITION = "row_no > 0 AND fields IS NULL"


def column_names_by_dataset(
    datasets: Sequence[Dataset], get_columns: Callable[[Dataset], Iterable[str]]
) -> Column:
    """Return a sorted array of column names for each row's ``dataset``."""
    when_clauses = (
        f"WHEN '{dataset.name}' THEN array({sql_string_literals(sorted(get_columns(dataset)))})"
        for dataset in datasets
    )
    return F.expr(f"CASE dataset {' '.join(when_clauses)} END")


def missing_columns(datasets: Sequence[Dataset] = DATASETS) -> Column:
    """Return the sorted required columns missing from ``header``, or null if there is no valid header."""
    return F.array_except(
        column_names_by_dataset(datasets, lambda dataset: dataset.required), "header"
    )


def _null_flag_names(datasets: Sequence[Dataset]) -> dict[str, str]:
    return {
        name: f"{name}_is_null"
        for name in sorted({name for dataset in datasets for name in dataset.not_null})
    }


def referenced_columns(
    dataset: Dataset, datasets: Sequence[Dataset] = DATASETS
) -> list[str]:
    """Return the column names looked up in the header when validating and parsing a dataset's lines."""
    return sorted({*dataset.columns, *_null_flag_names(datasets)})


def error_flag_columns(datasets: Sequence[Dataset] = DATASETS) -> list[str]:
    """Return the names of the columns added by ``with_error_flags``."""
    return ["malformed", *_null_flag_names(datasets).values()]


def with_error_flags(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Flag malformed lines and not-null violations in columns present in the header.

    These flags, ``header_line`` and ``row_no`` are enough to validate a file without its raw text.
    """
    null_flags = _null_flag_names(datasets)
    flag_exprs = [f"{MALFORMED_CONDITION} AS malformed"]
    for name, flag in null_flags.items():
        has_constraint = f"dataset IN ({sql_string_literals(dataset.name for dataset in datasets if name in dataset.not_null)})"
        should_check = f"{has_constraint} AND fields IS NOT NULL AND {header_index_sql(lines, name)} >= 0"
        flag_exprs.append(f"{name}_text IS NULL AND {should_check} AS {flag}")
    return with_text_columns(lines, list(null_flags)).selectExpr(
        *lines.columns, *flag_exprs
    )


def with_line_error_reason(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Add a ``reason`` column with each line's first matching error, or ``sound`` if there is none.

    The order of precedence is ``no_rows``, ``malformed``, ``missing_column``, ``null_key``.
    """
    reason = (
        F.when(F.col("row_no") == 0, "no_rows")
        .when(F.col("malformed"), "malformed")
        .when(F.array_size(missing_columns(datasets)) > 0, "missing_column")
        .when(F.expr(" OR ".join(error_flag_columns(datasets))), "null_key")
        .otherwise("sound")
    )
    return with_error_flags(lines, datasets).select(
        *lines.columns, reason.alias("reason")
    )


def _aggregate_findings(
    flagged_lines: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    has_rules = (
        f"dataset IN ({sql_string_literals(dataset.name for dataset in datasets)})"
    )
    has_error = " OR ".join(error_flag_columns(datasets))
    null_violations_sql = ", ".join(
        f"IF(bool_or({flag}), '{name}', NULL)"
        for name, flag in _null_flag_names(datasets).items()
    )
    return (
        flagged_lines.groupBy(*FILE_KEY, "dataset", "header_line")
        .agg(
            F.expr(
                f"IF({has_rules}, count_if(row_no > 0), raise_error('No rules for ' || dataset)) AS data_rows"
            ),
            F.expr("count_if(malformed) AS malformed_rows"),
            F.expr(f"count_if({has_error}) AS bad_rows"),
            F.expr(f"min(CASE WHEN {has_error} THEN row_no END) AS first_bad_row"),
            F.expr(
                f"array_compact(CAST(array({null_violations_sql}) AS array<string>)) AS null_violations"
            ),
        )
        .withColumn("header", split_fields("header_line"))
        .withColumn("missing_cols", missing_columns(datasets))
        .selectExpr("*", "array_size(missing_cols) <=> 0 AS header_ok")
    )


def compute_file_findings(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return all validation findings, one row per file. Map-side aggregation means only counts are shuffled.

    Lines from a dataset with no rules fail the job, since they cannot be meaningfully validated.
    """
    return _aggregate_findings(with_error_flags(lines, datasets), datasets)


def validate_files(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the validation status and failure reasons for each file, including unreadable files."""
    return validate_flagged_lines(with_error_flags(lines, datasets), datasets)


def validate_flagged_lines(
    flagged_lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the ``validate_files`` results for lines already processed by ``with_error_flags``."""
    return (
        _aggregate_findings(flagged_lines, datasets)
        .selectExpr("*", "header IS NULL OR malformed_rows > 0 AS unreadable")
        .selectExpr(
            *FILE_KEY,
            "dataset",
            "IF(header_ok AND bad_rows = 0, 'passed', 'failed') AS status",
            "unreadable",
            "IF(unreadable, NULL, data_rows) AS row_count",
            "IF(unreadable, array(), missing_cols) AS missing_cols",
            "IF(unreadable, array(), null_violations) AS null_violations",
        )
    )


def filter_valid_files(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return only the files that passed validation."""
    return files.join(
        validation_results.filter("status = 'passed'").selectExpr(*FILE_KEY),
        FILE_KEY,
        "left_semi",
    )


def compare_quick_and_full_validation(
    lines: DataFrame, rows: int, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Compare validation of each file's first ``rows`` rows with full validation, flagging missed failures."""
    return (
        compute_file_findings(lines, datasets)
        .selectExpr(
            *FILE_KEY,
            "dataset",
            f"least(data_rows, {rows}) AS rows_checked",
            f"IF(header_ok AND (bad_rows = 0 OR first_bad_row > {rows}), 'passed', 'failed') AS quick_status",
            "IF(header_ok AND bad_rows = 0, 'passed', 'failed') AS full_status",
            "first_bad_row",
        )
        .selectExpr("*", "quick_status != full_status AS missed")
    )
