"""Parse CSV lines into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import Dataset
from tillworks.functions.csv_text import cast_text
from tillworks.sources.landing import with_text_columns


def typed_schema(dataset: Dataset, id_type: str = "string") -> str:
    """Return the output schema of ``parse_rows`` as a DDL string."""
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in dataset.types(id_type).items()
    )
    return f"uri string, batch_no bigint, row_no bigint, {columns_ddl}, bad_values int"


def parse_rows(
    lines: DataFrame, dataset: Dataset, id_type: str = "string"
) -> DataFrame:
    """Filter to the dataset's data rows and parse them with ``parse_lines``."""
    return parse_lines(
        lines.filter((F.col("dataset") == dataset.name) & F.expr("row_no > 0")),
        dataset,
        id_type,
    )


def parse_lines(
    lines: DataFrame,
    dataset: Dataset,
    id_type: str = "string",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse one dataset's lines into typed columns, keeping the source file and row number.

    Columns are resolved from each file's header, so they may be in any order and missing ones are null.
    Values that fail to cast become null and are counted in ``bad_values``; the row is not dropped.
    """
    passthrough_columns = ["uri", "batch_no", "row_no", *keep]
    column_types = dataset.types(id_type)
    cast_failure_exprs = [
        f"int({name}_text IS NOT NULL AND {name} IS NULL)"
        for name in column_types
        if column_types[name] != "string"
    ]
    return (
        with_text_columns(lines, dataset.columns)
        .withColumns(
            {
                name: cast_text(f"{name}_text", data_type)
                for name, data_type in column_types.items()
            }
        )
        .selectExpr(
            *passthrough_columns,
            *column_types,
            f"{' + '.join(['0', *cast_failure_exprs])} AS bad_values",
        )
    )
