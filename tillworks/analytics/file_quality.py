"""Data quality reports on landed CSV files: header drift, inferred types, missing values and duplicate files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import DATASETS, Dataset
from tillworks.functions.csv_text import (
    NUMBER,
    cast_text,
    matches_format,
    split_fields,
    parse_field,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.validation import missing_columns, column_names_by_dataset
from tillworks.sources.landing import FILE_KEY, split_files_into_chunks, with_lines
from tillworks.storage.scratch import materialize

# Candidate types for inference, narrowest first, each mapped to its flag in the type bitmask.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def _compatible_type_mask(col_name: str) -> Column:
    """Return the ``TYPE_BITS`` bitmask of the types a value can be cast to, or null for a null value.

    The ``int`` range is checked by comparison, because an overflowing cast incurs the cost of an exception.
    """
    as_bigint = cast_text(col_name, "bigint")
    integer_mask = F.when(
        as_bigint.between(-(2**31), 2**31 - 1), TYPE_BITS["int"] | TYPE_BITS["bigint"]
    ).when(as_bigint.isNotNull(), TYPE_BITS["bigint"])
    return (
        F.when(
            matches_format(col_name, NUMBER),
            integer_mask.otherwise(0) + TYPE_BITS["double"],
        )
        .when(cast_text(col_name, "timestamp").isNotNull(), TYPE_BITS["timestamp"])
        .when(F.isnotnull(col_name), 0)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, per dataset, batch and column.

    A single nonconforming value is enough to widen the type.
    """
    type_candidates = [
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for name, bit in TYPE_BITS.items()
    ]
    return (
        lines.selectExpr("*", "posexplode(header) AS (position, column_name)")
        .filter("array_position(header, column_name) = position + 1")
        .withColumn("value", parse_field("get(fields, position)"))
        .groupBy("dataset", "batch_no", "column_name")
        .agg(
            # Every file has exactly one row numbered 0 or 1.
            F.count_if(F.col("row_no") <= 1).alias("files"),
            F.count("value").alias("value_count"),
            F.bit_and(_compatible_type_mask("value")).alias("types"),
        )
        .withColumn("inferred_type", F.coalesce(*type_candidates, F.lit("string")))
        .drop("types")
    )


def _is_castable(text_col: str, datasets: Sequence[Dataset]) -> Column:
    """Check whether ``text_col`` can be cast to the type declared for the row's ``dataset`` and ``column_name``."""
    columns_by_type = defaultdict(list)
    for dataset in datasets:
        for name, dtype in dataset.types().items():
            columns_by_type[dtype].append(f"{dataset.name}/{name}")
    column_key = F.concat_ws("/", "dataset", "column_name")
    return F.coalesce(
        *(
            F.when(column_key.isin(keys), cast_text(text_col, dtype).isNotNull())
            for dtype, keys in columns_by_type.items()
        )
    )


def profile_columns(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count absent, null, uncastable and valid values in well-formed rows, per dataset, batch and required column.

    Values are pre-aggregated by their text, which gives the distinct count and casts each distinct value once.
    """
    count_conditions = {
        "row_count": "true",
        "absent_count": "NOT in_header",
        "null_count": "in_header AND text IS NULL",
        "unconvertible_count": "text IS NOT NULL AND NOT valid",
        "valid_count": "valid",
    }
    # A filter on ``fields`` would be pushed below its projection and split every line a second time.
    profiled_cols = F.when(
        F.isnotnull("fields"),
        column_names_by_dataset(datasets, lambda dataset: dataset.required),
    )
    return (
        lines.withColumn("column_name", F.explode(profiled_cols))
        .selectExpr("*", "int(array_position(header, column_name)) - 1 AS position")
        .withColumns(
            {
                "in_header": F.col("position") >= 0,
                "text": parse_field("get(fields, position)"),
            }
        )
        .groupBy("dataset", "batch_no", "column_name", "in_header", "text")
        .count()
        .withColumn("valid", _is_castable("text", datasets))
        .groupBy("dataset", "batch_no", "column_name")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.count("text").alias("distinct_values"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def detect_header_drift(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Report each distinct well-formed header with its missing and extra columns and its first and last batch.

    A file's last chunk provides both its header and its line count, so only that chunk is split into lines.
    """
    expected_cols = column_names_by_dataset(datasets, lambda dataset: dataset.columns)
    return (
        with_lines(split_files_into_chunks(files).filter("is_last"))
        .groupBy("dataset", F.col("header_line").alias("first_line"))
        .agg(
            # Use an aggregate to prevent pushdown, so the filter below runs per distinct header rather than per file.
            F.max("header_line").alias("header_line"),
            F.count("*").alias("files"),
            F.expr("sum(lines_before + array_size(lines) - 1) AS data_rows"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
        .withColumn("header", split_fields("header_line"))
        .filter(F.col("header").isNotNull())
        .select(
            "dataset",
            "header_line",
            missing_columns(datasets).alias("missing_cols"),
            F.sort_array(F.array_except("header", expected_cols)).alias("extra_cols"),
            "files",
            "data_rows",
            "first_batch_no",
            "last_batch_no",
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as an earlier file, and pair each with the original.

    Files are compared by a 128-bit fingerprint that combines the hashes of their numbered lines. Each chunk is
    hashed independently, so the text is read once and never shuffled, and no task splits an entire large file.
    """
    numbered_lines = with_lines(split_files_into_chunks(files)).selectExpr(
        "* EXCEPT (bytes, lines)", "posexplode_outer(lines)"
    )
    hashes_sql = ", ".join(
        f"bit_xor(IF(pos IS NULL, 0, xxhash64({seed}, lines_before + pos, col)))"
        for seed in (1, 2)
    )
    fingerprints = materialize(
        numbered_lines.groupBy(*FILE_KEY, "dataset", "landed_at").agg(
            F.expr("count(pos) - 1 AS data_rows"),
            F.expr(f"struct({hashes_sql}) AS content"),
        )
    ).filter("data_rows > 0")
    originals = (
        fingerprints.groupBy("dataset", "content")
        .agg(
            F.min(F.struct("batch_no", "landed_at", "uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(fingerprints, originals, ["dataset", "content"], "inner")
        .filter("uri != original.uri OR batch_no != original.batch_no")
        .selectExpr(
            *FILE_KEY,
            "dataset",
            "original.uri AS original_uri",
            "original.batch_no AS original_batch_no",
            "data_rows",
        )
    )
