"""Deduplication, version history and upserts for orders, items and products.

A record's *current row* is its row in the latest batch, and its *first row* is its row in the earliest.
Ties within a batch are broken by taking the greatest row, comparing columns from left to right with
nulls first, so the result does not depend on row order. Rows with a null key belong to no record.

Rows are selected with ``max`` over a struct. Spark partially aggregates this before the shuffle, so
even a heavily skewed key is shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import Dataset


def _tiebreak_columns(dataset: Dataset, selected_columns: tuple[str, ...]) -> list[str]:
    """Return the value columns up to the last selected one. Later ones cannot affect the result and are pruned."""
    value_columns = dataset.columns[1:]
    last_index = max(
        (
            value_columns.index(name)
            for name in selected_columns
            if name in value_columns
        ),
        default=-1,
    )
    return value_columns[: last_index + 1] if selected_columns else value_columns


def filter_non_null_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows with a non-null key."""
    return df.filter(f"{dataset.key} IS NOT NULL")


def filter_null_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows with a null key."""
    return df.filter(f"{dataset.key} IS NULL")


def version_sort_key(dataset: Dataset, *columns: str) -> Column:
    """Build a struct of ``batch_no`` and the value columns whose maximum per key is the current row."""
    return F.expr(
        f"struct({', '.join(['batch_no', *_tiebreak_columns(dataset, columns)])})"
    )


def get_latest_rows(df: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the latest row per key (by default, all columns and ``batch_no``).

    ``columns`` may also include ``first_batch_no``, the batch in which the key first appeared.
    """
    return (
        filter_non_null_keys(df, dataset)
        .groupBy(dataset.key)
        .agg(
            F.max(version_sort_key(dataset, *columns)).alias("row"),
            F.min("batch_no").alias("first_batch_no"),
        )
        .selectExpr(dataset.key, "row.*", "first_batch_no")
        .selectExpr(dataset.key, *(columns or [*dataset.columns[1:], "batch_no"]))
    )


def get_latest_per_batch(df: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Deduplicate to one row per key and batch, which bounds any per-key window by the number of batches."""
    return (
        filter_non_null_keys(df, dataset)
        .groupBy(dataset.key, "batch_no")
        .agg(F.max(F.struct(*_tiebreak_columns(dataset, columns))).alias("row"))
        .selectExpr(
            dataset.key,
            *(f"row.{name}" for name in columns or dataset.columns[1:]),
            "batch_no",
        )
    )


def deduplicate_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate on all dataset columns, adding each row's occurrence count and first and last batch."""
    return df.groupBy(*dataset.columns).agg(
        F.count("*").alias("copies"),
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
    )


def build_version_history(df: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from batch ``valid_from`` to ``valid_to`` (exclusive).

    A batch creates a new version only if it changes one of ``columns`` (by default, any value column).
    """
    tracked_columns = list(columns or dataset.columns[1:])
    key_window = Window.partitionBy(dataset.key).orderBy("batch_no")
    tracked_struct = F.struct(*tracked_columns)
    return (
        get_latest_per_batch(df, dataset, *tracked_columns)
        .withColumn(
            "changed",
            ~tracked_struct.eqNullSafe(F.lag(tracked_struct).over(key_window)),
        )
        .filter("changed")
        .select(
            dataset.key,
            F.row_number().over(key_window).alias("version_no"),
            *tracked_columns,
            F.col("batch_no").alias("valid_from"),
            F.lead("batch_no").over(key_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def build_timelines(df: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Collect each key's versions into a ``timeline`` array sorted by batch, with at most one entry per batch.

    This reduces an as-of join to an equi-join on the key followed by ``version_as_of``, with no fan-out.
    """
    sorted_versions = F.sort_array(F.collect_list(F.struct("batch_no", *columns)))
    return (
        get_latest_per_batch(df, dataset, *columns)
        .groupBy(dataset.key)
        .agg(sorted_versions.alias("timeline"))
    )


def version_as_of(batch_column: str) -> Column:
    """Return the ``timeline`` entry current as of the batch in ``batch_column``, or null before the first entry."""
    return F.expr(
        f"try_element_at(filter(timeline, entry -> entry.batch_no <= {batch_column}), -1)"
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Upsert source rows into the target by key, keeping the latest whole row and each key's ``first_batch_no``."""
    updates_df = filter_non_null_keys(source_df, dataset).selectExpr(
        *dataset.columns, "batch_no", "batch_no AS first_batch_no"
    )
    return (
        target_df.unionByName(updates_df)
        .groupBy(dataset.key)
        .agg(
            F.max(version_sort_key(dataset)).alias("row"),
            F.min("first_batch_no").alias("first_batch_no"),
        )
        .selectExpr(
            dataset.key,
            *(f"row.{name}" for name in dataset.columns[1:]),
            "row.batch_no",
            "first_batch_no",
        )
    )
