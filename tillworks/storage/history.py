"""Per-key dataset history, stored as an append-only changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import Dataset
from tillworks.operators.versions import (
    get_latest_rows,
    filter_non_null_keys,
    version_sort_key,
    filter_null_keys,
)
from tillworks.storage.tables import Version
from tillworks.storage.warehouse import Warehouse


class HistoryTable:
    """A table that tracks the current row for each key without rewriting unaffected rows.

    A merge appends the latest incoming row for each key to ``changes``, along with ``received`` (the
    number of incoming rows for that key) and a ``change`` type:

    =============  ========  ================================================
    change         ``sign``  meaning
    =============  ========  ================================================
    ``inserted``   +1        the key is new
    ``updated``    +1        differs from the stored row, which it replaces
    ``replaced``   -1        retraction of the previously stored row
    ``unchanged``  0         equals the stored row except for ``batch_no``
    ``outdated``   0         arrived after a newer row with the same key
    =============  ========  ================================================

    Summing the changes weighted by ``sign`` yields the current rows, so aggregates can be maintained
    incrementally from the changelog alone. Rows with a null key are written to ``rejects``.
    """

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        schema = warehouse.schema_of(dataset)
        self.dataset = dataset
        self.changes = warehouse.clustered_log(
            f"history/{dataset.name}",
            f"{schema}, change string, sign int, received bigint",
            dataset.key,
        )
        self.rejects = warehouse.log(f"history_rejects/{dataset.name}", schema)

    def current(
        self, keys_df: DataFrame | None = None, before: Version | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to the given keys and to versions below ``before``."""
        changes_df = (
            self.changes.read(before)
            if keys_df is None
            else self.changes.with_keys(keys_df, before)
        )
        return get_latest_rows(changes_df, self.dataset)

    def compact(self) -> None:
        """Compact the changelog to the current rows so later merges do not scan the full history."""
        insert_exprs = ("*", "'inserted' AS change", "1 AS sign", "1L AS received")
        self.changes.compact(
            lambda df: get_latest_rows(df, self.dataset).selectExpr(*insert_exprs)
        )

    def merge(self, df: DataFrame, version: Version) -> None:
        """Merge incoming rows, which may span several batches and arrive out of order."""
        run_concurrently(
            df.sparkSession,
            lambda: self.changes.write(
                self._changes_from(filter_non_null_keys(df, self.dataset), version),
                version,
            ),
            lambda: self.rejects.write(filter_null_keys(df, self.dataset), version),
        )

    def _changes_from(self, incoming_df: DataFrame, version: Version) -> DataFrame:
        key = self.dataset.key
        value_columns = self.dataset.columns[1:]
        existing_df = self.changes.with_keys(incoming_df, before=version)
        row_struct = version_sort_key(self.dataset)
        values_match_sql = " AND ".join(
            f"new.{name} <=> old.{name}" for name in value_columns
        )
        return (
            incoming_df.select(key, row_struct.alias("new"))
            .unionByName(
                existing_df.select(key, row_struct.alias("old")),
                allowMissingColumns=True,
            )
            .groupBy(key)
            .agg(
                F.expr("max(new) AS new"),
                F.expr("max(old) AS old"),
                F.expr("count(new) AS rows"),
            )
            .selectExpr(
                key,
                f"""inline(CASE
                    WHEN old IS NULL THEN array({_change_struct_sql("new", "inserted", 1, "rows")})
                    WHEN new < old THEN array({_change_struct_sql("new", "outdated", 0, "rows")})
                    WHEN {values_match_sql} THEN array({_change_struct_sql("new", "unchanged", 0, "rows")})
                    ELSE array({_change_struct_sql("new", "updated", 1, "rows")}, {_change_struct_sql("old", "replaced", -1, "0L")})
                END)""",
            )
            .selectExpr(key, "row.*", "change", "sign", "received")
        )


def _change_struct_sql(
    row_expr: str, change_type: str, sign: int, received_expr: str
) -> str:
    return f"struct({row_expr} AS row, '{change_type}' AS change, {sign} AS sign, {received_expr} AS received)"
