"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.plans.sql import with_shared_views
from tillworks.sources.shop import TABLE_SCHEMAS
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore
from tillworks.storage.warehouse import Warehouse


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type_name(dtype: pa.DataType) -> str:
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    if pa.types.is_list(dtype):
        return f"list<{_normalize_type_name(dtype.value_type)}>"
    return str(dtype).removeprefix("large_")


def _table_to_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for column in table.columns:
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        columns.append(
            [tuple(value) if isinstance(value, list) else value for value in values]
        )
    return list(zip(*columns, strict=True))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    actual_types, expected_types = (
        [(f.name, _normalize_type_name(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"

    double_columns = [name for name, dtype in actual_types if dtype == "double"]
    actual_rows, expected_rows = (
        Counter(_table_to_rows(table.drop_columns(double_columns)))
        for table in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"

    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in double_columns
    ]
    for name in double_columns:
        pairs = zip(
            *(
                table.sort_by(sort_keys)[name].to_pylist()
                for table in (actual, expected)
            ),
            strict=True,
        )
        assert all(
            left == right or math.isclose(left, right, rel_tol=1e-9)
            for left, right in pairs
        ), name


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared views and return its rows."""
    return _table_to_rows(run_duckdb_query(with_shared_views(sql), data_dir))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(_table_to_rows((df.select(*columns) if columns else df).toArrow()))


def read_stored_kpis(warehouse: Warehouse) -> tuple[Counter, Counter]:
    """Read the order-level and category-level KPI tables as multisets, excluding ``batch_no``."""
    store = KpiStore(warehouse)
    return row_multiset(store.read(ORDER_LEVEL).drop("batch_no")), row_multiset(
        store.read(CATEGORY_LEVEL).drop("batch_no")
    )
