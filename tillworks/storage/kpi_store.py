"""Storage for the published daily KPI tables and their rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import MONEY
from tillworks.functions.dates import date_key
from tillworks.functions.money import total, sum_or_zero
from tillworks.storage.scratch import checkpoint
from tillworks.storage.tables import LogTable, SnapshotTable, Version, create_empty_df
from tillworks.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ORDER_LEVEL = "order_level"
CATEGORY_LEVEL = "category_level"

REJECT_SCHEMA = (
    f"kpi_type string, batch_no bigint, category string, order_date date, reason string, "
    f"order_count bigint, revenue {MONEY}"
)


@dataclass(frozen=True)
class KpiLayout:
    """A KPI table's string key columns, measure types and revenue column name."""

    keys: tuple[str, ...]
    measures: dict[str, str]
    revenue: str

    @property
    def schema(self) -> str:
        """DDL schema of the stored rows."""
        return self._schema_with(batch_no="bigint")

    @property
    def computed_schema(self) -> str:
        """DDL schema of the computed rows, before conversion for storage."""
        return self._schema_with(order_date="date", total_orders="bigint")

    def _schema_with(self, **type_overrides: str) -> str:
        column_types = {
            **dict.fromkeys(self.keys, "string"),
            **self.measures,
            **type_overrides,
        }
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )


LAYOUTS = {
    ORDER_LEVEL: KpiLayout(
        keys=("order_date",),
        measures={
            "total_orders": "bigint",
            "total_items_sold": "bigint",
            "return_rate": MONEY,
            "unique_customers": "bigint",
            "total_revenue": MONEY,
        },
        revenue="total_revenue",
    ),
    CATEGORY_LEVEL: KpiLayout(
        keys=("category", "order_date"),
        measures={
            "daily_revenue": MONEY,
            "avg_order_value": MONEY,
            "avg_return_rate": MONEY,
        },
        revenue="daily_revenue",
    ),
}


def order_date_between(first: date, last: date) -> Column:
    """Build a predicate matching ``order_date`` (a date or date key) from ``first`` to ``last`` inclusive."""
    return F.col("order_date").between(first.isoformat(), last.isoformat())


def on_days(date_keys: Iterable[str]) -> Column:
    """Build a predicate matching ``order_date`` (a date or date key) to ``date_keys``, which must not be empty."""
    date_literals = ", ".join(f"DATE '{key}'" for key in date_keys)
    return F.expr(f"date(order_date) IN ({date_literals})")


def convert_for_store(kpis_df: DataFrame, layout: KpiLayout) -> DataFrame:
    """Cast KPI rows to the storage types and add a rejection ``reason``, which is null for valid rows."""
    reject_clauses = [
        "WHEN order_date IS NULL THEN 'null_date'",
        *(
            f"WHEN {key} IS NULL THEN 'null_{key}'"
            for key in layout.keys
            if key != "order_date"
        ),
        *(f"WHEN {measure} IS NULL THEN 'null_measure'" for measure in layout.measures),
    ]
    measures = {
        name: F.expr(f"try_cast({name} AS {data_type})")
        for name, data_type in layout.measures.items()
    }
    return kpis_df.withColumns(
        {"order_date": date_key("order_date"), **measures}
    ).selectExpr("*", f"CASE {' '.join(reject_clauses)} END AS reason")


def get_latest_records(df: DataFrame, layout: KpiLayout) -> DataFrame:
    """Return the row with the highest ``batch_no`` for each key."""
    latest = F.expr(f"max(struct(batch_no, {', '.join(layout.measures)})) AS latest")
    return df.groupBy(*layout.keys).agg(latest).selectExpr(*layout.keys, "latest.*")


class KpiStore:
    """Keyed KPI tables. A stored row's ``batch_no`` is the run that wrote it, or null after a backfill.

    Each table has one row per day, or per category and day, regardless of order volume, so each
    run writes a full snapshot.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def table(self, kpi_type: str) -> SnapshotTable:
        return self._warehouse.snapshots(f"kpis/{kpi_type}", LAYOUTS[kpi_type].schema)

    def rejects(self, kpi_type: str) -> LogTable:
        return self._warehouse.log(f"kpi_rejects/{kpi_type}", REJECT_SCHEMA)

    def all_rejects(self) -> DataFrame:
        """Return the rejected rows of both KPI tables."""
        return (
            self.rejects(ORDER_LEVEL).read().union(self.rejects(CATEGORY_LEVEL).read())
        )

    def read(
        self,
        kpi_type: str,
        first: date = date.min,
        last: date = date.max,
        category: str | None = None,
    ) -> DataFrame:
        """Read the published rows dated ``first`` to ``last`` inclusive, optionally filtered by category."""
        if category is not None and "category" not in LAYOUTS[kpi_type].keys:
            raise ValueError(f"The {kpi_type} KPIs have no categories")
        df = self.table(kpi_type).read().filter(order_date_between(first, last))
        return df if category is None else df.filter(F.col("category") == category)

    def daily_overview(self) -> DataFrame:
        """Join each day's order KPIs with its category count and total category revenue."""
        by_day = self.table(CATEGORY_LEVEL).read().groupBy("order_date")
        categories_df = by_day.agg(
            F.count("*").alias("categories"),
            total("daily_revenue").alias("category_revenue"),
        )
        return (
            self.table(ORDER_LEVEL)
            .read()
            .drop("batch_no")
            .join(categories_df, "order_date", "full")
        )

    def revenue_after(self, kpi_type: str, runs: Iterable[int]) -> DataFrame:
        """Return the table's total ``stored_revenue`` after each run, by ``batch_no``. Intended for a few runs."""
        revenue = sum_or_zero(LAYOUTS[kpi_type].revenue)
        table = self.table(kpi_type)
        totals = (
            table.read(before=run + 1).select(F.lit(run), revenue) for run in runs
        )
        return reduce(
            DataFrame.union,
            totals,
            create_empty_df(table.spark, f"batch_no bigint, stored_revenue {MONEY}"),
        )

    def upsert(
        self,
        kpi_type: str,
        kpis_df: DataFrame,
        version: Version,
        clear: Column | None = None,
        stored: bool = False,
    ) -> None:
        """Upsert KPI rows by key, and append rows with a null key or measure to the rejects table.

        ``kpis_df`` may contain rows from several runs, identified by ``batch_no``, which defaults to
        ``version`` if the column is missing. Existing rows that match ``clear`` are dropped first.
        Nothing is written for an unknown KPI type, or if there is nothing to change. The input is read
        several times, so it is checkpointed unless ``stored`` indicates it comes directly from a table.
        """
        if kpi_type not in LAYOUTS:
            logger.error(
                "There is no table for KPI type %r; nothing was written", kpi_type
            )
            return
        if "batch_no" not in kpis_df.columns:
            kpis_df = kpis_df.withColumn("batch_no", F.lit(int(version)))
        updates_df = convert_for_store(
            kpis_df if stored else checkpoint(kpis_df), LAYOUTS[kpi_type]
        )
        if clear is None and updates_df.isEmpty():
            logger.info("Run %d has no %s KPIs to write", version, kpi_type)
            return
        table = self.table(kpi_type)
        run_concurrently(
            self._warehouse.spark,
            lambda: table.write(
                _upsert_kpis(kpi_type, table.read(before=version), updates_df, clear),
                version,
            ),
            lambda: self.rejects(kpi_type).write(
                _get_rejected_rows(kpi_type, updates_df), version
            ),
        )

    def restate(self, kpi_type: str, kpis_df: DataFrame, clear: Column) -> None:
        """Between runs, replace the existing rows that match ``clear`` with the valid rows of ``kpis_df``."""
        updates_df = convert_for_store(
            kpis_df.selectExpr("*", "bigint(NULL) AS batch_no"), LAYOUTS[kpi_type]
        )
        table = self.table(kpi_type)
        table.revise(_upsert_kpis(kpi_type, table.read(), updates_df, clear))


def _upsert_kpis(
    kpi_type: str, stored: DataFrame, updates_df: DataFrame, clear: Column | None
) -> DataFrame:
    retained_df = stored if clear is None else stored.filter(~clear)
    valid_df = updates_df.filter("reason IS NULL").selectExpr(*stored.columns)
    return get_latest_records(retained_df.unionByName(valid_df), LAYOUTS[kpi_type])


def _get_rejected_rows(kpi_type: str, updates_df: DataFrame) -> DataFrame:
    layout = LAYOUTS[kpi_type]
    return updates_df.filter("reason IS NOT NULL").selectExpr(
        f"'{kpi_type}' AS kpi_type",
        "batch_no",
        "category" if "category" in layout.keys else "string(NULL) AS category",
        "date(order_date) AS order_date",
        "reason",
        "total_orders AS order_count",
        f"{layout.revenue} AS revenue",
    )
