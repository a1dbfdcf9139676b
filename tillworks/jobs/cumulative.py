"""The transform job in cumulative mode: daily KPIs always reflect the current records across all history.

Distinct counts and ratios are not additive across runs, and a full recompute in every run does not
scale, so KPIs are maintained incrementally. A run merges its rows into the history tables, uses their
signed changes to compute the delta of the join between items and their orders or products, and appends
it to a log of signed partial aggregates (``parts``). Only the days in that delta are re-aggregated.
The same code path handles late-arriving items and orders, order date corrections and product
category changes.

Every log is clustered by its lookup key, so a run reads only the affected id ranges and months.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import DATASETS, ITEMS, MONEY, ORDERS, PRODUCTS, Dataset
from tillworks.functions.dates import date_key
from tillworks.jobs.batches import Batch, Step, run_steps
from tillworks.operators.joins import lookup_join
from tillworks.operators.kpis import (
    aggregate_category_kpis,
    aggregate_order_kpis,
    with_order_date_and_return_flag,
)
from tillworks.storage.clustered import ClusteredLog
from tillworks.storage.history import HistoryTable
from tillworks.storage.kpi_store import CATEGORY_LEVEL, ORDER_LEVEL, KpiStore, on_days
from tillworks.storage.tables import LogTable, Version
from tillworks.storage.warehouse import Warehouse

MERGE_COUNTS_SCHEMA = (
    "dataset string, batch_no bigint, received bigint, rejected bigint, superseded bigint, "
    "inserted bigint, updated bigint, unchanged bigint, table_rows bigint"
)


@dataclass(frozen=True)
class _KpiView:
    """A KPI table defined as an aggregate over items joined to a ``parent`` dataset on the join key ``link``.

    ``grain`` maps the grouping columns of the partial aggregates to their types (``None`` for an id).
    ``from_parent`` lists those that come from the parent, and ``dated_by`` is the dataset that provides
    the order date and return flag.
    """

    kpi_type: str
    parent: Dataset
    link: str
    dated_by: Dataset
    grain: dict[str, str | None]
    from_parent: tuple[str, ...]
    measures: Callable[[DataFrame], DataFrame]

    @property
    def from_item(self) -> list[str]:
        """The join key and the grouping columns that come from the item."""
        return [
            self.link,
            *(
                name
                for name in self.grain
                if name not in (self.link, *self.from_parent)
            ),
        ]

    def parts(self, warehouse: Warehouse) -> ClusteredLog:
        schema = f"{self._typed(warehouse, self.grain)}, item_rows bigint, priced_rows bigint, revenue decimal(38,2)"
        return warehouse.clustered_log(
            f"kpi_parts/{self.kpi_type}", schema, "order_date"
        )

    def linked_items(self, warehouse: Warehouse) -> ClusteredLog:
        """Return the secondary log of signed item changes, clustered by the join key."""
        schema = f"{self._typed(warehouse, ['id', *self.from_item])}, sale_price {MONEY}, sign int"
        return warehouse.clustered_log(f"kpi_items/{self.kpi_type}", schema, self.link)

    def _typed(self, warehouse: Warehouse, columns: Iterable[str]) -> str:
        return ", ".join(
            f"{name} {self.grain.get(name) or warehouse.id_type}" for name in columns
        )

    def parent_side(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        df = with_order_date_and_return_flag(df) if self.dated_by is self.parent else df
        return df.selectExpr(
            f"{self.parent.key} AS {self.link}", *self.from_parent, *extra_cols
        )

    def item_side(self, changes: DataFrame) -> DataFrame:
        changes = (
            with_order_date_and_return_flag(changes)
            if self.dated_by is ITEMS
            else changes
        )
        joinable_changes = changes.filter(f"sign != 0 AND {self.link} IS NOT NULL")
        return joinable_changes.selectExpr("id", *self.from_item, "sale_price", "sign")


_ORDER_VIEW = _KpiView(
    kpi_type=ORDER_LEVEL,
    parent=ORDERS,
    link="order_id",
    dated_by=ORDERS,
    grain={
        "order_date": "date",
        "order_id": None,
        "user_id": None,
        "returned": "boolean",
        "num_of_item": "int",
    },
    from_parent=("order_date", "user_id", "returned", "num_of_item"),
    measures=lambda partial_aggs: aggregate_order_kpis(
        partial_aggs, "order_date", one_part_per_order=True
    ),
)

_CATEGORY_VIEW = _KpiView(
    kpi_type=CATEGORY_LEVEL,
    parent=PRODUCTS,
    link="product_id",
    dated_by=ITEMS,
    grain={
        "order_date": "date",
        "category": "string",
        "order_id": None,
        "returned": "boolean",
    },
    from_parent=("category",),
    measures=lambda partial_aggs: aggregate_category_kpis(
        partial_aggs, "category", "order_date"
    ),
)


def _compute_join_delta(
    warehouse: Warehouse, view: _KpiView, version: Version
) -> DataFrame:
    """Compute the join delta: changed items joined to current parents, plus prior items joined to changed parents."""
    items = HistoryTable(warehouse, ITEMS)
    parents = HistoryTable(warehouse, view.parent)

    changed_items = view.item_side(items.changes.at(version))
    # Updates that leave the parent's KPI columns unchanged net to zero and are dropped.
    changed_parents = (
        view.parent_side(parents.changes.at(version), "sign")
        .groupBy(view.link, *view.from_parent)
        .agg(F.expr("int(sum(sign)) AS parent_sign"))
        .filter("parent_sign != 0")
    )
    current_parents, prior_items = run_concurrently(
        warehouse.spark,
        lambda: parents.current(
            changed_items.selectExpr(f"{view.link} AS {view.parent.key}"),
            before=version + 1,
        ),
        lambda: view.linked_items(warehouse).near(changed_parents, before=version),
    )
    item_delta = lookup_join(
        changed_items, view.parent_side(current_parents), view.link, "inner"
    )
    parent_delta = lookup_join(prior_items, changed_parents, view.link, "inner")

    return (
        item_delta.selectExpr(*view.grain, "sale_price", "sign")
        .union(parent_delta.selectExpr(*view.grain, "sale_price", "sign * parent_sign"))
        .groupBy(*view.grain)
        .agg(
            F.expr("sum(sign) AS item_rows"),
            F.expr("sum(IF(sale_price IS NULL, 0, sign)) AS priced_rows"),
            F.expr("sum(sign * coalesce(sale_price, 0)) AS revenue"),
        )
        .filter(
            "order_date IS NOT NULL AND (item_rows != 0 OR priced_rows != 0 OR revenue != 0)"
        )
    )


def merge_histories(
    warehouse: Warehouse, batch: Batch, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Merge each dataset in the batch into its history table."""
    available = [dataset for dataset in datasets if batch.rows(dataset) is not None]
    merges = [
        partial(
            HistoryTable(warehouse, dataset).merge, batch.rows(dataset), batch.number
        )
        for dataset in available
    ]
    run_concurrently(warehouse.spark, *merges)


def _write_join_delta(warehouse: Warehouse, batch: Batch, view: _KpiView) -> None:
    changed_items = view.item_side(
        HistoryTable(warehouse, ITEMS).changes.at(batch.number)
    )
    run_concurrently(
        warehouse.spark,
        lambda: view.parts(warehouse).write(
            _compute_join_delta(warehouse, view, batch.number), batch.number
        ),
        lambda: view.linked_items(warehouse).write(changed_items, batch.number),
    )


def _restate_changed_days(warehouse: Warehouse, batch: Batch, view: _KpiView) -> None:
    partial_aggs = view.parts(warehouse)
    # Safe to collect: at most one row per day. Literal dates are pushed down to the scan, which skips other days.
    days = [
        day
        for (day,) in partial_aggs.at(batch.number)
        .select(date_key("order_date"))
        .distinct()
        .collect()
    ]
    if not days:
        return
    net_aggs = (
        partial_aggs.on_days(days, before=batch.number + 1)
        .groupBy(*view.grain)
        .agg(
            F.expr("sum(item_rows) AS item_rows"),
            F.expr("IF(sum(priced_rows) > 0, sum(revenue), NULL) AS revenue"),
        )
        .filter("item_rows > 0")
    )
    KpiStore(warehouse).upsert(
        view.kpi_type, view.measures(net_aggs), batch.number, clear=on_days(days)
    )


def _steps(*views: _KpiView) -> tuple[Step, ...]:
    merge_step = partial(
        merge_histories, datasets=[ITEMS, *(view.parent for view in views)]
    )
    view_steps = (_write_join_delta, _restate_changed_days)
    return (
        merge_step,
        *(partial(step, view=view) for view in views for step in view_steps),
    )


ORDER_STEPS = _steps(_ORDER_VIEW)
CATEGORY_STEPS = _steps(_CATEGORY_VIEW)
ALL_STEPS = _steps(_ORDER_VIEW, _CATEGORY_VIEW)


def update_all_kpis(warehouse: Warehouse, batch: Batch) -> None:
    """Run the full job for one batch: merge into the three history tables, then restate or delete affected days."""
    run_steps(warehouse, ALL_STEPS, [batch])


def compact_logs(warehouse: Warehouse) -> None:
    """Compact each log by netting its signed rows. Call this between runs.

    Later runs then open fewer files and do not read rows that cancel out.
    """

    def sum_deltas(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
        totals = df.groupBy(df.drop(*measure_cols).columns).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in measure_cols))

    jobs = [HistoryTable(warehouse, dataset).compact for dataset in DATASETS]
    for view in (_ORDER_VIEW, _CATEGORY_VIEW):
        logs = {
            view.parts(warehouse): ["item_rows", "priced_rows", "revenue"],
            view.linked_items(warehouse): ["sign"],
        }
        jobs += [
            partial(log.compact, partial(sum_deltas, measure_cols=cols))
            for log, cols in logs.items()
        ]
    run_concurrently(warehouse.spark, *jobs)


def merge_counts(warehouse: Warehouse) -> LogTable:
    """Return the log of row counts by merge outcome for each dataset and batch."""
    return warehouse.log("merge_counts", MERGE_COUNTS_SCHEMA)


def count_merges(warehouse: Warehouse, batch: Batch) -> None:
    """Record the batch's row counts by merge outcome in ``merge_counts``. Must run after ``merge_histories``."""
    counts_log = merge_counts(warehouse)
    prior_counts = counts_log.read(before=batch.number)
    events = prior_counts.selectExpr(
        "dataset", "'' AS change", "0 AS received", "inserted AS stored"
    )
    for dataset in DATASETS:
        history = HistoryTable(warehouse, dataset)
        name_literal = f"'{dataset.name}'"
        events = events.union(
            history.changes.at(batch.number).selectExpr(
                name_literal, "change", "received", "0"
            )
        )
        events = events.union(
            history.rejects.at(batch.number).selectExpr(
                name_literal, "'rejected'", "1", "0"
            )
        )
    outcomes = ["rejected", "inserted", "updated", "unchanged"]
    batch_counts = (
        events.groupBy("dataset")
        .agg(
            F.expr("sum(received) AS received"),
            F.expr("sum(stored) AS stored"),
            *(
                F.expr(f"count_if(change = '{outcome}') AS {outcome}")
                for outcome in outcomes
            ),
        )
        .filter("received > 0")
        .selectExpr(
            "*",
            f"{batch.number} AS batch_no",
            f"received - {' - '.join(outcomes)} AS superseded",
            "stored + inserted AS table_rows",
        )
    )
    counts_log.write(batch_counts, batch.number)
