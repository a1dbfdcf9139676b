"""Maintain the KPI tables from streams of rows and corrections, including late and out-of-order data.

Structured Streaming supports neither distinct counts nor retracting a corrected row, so each
micro-batch is processed by the cumulative batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs import cumulative
from tillworks.jobs.batches import Batch, run_steps
from tillworks.storage.tables import LogTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.runner import union_streams, extract_stream, start_logged_query

_STEPS_BY_DATASETS = {
    frozenset({"items", "orders"}): cumulative.ORDER_STEPS,
    frozenset({"items", "products"}): cumulative.CATEGORY_STEPS,
    frozenset({"items", "orders", "products"}): cumulative.ALL_STEPS,
}


def maintain_kpis(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame | None = None,
    products: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the order KPIs if ``orders`` is provided, and the category KPIs if ``products`` is provided."""
    inputs = {"items": items, "orders": orders, "products": products}
    streams = {name: stream for name, stream in inputs.items() if stream is not None}
    steps = _STEPS_BY_DATASETS.get(frozenset(streams))
    if steps is None:
        raise ValueError(
            "KPIs need a stream of orders or of products besides the items"
        )

    def update_kpis(input_log: LogTable, trigger: int) -> None:
        batch_df = input_log.at(trigger)
        run_steps(
            warehouse,
            steps,
            [
                Batch(
                    trigger,
                    **{name: extract_stream(batch_df, name) for name in streams},
                )
            ],
        )

    return start_logged_query(
        warehouse, "kpi_stream", union_streams(**streams), update_kpis, every
    )
