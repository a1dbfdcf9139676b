"""Incremental matching: orders stay pending until their first items arrive, but items are never deferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ORDERS, PRODUCTS
from tillworks.operators.joins import lookup_join
from tillworks.operators.kpis import (
    aggregate_category_kpis,
    raw_order_partials,
    aggregate_order_kpis,
    with_order_date_and_return_flag,
)
from tillworks.operators.versions import version_as_of, build_timelines


def union_pending_orders(orders: DataFrame, pending_orders: DataFrame) -> DataFrame:
    """Union a run's new orders with the pending orders by column name."""
    columns = [*ORDERS.columns, "batch_no"]
    return orders.selectExpr(*columns).unionByName(pending_orders.selectExpr(*columns))


def find_pending_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return deduplicated order rows with no matching items, keeping the earliest ``batch_no`` of each."""
    unmatched_orders = lookup_join(
        orders, items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unmatched_orders.groupBy(*ORDERS.columns).agg(
        F.expr("min(batch_no) AS batch_no")
    )


def order_kpis_per_run(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order KPIs as if each batch ran separately, in a single plan; ``batch_no`` identifies the run.

    An order row is assigned to the first run, at or after its own batch, that has matching items. This can
    be derived directly from the items, so rebuilding a table needs neither a loop nor a pending table.
    """
    orders = orders.filter("order_id IS NOT NULL")
    item_runs = (
        items.selectExpr("order_id", "batch_no AS run")
        .distinct()
        .withColumn(
            "previous_run",
            F.lag("run").over(Window.partitionBy("order_id").orderBy("run")),
        )
    )
    matched_orders = lookup_join(orders, item_runs, "order_id", "inner").filter(
        "batch_no <= run AND (previous_run IS NULL OR previous_run < batch_no)"
    )
    partials = raw_order_partials(
        matched_orders.selectExpr(*ORDERS.columns, "run AS batch_no"),
        items,
        per=["batch_no"],
    )
    return aggregate_order_kpis(partials, "batch_no", "order_date")


def category_kpis_per_run(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute category KPIs as if each batch ran separately, using the product catalogue as of that batch."""
    product_timelines = build_timelines(
        products, PRODUCTS, "category"
    ).withColumnRenamed("id", "product_id")
    sales = with_order_date_and_return_flag(items).selectExpr(
        "product_id",
        "batch_no",
        "order_id",
        "order_date",
        "returned",
        "1 AS item_rows",
        "sale_price AS revenue",
    )
    partials = lookup_join(sales, product_timelines, "product_id").withColumn(
        "category", version_as_of("batch_no")["category"]
    )
    return aggregate_category_kpis(partials, "batch_no", "category", "order_date")
