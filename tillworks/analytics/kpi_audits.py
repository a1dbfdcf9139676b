"""Audit the published KPIs: restatements, excluded revenue and reconciliation of the order and category tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS
from tillworks.functions.dates import utc_day
from tillworks.functions.money import to_money, total, sum_or_zero
from tillworks.operators.enrichment import join_items_to_products
from tillworks.operators.joins import lookup_join
from tillworks.operators.kpis import full_history_order_kpis
from tillworks.operators.versions import get_latest_per_batch, get_latest_rows


def _to_signed_deltas(states: DataFrame, key: str) -> DataFrame:
    """Convert each change in a key's ``state`` struct to rows that add the new state (+1) and retract the old (-1)."""
    return (
        states.withColumn(
            "previous", F.lag("state").over(Window.partitionBy(key).orderBy("batch_no"))
        )
        .filter("NOT state <=> previous")
        .selectExpr("batch_no", "stack(2, 1, state, -1, previous) AS (sign, state)")
        .filter("state IS NOT NULL")
        .select("batch_no", "sign", "state.*")
    )


def build_restatement_log(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build a change feed of daily order count and revenue as each batch's late rows and corrections restate them.

    Deltas are propagated from items to orders and from orders to days without building any
    snapshot, and every window partition holds at most one row per batch.
    """
    item_states = get_latest_per_batch(items, ITEMS).selectExpr(
        "id", "batch_no", "struct(order_id, sale_price) AS state"
    )
    item_deltas = _to_signed_deltas(item_states, "id").selectExpr(
        "order_id",
        "batch_no",
        "sign AS items",
        "IF(sale_price IS NULL, 0, sign) AS priced",
        "sign * sale_price AS revenue",
    )
    order_dates = get_latest_per_batch(orders, ORDERS, "created_at").select(
        "order_id",
        "batch_no",
        F.struct(utc_day("created_at").alias("day")).alias("dated"),
    )

    by_order = Window.partitionBy("order_id").orderBy("batch_no")
    measure_cols = ["items", "priced", "revenue"]
    order_states = (
        item_deltas.filter("order_id IS NOT NULL")
        .unionByName(order_dates, allowMissingColumns=True)
        .groupBy("order_id", "batch_no")
        .agg(
            F.max("dated").alias("dated"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measure_cols),
        )
        .select(
            "order_id",
            "batch_no",
            F.last("dated", ignorenulls=True).over(by_order)["day"].alias("order_date"),
            *(F.sum(name).over(by_order).alias(name) for name in measure_cols),
        )
        .selectExpr(
            "*",
            "IF(items > 0 AND order_date IS NOT NULL, struct(order_date, priced, revenue), NULL) AS state",
        )
    )

    by_day = Window.partitionBy("order_date").orderBy("batch_no")
    return (
        _to_signed_deltas(order_states, "order_id")
        .groupBy("order_date", "batch_no")
        .agg(
            F.sum("sign").alias("orders"),
            F.expr("sum(sign * priced) AS priced"),
            F.expr("sum(sign * revenue) AS revenue"),
        )
        .select(
            "batch_no",
            "order_date",
            F.nullifzero(F.sum("orders").over(by_day)).alias("new_orders"),
            F.when(
                F.sum("priced").over(by_day) > 0,
                to_money(F.sum("revenue").over(by_day)),
            ).alias("new_revenue"),
        )
        .withColumns(
            {
                "old_orders": F.lag("new_orders").over(by_day),
                "old_revenue": F.lag("new_revenue").over(by_day),
            }
        )
        .filter("NOT (old_orders <=> new_orders AND old_revenue <=> new_revenue)")
        .selectExpr(
            "batch_no",
            "order_date",
            "CASE WHEN old_orders IS NULL THEN 'insert' WHEN new_orders IS NULL THEN 'delete' ELSE 'update' END change",
            "old_orders",
            "new_orders",
            "old_revenue",
            "new_revenue",
        )
    )


def compute_kpi_drift(
    stored_kpis: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compare each day's stored order KPIs with those recomputed from the full history."""
    stored = stored_kpis.selectExpr(
        "date(order_date) AS order_date",
        "total_orders AS stored_orders",
        "total_revenue AS stored_revenue",
    )
    recomputed = full_history_order_kpis(orders, items).selectExpr(
        "order_date", "total_orders AS full_orders", "total_revenue AS full_revenue"
    )
    drift_state = (
        F.when(F.col("stored_orders").isNull(), "not_stored")
        .when(F.col("full_orders").isNull(), "stale")
        .when(
            F.expr("stored_orders = full_orders AND stored_revenue <=> full_revenue"),
            "equal",
        )
        .otherwise("differs")
    )
    return stored.join(recomputed, "order_date", "full").select(
        "order_date",
        "stored_orders",
        "full_orders",
        "stored_revenue",
        "full_revenue",
        to_money(F.zeroifnull("full_revenue") - F.zeroifnull("stored_revenue")).alias(
            "revenue_gap"
        ),
        drift_state.alias("state"),
    )


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile daily revenue between the order KPIs (by order date) and the category KPIs (by item date)."""
    sales = join_items_to_products(
        items, products, ["order_id", "created_at", "sale_price"], ["category"]
    ).select(
        "id",
        "order_id",
        "sale_price",
        F.when(F.col("category").isNotNull(), utc_day("created_at")).alias(
            "category_day"
        ),
    )
    order_dates = get_latest_rows(orders, ORDERS, "created_at").select(
        "order_id", utc_day("created_at").alias("order_day")
    )
    revenue_entries = (
        lookup_join(sales, order_dates, "order_id", key_source=items)
        .groupBy("order_day", "category_day")
        .agg(F.sum("sale_price").alias("revenue"))
        .selectExpr(
            "revenue",
            "stack(2, true, order_day, category_day, false, category_day, order_day) AS (by_order, kpi_date, other)",
        )
    )
    conditions = {
        "order_revenue": "by_order",
        "category_revenue": "NOT by_order",
        "uncategorised": "by_order AND other IS NULL",
        "moved_out": "by_order AND other != kpi_date",
        "orphaned": "NOT by_order AND other IS NULL",
        "moved_in": "NOT by_order AND other != kpi_date",
    }
    return (
        revenue_entries.filter("kpi_date IS NOT NULL")
        .groupBy("kpi_date")
        .agg(
            *(
                sum_or_zero(F.when(F.expr(cond), F.col("revenue"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def find_uncategorised_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise the sales excluded from the category KPIs, by product and exclusion reason."""
    reason = (
        F.when(F.col("product_id").isNull(), "no_product_id")
        .when(F.col("batch_no").isNull(), "unknown_product")
        .otherwise("null_category")
    )
    return (
        join_items_to_products(
            items,
            products,
            ["order_id", "created_at", "sale_price"],
            ["category", "batch_no"],
        )
        .filter("category IS NULL")
        .groupBy("product_id", reason.alias("reason"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("sale_price").alias("revenue"),
            utc_day(F.min("created_at")).alias("first_sold"),
            utc_day(F.max("created_at")).alias("last_sold"),
        )
    )


def diff_revenue_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two order KPI snapshots, returning each day's new measures (null if deleted) and its revenue change."""
    revenue_change = to_money(F.zeroifnull("total_revenue") - F.zeroifnull("earlier"))
    joined = after.join(
        before.selectExpr("order_date", "total_revenue AS earlier"),
        "order_date",
        "full",
    )
    return joined.withColumn("revenue_change", revenue_change).drop("earlier")
