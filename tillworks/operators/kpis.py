"""Compute the published KPIs: five daily order metrics and three daily metrics per category.

Both sets are defined at *item grain*, with items joined to their order or product. An order with three
item rows therefore contributes its ``num_of_item`` three times, return rates divide item rows by orders
and can exceed 100, and returned items still count as revenue. ``order_grain_kpis`` counts each order once.

Metrics are computed from *partial aggregates*, each representing ``item_rows`` item rows with a
combined ``revenue``. Pre-aggregating items before a join reduces the cost of very large orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS
from tillworks.functions.dates import utc_day
from tillworks.functions.money import percent, ratio, total
from tillworks.functions.status import is_returned
from tillworks.operators.enrichment import join_items_to_products
from tillworks.operators.joins import lookup_join
from tillworks.operators.versions import get_latest_rows

_RETURNED_ROWS = "sum(CASE WHEN returned THEN item_rows ELSE 0 END)"


def preaggregate_items(items: DataFrame, *group_by: str) -> DataFrame:
    """Pre-aggregate items into a row count and total revenue per group."""
    return items.groupBy(*group_by).agg(
        F.expr("count(*) AS item_rows"), F.expr("sum(sale_price) AS revenue")
    )


def with_order_date_and_return_flag(df: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``returned`` to orders or items, based on each row's own timestamp and status."""
    return df.withColumns(
        {"order_date": utc_day("created_at"), "returned": is_returned()}
    )


def aggregate_order_kpis(
    partials: DataFrame, *group_by: str, one_part_per_order: bool = False
) -> DataFrame:
    """Compute order KPIs from partials with the order's ``order_id``, ``user_id``, ``num_of_item`` and ``returned``.

    ``one_part_per_order`` avoids a second distinct count, which would make Spark triple the rows.
    """
    order_count = (
        F.count("order_id") if one_part_per_order else F.count_distinct("order_id")
    )
    return partials.groupBy(*group_by).agg(
        order_count.alias("total_orders"),
        F.expr("sum(num_of_item * item_rows) AS total_items_sold"),
        percent(F.expr(_RETURNED_ROWS), order_count).alias("return_rate"),
        F.expr("count(DISTINCT user_id) AS unique_customers"),
        total("revenue").alias("total_revenue"),
    )


def aggregate_category_kpis(partials: DataFrame, *group_by: str) -> DataFrame:
    """Compute category KPIs and their ``total_orders`` denominator from partials with ``order_id`` and ``returned``."""
    order_count = F.count_distinct("order_id")
    revenue = total("revenue")
    return partials.groupBy(*group_by).agg(
        revenue.alias("daily_revenue"),
        ratio(revenue, order_count).alias("avg_order_value"),
        percent(F.expr(_RETURNED_ROWS), order_count).alias("avg_return_rate"),
        order_count.alias("total_orders"),
    )


def raw_order_partials(
    orders: DataFrame, items: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return one partial aggregate per distinct order row that has items.

    Items with no matching order produce one partial per order ID, with null order columns.
    ``per`` lists additional join keys present in both inputs.
    """
    join_keys = ["order_id", *per]
    orders = orders.filter("order_id IS NOT NULL")
    order_versions = with_order_date_and_return_flag(
        orders.selectExpr(*ORDERS.columns, *per).distinct()
    ).selectExpr(*join_keys, "order_date", "user_id", "returned", "num_of_item")
    return lookup_join(
        order_versions,
        preaggregate_items(items, *join_keys),
        join_keys,
        "right",
        key_source=orders,
    )


def order_daily_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order KPIs by order date from raw rows.

    Identical order rows are deduplicated, but each distinct version of an order joins to all of its items.
    Items with no matching order are grouped under a null date.
    """
    return aggregate_order_kpis(raw_order_partials(orders, items), "order_date")


def count_product_listings(products: DataFrame) -> DataFrame:
    """Count rows per product and category; joining to these counts avoids fan-out from duplicate products."""
    return products.groupBy(F.expr("id AS product_id"), "category").agg(
        F.expr("count(*) AS listings")
    )


def category_daily_kpis(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute category KPIs from raw rows, using each item's own date and status.

    An item is counted once per matching product row, or under a null category if there is no match.
    """
    sales = with_order_date_and_return_flag(items).selectExpr(
        "product_id", "order_id", "order_date", "returned", "sale_price"
    )
    partials = lookup_join(
        sales, count_product_listings(products), "product_id"
    ).selectExpr(
        "*",
        "coalesce(listings, 1) AS item_rows",
        "sale_price * coalesce(listings, 1) AS revenue",
    )
    return aggregate_category_kpis(partials, "category", "order_date")


def current_order_partials(
    orders: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one partial aggregate per order from the latest records; ``how="left"`` keeps orders without items."""
    latest_orders = get_latest_rows(
        orders, ORDERS, "user_id", "status", "created_at", "num_of_item"
    )
    item_totals = preaggregate_items(
        get_latest_rows(items, ITEMS, "order_id", "sale_price"), "order_id"
    )
    return with_order_date_and_return_flag(latest_orders).join(
        item_totals, "order_id", how
    )


def full_history_order_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily order KPIs from the latest records across the full history, excluding undated orders."""
    partials = current_order_partials(orders, items).filter("order_date IS NOT NULL")
    return aggregate_order_kpis(partials, "order_date", one_part_per_order=True)


def full_history_category_kpis(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute category KPIs from the latest records across the full history."""
    sales = join_items_to_products(
        items,
        products,
        ["order_id", "status", "created_at", "sale_price"],
        ["category"],
    )
    partials = with_order_date_and_return_flag(sales).selectExpr(
        "*", "1 AS item_rows", "sale_price AS revenue"
    )
    return aggregate_category_kpis(partials, "category", "order_date")


def order_grain_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily KPIs counting each current order with items once, so the return rate never exceeds 100."""
    order_count = F.count("*")
    revenue = total("revenue")
    return (
        current_order_partials(orders, items)
        .groupBy("order_date")
        .agg(
            order_count.alias("total_orders"),
            F.sum("num_of_item").alias("total_items_sold"),
            percent(F.count_if("returned"), order_count).alias("return_rate"),
            F.count_distinct("user_id").alias("unique_customers"),
            revenue.alias("total_revenue"),
            ratio(revenue, order_count).alias("avg_order_value"),
        )
    )
