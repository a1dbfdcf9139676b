"""Enrich the latest item records with product and order attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.functions.dates import utc_day
from tillworks.functions.status import returned_flag
from tillworks.operators.joins import lookup_join
from tillworks.operators.versions import get_latest_rows


def get_current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest version of each product, keyed by ``product_id``."""
    return get_latest_rows(products, PRODUCTS, *columns).withColumnRenamed(
        "id", "product_id"
    )


def join_items_to_products(
    items: DataFrame,
    products: DataFrame,
    item_columns: Sequence[str],
    product_columns: Sequence[str],
) -> DataFrame:
    """Left join the latest items to the latest products; product columns are null for unmatched items."""
    latest_items = get_latest_rows(items, ITEMS, "product_id", *item_columns)
    return lookup_join(
        latest_items,
        get_current_products(products, *product_columns),
        "product_id",
        key_source=items,
    )


def build_item_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build exactly one fact row per current item, with dates, return flag, customer and product attributes."""
    latest_items = get_latest_rows(items, ITEMS).select(
        "id",
        "order_id",
        "product_id",
        "sale_price",
        utc_day("created_at").alias("item_date"),
        returned_flag().alias("is_returned"),
    )
    order_dim = get_latest_rows(
        orders, ORDERS, "user_id", "status", "created_at"
    ).select(
        "order_id",
        utc_day("created_at").alias("order_date"),
        "user_id",
        F.col("status").alias("order_status"),
        F.lit(True).alias("has_order"),
    )
    product_columns = ["category", "department", "brand", "cost"]
    product_dim = get_current_products(products, *product_columns).withColumn(
        "has_product", F.lit(True)
    )
    items_with_orders = lookup_join(
        latest_items, order_dim, "order_id", key_source=items
    )
    return (
        lookup_join(items_with_orders, product_dim, "product_id", key_source=items)
        .select(
            *latest_items.columns,
            "order_date",
            "user_id",
            "order_status",
            *product_columns,
            "has_order",
            "has_product",
        )
        .fillna(False, ["has_order", "has_product"])
    )
