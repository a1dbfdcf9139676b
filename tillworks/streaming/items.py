"""Streaming jobs for items. Source batches must arrive complete and in ascending ``batch_no`` order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.datasets import ITEMS, MONEY
from tillworks.functions.dates import utc_day
from tillworks.functions.money import total, sum_or_zero
from tillworks.operators.kpis import preaggregate_items
from tillworks.operators.versions import filter_non_null_keys
from tillworks.storage.tables import LogTable, SnapshotTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.runner import (
    append_trigger,
    deduplicate_stream,
    start_logged_query,
    start_query,
)


def _get_first_sales(items: DataFrame) -> DataFrame:
    """Keep the first row per item id, then drop rows with a null ``created_at``."""
    return deduplicate_stream(
        filter_non_null_keys(items, ITEMS).select(*ITEMS.columns, "batch_no"), ["id"]
    ).dropna(subset="created_at")


def distinct_items_table(warehouse: Warehouse) -> LogTable:
    """Return the table of deduplicated item rows written by ``drop_resent_items``."""
    return warehouse.log("distinct_items/rows", warehouse.schema_of(ITEMS))


def drop_resent_items(
    warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream on all item columns, dropping exact duplicates but keeping updates."""
    deduped_df = deduplicate_stream(items, ITEMS.columns)
    return start_query(
        warehouse,
        "distinct_items",
        deduped_df,
        partial(append_trigger, distinct_items_table(warehouse)),
        every,
    )


def revenue_windows_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of item counts and revenue per category and sliding event-time window."""
    schema = f"window_start timestamp, window_end timestamp, category string, item_count bigint, revenue {MONEY}"
    return warehouse.snapshots("sliding_revenue/windows", schema)


def track_sliding_revenue(
    warehouse: Warehouse,
    items: DataFrame,
    product_stage: DataFrame,
    slide_hours: int = 6,
    slides_per_window: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each item's first row into its sliding windows, regardless of how late it arrives.

    ``product_stage`` must have one row per ``id``. Items are pre-aggregated by product and slide
    interval before they are joined and expanded into overlapping windows.
    """
    windows_table = revenue_windows_table(warehouse)
    slide_duration = f"{slide_hours} hours"
    categories_df = product_stage.selectExpr("id AS product_id", "category")

    def update_windows(input_log: LogTable, trigger: int) -> None:
        sales_df = input_log.at(trigger).withColumn(
            "slide_start", F.window("created_at", slide_duration)["start"]
        )
        increments_df = (
            preaggregate_items(sales_df, "product_id", "slide_start")
            .join(categories_df, "product_id", "left")
            .withColumn(
                "window",
                F.window(
                    "slide_start",
                    f"{slide_hours * slides_per_window} hours",
                    slide_duration,
                ),
            )
            .selectExpr(
                "window.start", "window.end", "category", "item_rows", "revenue"
            )
        )
        updated_df = (
            windows_table.read(before=trigger)
            .union(increments_df)
            .groupBy("window_start", "window_end", "category")
            .agg(
                F.sum("item_count").alias("item_count"),
                total("revenue").alias("revenue"),
            )
        )
        windows_table.write(updated_df, trigger)

    sales_df = _get_first_sales(items).select("product_id", "created_at", "sale_price")
    return start_logged_query(
        warehouse, "sliding_revenue", sales_df, update_windows, every
    )


def late_items_table(warehouse: Warehouse) -> LogTable:
    """Return the table of items that arrived after their sale date was closed."""
    return warehouse.log("closed_days/late_items", warehouse.schema_of(ITEMS))


def _daily_bookings_table(warehouse: Warehouse) -> LogTable:
    schema = "batch_no bigint, item_date date, late boolean, item_rows bigint, revenue decimal(38,2)"
    return warehouse.log("closed_days/bookings", schema)


def close_days(
    warehouse: Warehouse, items: DataFrame, open_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Aggregate each item's first row by sale date, and route late items to ``late_items_table``.

    An item is late if its sale date is more than ``open_days`` behind the latest one in earlier batches.
    This watermark advances with each source batch, whereas Spark's built-in watermark would advance with
    each trigger and drop late rows. Bookings are append-only, so a closed day never changes.
    """
    bookings_table = _daily_bookings_table(warehouse)

    def write_bookings(input_log: LogTable, trigger: int) -> None:
        sales_df = input_log.at(trigger).withColumn("item_date", utc_day("created_at"))
        previous_max_date_df = bookings_table.read(before=trigger).selectExpr(
            "max(item_date) AS item_date"
        )
        # This unpartitioned window has one row per date and batch in this trigger, plus one for all earlier triggers.
        prior_batches_window = Window.orderBy("rank").rangeBetween(
            Window.unboundedPreceding, -1
        )
        days_behind = F.datediff(
            F.max("item_date").over(prior_batches_window), "item_date"
        )
        bookings_df = (
            preaggregate_items(sales_df, "batch_no", "item_date")
            .unionByName(previous_max_date_df, allowMissingColumns=True)
            .withColumn(
                "rank",
                F.dense_rank().over(Window.orderBy(F.asc_nulls_first("batch_no"))),
            )
            .withColumn("late", F.coalesce(days_behind > open_days, F.lit(False)))
            .filter("batch_no IS NOT NULL")
        )
        bookings_table.write(bookings_df, trigger)
        late_items_df = sales_df.join(
            bookings_table.at(trigger).filter("late"),
            ["batch_no", "item_date"],
            "left_semi",
        )
        late_items_table(warehouse).write(late_items_df, trigger)

    return start_logged_query(
        warehouse, "closed_days", _get_first_sales(items), write_bookings, every
    )


def get_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return on-time and late item counts and revenue per sale date, as recorded by ``close_days``."""
    agg_exprs = []
    for prefix, condition in {"on_time": ~F.col("late"), "late": F.col("late")}.items():
        agg_exprs.append(
            F.sum(F.when(condition, F.col("item_rows")).otherwise(0)).alias(
                f"{prefix}_items"
            )
        )
        agg_exprs.append(
            sum_or_zero(F.when(condition, F.col("revenue"))).alias(f"{prefix}_revenue")
        )
    return _daily_bookings_table(warehouse).read().groupBy("item_date").agg(*agg_exprs)
