"""Checks on the typed feeds for issues file validation cannot detect: duplicates, orphans, invalid values and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, ORDERS, Dataset
from tillworks.functions.columns import matching_condition_names
from tillworks.functions.dates import utc_day
from tillworks.functions.money import total
from tillworks.functions.status import KNOWN_STATUSES, is_returned
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordering import exact_percentiles
from tillworks.operators.versions import get_latest_rows, filter_non_null_keys

# Maps each dataset to its amount column and that column's minimum valid value.
MIN_VALUE_RULES = {ORDERS.name: ("num_of_item", 1), ITEMS.name: ("sale_price", 0)}


def find_duplicate_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return duplicate keys, classified as ``repeat``, ``update`` or ``conflict`` (differing rows in one batch)."""
    version_batches = (
        filter_non_null_keys(df, dataset)
        .groupBy(
            F.col(dataset.key).alias("record_id"),
            F.struct(*dataset.columns[1:]).alias("version"),
        )
        .agg(
            F.count("*").alias("copies"), F.collect_set("batch_no").alias("in_batches")
        )
        .select(
            "record_id", "copies", F.posexplode("in_batches").alias("nth", "batch_no")
        )
    )
    # There is one row per version and batch, so use only a version's first row to avoid double counting it.
    batch_count = F.count_distinct("batch_no")
    version_count = F.count_if(F.col("nth") == 0)
    duplicate_kind = (
        F.when(version_count == 1, "repeat")
        .when(F.count("*") > batch_count, "conflict")
        .otherwise("update")
    )
    return (
        version_batches.groupBy(F.lit(dataset.name).alias("dataset"), "record_id")
        .agg(
            F.sum(F.when(F.col("nth") == 0, F.col("copies"))).alias("row_count"),
            version_count.alias("versions"),
            batch_count.alias("batches"),
            duplicate_kind.alias("kind"),
        )
        .filter("row_count > 1")
    )


def find_rule_violations(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate the latest record of each order or item and return one row per rule violation."""
    amount_col, min_value = MIN_VALUE_RULES[dataset.name]
    rules = {
        "no_created_at": F.col("created_at").isNull(),
        "shipped_before_created": F.col("shipped_at") < F.col("created_at"),
        "delivered_before_shipped": F.col("delivered_at") < F.col("shipped_at"),
        "returned_before_delivered": F.col("returned_at") < F.col("delivered_at"),
        "returned_without_time": is_returned() & F.col("returned_at").isNull(),
        "unknown_status": F.col("status").isNull()
        | ~F.col("status").isin(*KNOWN_STATUSES),
        "bad_amount": F.col(amount_col).isNull() | (F.col(amount_col) < min_value),
    }
    return get_latest_rows(df, dataset).select(
        F.lit(dataset.name).alias("dataset"),
        F.col(dataset.key).alias("record_id"),
        F.explode(matching_condition_names(rules)).alias("rule"),
        "batch_no",
    )


def find_orders_without_items(
    orders: DataFrame, items: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the latest record of each order with no items in any batch, with its age in runs and days."""
    columns = ["user_id", "status", "created_at", "num_of_item", "first_batch_no"]
    run_numbers = schedule.agg(F.collect_list("batch_no")).scalar()
    as_of_date = schedule.agg(utc_day(F.max("triggered_at"))).scalar()
    return (
        get_latest_rows(orders, ORDERS, *columns)
        .join(items.select("order_id").distinct(), "order_id", "left_anti")
        .withColumn("runs", run_numbers)
        .select(
            "order_id",
            *columns,
            F.expr("bigint(size(filter(runs, run -> run >= first_batch_no)))").alias(
                "runs_waited"
            ),
            F.datediff(as_of_date, utc_day("created_at")).alias("age_days"),
        )
    )


def count_orphan_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each batch's item rows by the result of per-run order matching: matched, or the reason they were not.

    Both feeds are pre-aggregated to one event per order and batch, so an order's window partition
    stays small regardless of its row count.
    """
    events = (
        items.selectExpr("order_id", "batch_no", "true AS is_item", "sale_price")
        .union(
            filter_non_null_keys(orders, ORDERS).selectExpr(
                "order_id", "batch_no", "false", "NULL"
            )
        )
        .groupBy("order_id", "batch_no")
        .agg(
            F.count_if("is_item").alias("item_rows"),
            F.sum("sale_price").alias("revenue"),
            F.bool_or(~F.col("is_item")).alias("has_order"),
        )
    )
    order_window = Window.partitionBy("order_id")
    running_window = order_window.orderBy("batch_no")
    latest_order_batch = F.max(F.when(F.col("has_order"), F.col("batch_no"))).over(
        running_window
    )
    previous_item_batch = F.max(F.when(F.col("item_rows") > 0, F.col("batch_no"))).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_state = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(~F.bool_or("has_order").over(order_window), "order_missing")
        .when(latest_order_batch.isNull(), "before_order")
        .when(previous_item_batch >= latest_order_batch, "after_release")
        .otherwise("matched")
    )
    return (
        events.withColumn("match_state", match_state)
        .filter("item_rows > 0")
        .groupBy("batch_no", "match_state")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.count("order_id").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )


def reconcile_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order ids whose latest order or item records are missing, or disagree on count, user or return status."""
    latest_orders = get_latest_rows(orders, ORDERS).select(
        "order_id",
        F.col("user_id").alias("order_user"),
        is_returned().alias("order_returned"),
        F.col("num_of_item").alias("stated_items"),
    )
    latest_items = get_latest_rows(
        items, ITEMS, "order_id", "user_id", "status"
    ).filter("order_id IS NOT NULL")
    item_summary = (
        lookup_join(
            latest_items,
            latest_orders.select("order_id", "order_user"),
            "order_id",
            key_source=items,
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("user_id") != F.col("order_user")).alias(
                "other_user_items"
            ),
            F.bool_or(is_returned()).alias("item_returned"),
        )
    )
    return (
        latest_orders.join(item_summary, "order_id", "full")
        .selectExpr(
            "order_id",
            "order_returned IS NOT NULL AS has_order",
            "stated_items",
            "coalesce(item_count, 0) AS item_count",
            "coalesce(other_user_items, 0) AS other_user_items",
            "coalesce(order_returned != item_returned, false) AS return_mismatch",
        )
        .filter(
            "item_count = 0 OR NOT stated_items <=> item_count OR other_user_items > 0 OR return_mismatch"
        )
    )


def compute_arrival_latency(
    df: DataFrame, dataset: Dataset, schedule: DataFrame, late_after_days: int = 14
) -> DataFrame:
    """Compute exact per-batch percentiles of the days between a record's creation and the run that first ingested it."""
    first_seen = (
        filter_non_null_keys(df, dataset)
        .groupBy(dataset.key)
        .agg(
            F.expr(
                "min(struct(batch_no, created_at IS NULL AS undated, created_at)) AS first"
            )
        )
        .groupBy("first.batch_no", utc_day("first.created_at").alias("created_on"))
        .agg(F.count("*").alias("records"))
    )
    lags = first_seen.join(schedule, "batch_no").withColumn(
        "lag", F.datediff(utc_day("triggered_at"), "created_on")
    )
    late_count = F.sum(
        F.when(F.col("lag") > late_after_days, F.col("records")).otherwise(0)
    )
    return (
        exact_percentiles(
            lags, ["batch_no"], "lag", [50, 95, 99, 100], weight="records"
        )
        .join(
            lags.groupBy("batch_no").agg(late_count.alias("late_records")), "batch_no"
        )
        .selectExpr(
            f"'{dataset.name}' AS dataset",
            "batch_no",
            "n AS records",
            "p50 AS p50_days",
            "p95 AS p95_days",
            "p99 AS p99_days",
            "p100 AS max_days",
            "late_records",
        )
    )
