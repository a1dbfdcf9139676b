"""Order lifecycle events. Source batches must arrive complete and in ascending ``batch_no`` order.

State never expires, because an item may arrive arbitrarily long after its order. It is stored in
Parquet tables, and each trigger reads only the order id ranges that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.concurrency import run_concurrently
from tillworks.datasets import ITEMS, MONEY, ORDERS
from tillworks.functions.dates import utc_day
from tillworks.operators.joins import lookup_join
from tillworks.operators.versions import get_latest_per_batch, filter_non_null_keys
from tillworks.storage.clustered import ClusteredLog
from tillworks.storage.tables import LogTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.runner import (
    union_streams,
    deduplicate_stream,
    extract_stream,
    start_logged_query,
)


def matched_items_table(warehouse: Warehouse) -> LogTable:
    """Return the table of items joined to their orders. ``waited`` records which side arrived first."""
    id_type = warehouse.id_type
    schema = (
        f"id {id_type}, order_id {id_type}, sale_price {MONEY}, user_id {id_type}, order_date date, "
        "matched_batch_no bigint, waited string"
    )
    return warehouse.log("matching/matches", schema)


def match_items_to_orders(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join each item's first row to its order's first row exactly once, as soon as both have arrived.

    A stream-stream join would keep all items of an order in one state store partition; joining
    against the input log lets a skewed order be spread across partitions.
    """
    tagged_df = union_streams(
        orders=filter_non_null_keys(orders, ORDERS).select(*ORDERS.columns, "batch_no"),
        items=filter_non_null_keys(items, ITEMS).select(*ITEMS.columns, "batch_no"),
    ).selectExpr(
        "orders.order_id AS order_key",
        "items.id AS item_key",
        "coalesce(orders.batch_no, items.batch_no) AS batch_no",
        "*",
    )

    def extract_orders(df: DataFrame) -> DataFrame:
        order_date = utc_day("created_at").alias("order_date")
        return extract_stream(df, "orders").select(
            "order_id", "user_id", order_date, F.expr("batch_no AS order_batch")
        )

    def extract_items(df: DataFrame) -> DataFrame:
        return extract_stream(df, "items").selectExpr(
            "id", "order_id", "sale_price", "batch_no AS item_batch"
        )

    def write_matches(input_log: ClusteredLog, trigger: int) -> None:
        new_items_df = extract_items(input_log.at(trigger))
        new_orders_df = extract_orders(input_log.at(trigger))
        known_orders_df, earlier_items_df = run_concurrently(
            warehouse.spark,
            lambda: extract_orders(input_log.near(new_items_df, before=trigger + 1)),
            lambda: extract_items(input_log.near(new_orders_df, before=trigger)),
        )
        joined_df = lookup_join(
            new_items_df, known_orders_df, "order_id", "inner"
        ).unionByName(lookup_join(earlier_items_df, new_orders_df, "order_id", "inner"))
        matches_df = joined_df.selectExpr(
            "*",
            "greatest(item_batch, order_batch) AS matched_batch_no",
            """CASE WHEN item_batch < order_batch THEN 'item'
                    WHEN order_batch < item_batch THEN 'order'
                    ELSE 'none' END AS waited""",
        )
        matched_items_table(warehouse).write(matches_df, trigger)

    deduped_df = deduplicate_stream(tagged_df, ["order_key", "item_key"]).selectExpr(
        "coalesce(orders.order_id, items.order_id) AS order_id", "orders", "items"
    )
    return start_logged_query(
        warehouse, "matching", deduped_df, write_matches, every, key="order_id"
    )


def completed_orders_table(warehouse: Warehouse) -> ClusteredLog:
    """Return the table of completed orders, with expected and received item counts as of the completing batch."""
    schema = (
        f"order_id {warehouse.id_type}, first_batch_no bigint, completed_batch_no bigint, "
        "stated_items int, received_items bigint"
    )
    return warehouse.clustered_log("completion/completed", schema, "order_id")


def _find_first_completions(
    orders: DataFrame, deduped_items_df: DataFrame, order_ids_df: DataFrame
) -> DataFrame:
    """Find the first batch in which each given order was complete. The window has one row per order and batch."""
    expected_df = get_latest_per_batch(orders, ORDERS).selectExpr(
        "order_id", "batch_no", "struct(num_of_item) AS statement"
    )
    received_df = deduped_items_df.groupBy("order_id", "batch_no").agg(
        F.count("id").alias("new_items")
    )
    over_clause = "OVER (PARTITION BY order_id ORDER BY batch_no)"
    return (
        expected_df.join(received_df, ["order_id", "batch_no"], "full")
        .join(order_ids_df.distinct(), "order_id", "left_semi")
        .selectExpr(
            "order_id",
            f"min(batch_no) {over_clause} AS first_batch_no",
            "batch_no AS completed_batch_no",
            f"(last(statement, true) {over_clause}).num_of_item AS stated_items",
            f"sum(new_items) {over_clause} AS received_items",
        )
        .filter("stated_items >= 1 AND received_items >= stated_items")
        .groupBy("order_id", "first_batch_no")
        .agg(
            F.expr(
                "min(struct(completed_batch_no, stated_items, received_items)) AS first"
            )
        )
        .select("order_id", "first_batch_no", "first.*")
    )


def announce_completed_orders(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit one completion event per order, when its distinct item count first reaches ``num_of_item``."""
    completed_table = completed_orders_table(warehouse)

    def write_completions(input_log: ClusteredLog, trigger: int) -> None:
        order_ids_df = input_log.at(trigger).select("order_id")
        history_df = input_log.near(order_ids_df, before=trigger + 1)
        completed_df = _find_first_completions(
            extract_stream(history_df, "orders"),
            extract_stream(history_df, "items"),
            order_ids_df,
        )
        existing_df = completed_table.near(order_ids_df, before=trigger)
        completed_table.write(
            completed_df.join(existing_df, "order_id", "left_anti"), trigger
        )

    order_items_df = items.select("order_id", "id", "batch_no").dropna(
        subset="order_id"
    )
    deduped_items_df = deduplicate_stream(order_items_df, ["order_id", "id"])
    stream_df = union_streams(
        orders=filter_non_null_keys(orders, ORDERS), items=deduped_items_df
    ).selectExpr("coalesce(orders.order_id, items.order_id) AS order_id", "*")
    return start_logged_query(
        warehouse, "completion", stream_df, write_completions, every, key="order_id"
    )


def status_events_table(warehouse: Warehouse) -> ClusteredLog:
    """Return the table of each order's initial status and subsequent status changes."""
    schema = f"order_id {warehouse.id_type}, batch_no bigint, event_no int, from_status string, to_status string"
    return warehouse.clustered_log("status_changes/events", schema, "order_id")


def emit_status_changes(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit status change events from order versions. The only state needed is each order's latest stored event."""
    events_table = status_events_table(warehouse)

    def write_status_events(input_log: LogTable, trigger: int) -> None:
        versions_df = input_log.at(trigger)
        latest_events_df = (
            events_table.with_keys(versions_df, before=trigger)
            .groupBy("order_id")
            .agg(
                F.expr(
                    "max(struct(event_no AS stored_no, to_status AS status)) AS latest"
                )
            )
            .select("order_id", "latest.*")
        )
        # The stored event has a null batch_no here, so it sorts first within its order's partition.
        window = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("batch_no"))
        changes_df = (
            get_latest_per_batch(versions_df, ORDERS, "status")
            .unionByName(latest_events_df, allowMissingColumns=True)
            .withColumn("previous", F.lag(F.struct("status")).over(window))
            .filter("previous IS NULL OR NOT previous.status <=> status")
            .withColumn(
                "event_no",
                F.row_number().over(window)
                + F.zeroifnull(F.max("stored_no").over(window) - 1),
            )
            .filter("stored_no IS NULL")
            .selectExpr(
                "order_id",
                "batch_no",
                "event_no",
                "previous.status AS from_status",
                "status AS to_status",
            )
        )
        events_table.write(changes_df, trigger)

    versions_df = filter_non_null_keys(orders, ORDERS).select(
        "order_id", "user_id", "status", "batch_no"
    )
    return start_logged_query(
        warehouse, "status_changes", versions_df, write_status_events, every
    )
