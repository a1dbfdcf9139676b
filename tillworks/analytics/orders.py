"""Order and customer metrics over multi-day periods. All reports use the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ORDERS
from tillworks.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    explode_periods,
    utc_day,
    week_start,
)
from tillworks.functions.money import percent, total, sum_or_zero
from tillworks.operators.kpis import current_order_partials, aggregate_order_kpis
from tillworks.operators.ordering import exact_percentiles
from tillworks.operators.versions import get_latest_rows

# Start and end timestamp columns for each fulfilment stage.
FULFILMENT_STAGES = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}


def compute_kpis_by_period(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the order KPIs per week, per month and overall, with exact customer counts."""
    partials = current_order_partials(orders, items).filter("order_date IS NOT NULL")
    partials_by_period = partials.select(
        "*", explode_periods("order_date", "week", "month", "all")
    )
    return aggregate_order_kpis(
        partials_by_period, "period_type", "period_start", one_part_per_order=True
    )


def compute_rolling_kpis(
    orders: DataFrame, items: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute orders, revenue and exact unique customers over trailing windows, for each day with sales.

    Each customer is counted once per window, on their last order date in it: an order date counts only for
    windows that end before the customer's next one. Activity is pre-aggregated by day and gap to the next
    order date, so only that small aggregate is exploded across the windows.
    """
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    daily_activity = (
        current_order_partials(orders, items)
        .filter("order_date IS NOT NULL")
        .groupBy("user_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "gap",
            F.least(F.datediff(next_order_date, "order_date"), F.lit(max(window_days))),
        )
        .groupBy(F.col("order_date").alias("day"), "gap")
        .agg(
            F.count("user_id").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        daily_activity.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(F.date_add("day", "age").alias("order_date"), "window_days")
        .agg(
            F.min("age").alias("days_since_sale"),
            F.count_distinct("age").alias("active_days"),
            F.sum("orders").alias("total_orders"),
            F.sum(
                F.when(F.col("age") < F.col("gap"), F.col("customers")).otherwise(0)
            ).alias("unique_customers"),
            total("revenue").alias("total_revenue"),
        )
        .filter("days_since_sale = 0")
        .drop("days_since_sale")
    )


def fulfilment_times(orders: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum duration in seconds, per order week and stage."""
    durations = (
        get_latest_rows(
            orders, ORDERS, "created_at", "returned_at", "shipped_at", "delivered_at"
        )
        .filter("created_at IS NOT NULL")
        .select(
            week_start(utc_day("created_at")).alias("week_start"),
            *(
                micros_between(start, end).alias(stage)
                for stage, (start, end) in FULFILMENT_STAGES.items()
            ),
        )
        .unpivot("week_start", list(FULFILMENT_STAGES), "stage", "micros")
        .withColumn("seconds", F.expr(f"micros DIV {MICROS_PER_SECOND}"))
    )
    return exact_percentiles(
        durations, ["week_start", "stage"], "seconds", [50, 90, 100]
    ).withColumnsRenamed(
        {
            "n": "order_count",
            "p50": "p50_seconds",
            "p90": "p90_seconds",
            "p100": "max_seconds",
        }
    )


def compute_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts, defined by the week of their first order."""
    customer_weeks = (
        current_order_partials(orders, items, how="left")
        .filter("user_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("user_id", week_start("order_date").alias("week"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (
        customer_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )
