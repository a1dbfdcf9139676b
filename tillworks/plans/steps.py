"""Individual validation and transform steps, run in isolation to trace a metric back to its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, MONEY, ORDERS, PRODUCTS
from tillworks.functions import dates, money, status
from tillworks.functions.csv_text import cast_text
from tillworks.jobs.batches import split_into_batches
from tillworks.jobs.intake import Intake
from tillworks.jobs.product_stage import ProductStagingTable
from tillworks.operators import executions, kpis, pending, run_reports, validation
from tillworks.operators.joins import lookup_join
from tillworks.plans import files
from tillworks.sources.folders import read_or_empty
from tillworks.sources.landing import (
    FILE_KEY,
    filter_data_files,
    read_file_lines,
    reassemble_files,
    with_text_columns,
)
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.kpi_store import (
    CATEGORY_LEVEL,
    LAYOUTS,
    ORDER_LEVEL,
    KpiStore,
    convert_for_store,
)
from tillworks.storage.warehouse import Warehouse


def delivered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product table with its declared schema."""
    return Shop(spark, folder).products


def orders_with_any_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Union the orders with the folder's pending orders table, if it exists."""
    pending_df = read_or_empty(
        spark, f"{folder}/pending_orders.parquet", ORDERS.schema(ID_TYPE)
    )
    return pending.union_pending_orders(Shop(spark, folder).orders, pending_df)


def orders_of_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Union the latest batch's orders with those still pending after processing all earlier batches as one."""
    shop = Shop(spark, folder)
    is_latest = F.col("batch_no") >= shop.orders.agg(F.max("batch_no")).scalar()
    pending_df = pending.find_pending_orders(
        shop.orders.filter(~is_latest), shop.items.filter(~is_latest)
    )
    return pending.union_pending_orders(shop.orders.filter(is_latest), pending_df)


def replaced_pending_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store all orders as pending, then overwrite that table with its own rows that have no matching item."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    pending_df = warehouse.publish("pending_orders", shop.orders)
    return warehouse.publish(
        "pending_orders", pending.find_pending_orders(pending_df, shop.items)
    )


def first_product_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product staging table, which the first batch creates and later batches leave unchanged."""
    staging = ProductStagingTable(Warehouse.scratch(spark, ID_TYPE))
    for batch in split_into_batches(products=Shop(spark, folder).products):
        staging.bootstrap(batch.products, batch.number)
    return staging.table.read().drop("first_batch_no")


def run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event ID of each logged execution."""
    execution_log = Shop(spark, folder).executions
    return execution_log.select(
        "execution_id", dates.event_id("triggered_at").alias("event_id")
    ).distinct()


def report_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged report's validation status, or null if the report is malformed or has no status."""
    reports = executions.parse_reports(Shop(spark, folder).executions)
    return reports.select("execution_id", "event_id", "validated_status")


def normalised_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each readable logged report with the report schema and serialise it back to JSON."""
    reports = executions.parse_reports(Shop(spark, folder).executions).filter(
        "readable"
    )
    return reports.select("execution_id", run_reports.report_json().alias("document"))


def stored_report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and JSON text of the report that the validator stores for each scheduled run."""
    reports = files.validation_reports(spark, folder)
    return reports.select(
        "batch_no", "report", run_reports.report_json().alias("document")
    )


def address_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bucket, object key and stem of each file."""
    return files.file_manifest(spark, folder).select(
        *FILE_KEY, "bucket", "object_key", "file_stem"
    )


def destination_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive and quarantine keys of each file."""
    return files.file_manifest(spark, folder).select(
        *FILE_KEY, "archive_key", "quarantine_key"
    )


def file_heads(spark: SparkSession, folder: str, rows: int = 500) -> DataFrame:
    """Return the first ``rows`` data lines of each file, the only ones that a quick check reads."""
    lines = read_file_lines(Shop(spark, folder).files, first_rows=rows)
    return lines.filter("row_no > 0").select(*FILE_KEY, "row_no", "line")


def missing_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per missing required column for each file with a well-formed header."""
    findings = validation.compute_file_findings(
        read_file_lines(Shop(spark, folder).files)
    )
    return findings.select(*FILE_KEY, F.explode("missing_cols").alias("column_name"))


def violated_not_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file and non-nullable column that contains a null in a well-formed row."""
    findings = validation.compute_file_findings(
        read_file_lines(Shop(spark, folder).files)
    )
    return findings.select(*FILE_KEY, F.explode("null_violations").alias("column_name"))


def product_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's product source (new files or the stored table) and the batch it comes from.

    Only valid files count. A run whose product files all failed validation has no source, even if a table is stored.
    """
    shop = Shop(spark, folder)
    file_results = validation.validate_files(
        read_file_lines(filter_data_files(shop.objects, [PRODUCTS]))
    )
    return run_reports.resolve_dimension_sources(file_results, shop.schedule)


def datasets_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each batch, scheduled or not, contains a file for each dataset."""
    shop = Shop(spark, folder)
    batches = (
        shop.objects.select("batch_no")
        .union(shop.schedule.select("batch_no"))
        .distinct()
    )
    presence = run_reports.dataset_presence(shop.files, batches)
    return presence.selectExpr("batch_no", "dataset", "file_count > 0 AS present")


def _build_dataset_summaries(shop: Shop) -> DataFrame:
    results = Intake(Warehouse.scratch(shop.spark), loads=False).validate(
        shop.files, [files.SINGLE_RUN_BATCH_NO]
    )
    runs = shop.schedule.select(
        "batch_no", dates.event_id("triggered_at").alias("event_id")
    )
    return run_reports.dataset_summaries(
        run_reports.as_standalone_runs(runs, results), results
    )


def dataset_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and valid file counts and the validation result per run and dataset."""
    summaries = _build_dataset_summaries(Shop(spark, folder))
    return summaries.select(
        "batch_no", "dataset", "total_files", "number_validated", "validation_success"
    )


def delivery_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each run's own batch passes validation."""
    return run_reports.nest_reports(_build_dataset_summaries(Shop(spark, folder))).drop(
        "summary"
    )


def archived_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all valid files in a single run and return each one, unchanged, under its archive key."""
    intake = Intake(Warehouse.scratch(spark), loads=False)
    intake.validate(Shop(spark, folder).files, [files.SINGLE_RUN_BATCH_NO])
    intake.archive_consumed(intake.passed(), [files.SINGLE_RUN_BATCH_NO])
    return reassemble_files(
        intake.chunks_of(intake.archive.read()), "final_key", "dataset"
    )


def orders_for_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Select the order columns used by the order KPIs."""
    orders = kpis.with_order_date_and_return_flag(Shop(spark, folder).orders)
    return orders.select("order_id", "order_date", "user_id", "returned", "num_of_item")


def item_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date that each item row is attributed to in the category KPIs."""
    return Shop(spark, folder).items.select(
        "id", "created_at", dates.utc_day("created_at").alias("order_date")
    )


def order_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI date key of each order row."""
    date_key = dates.date_key(dates.utc_day("created_at"))
    return Shop(spark, folder).orders.select("order_id", date_key.alias("order_date"))


def item_return_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the item rows that count as returns."""
    return Shop(spark, folder).items.select(
        "id", "status", status.returned_flag().alias("is_returned")
    )


def rounded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct price string in the item files with its parsed value, rounded to cents."""
    lines = read_file_lines(
        Shop(spark, folder).files.filter(F.col("dataset") == ITEMS.name)
    )
    raw_prices = (
        with_text_columns(lines, ["sale_price"])
        .selectExpr("sale_price_text AS text")
        .distinct()
    )
    return raw_prices.withColumn("sale_price", cast_text("text", MONEY)).dropna(
        subset="text"
    )


def items_by_product_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category KPI input: each item row joined to its product's row counts per category."""
    shop = Shop(spark, folder)
    listing_counts = kpis.count_product_listings(shop.products)
    return lookup_join(
        shop.items.select("product_id", "id", "sale_price"),
        listing_counts,
        "product_id",
    )


def items_by_order_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order KPI input: each order's aggregated item rows joined to every distinct version of the order."""
    shop = Shop(spark, folder)
    partial_aggregates = kpis.raw_order_partials(shop.orders, shop.items)
    return partial_aggregates.withColumn("revenue", money.to_money("revenue"))


def daily_revenue_and_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily units sold and revenue from the order KPIs."""
    return _order_kpis(spark, folder).select(
        "order_date", "total_items_sold", "total_revenue"
    )


def daily_orders_and_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily distinct order and customer counts from the order KPIs."""
    return _order_kpis(spark, folder).select(
        "order_date", "total_orders", "unique_customers"
    )


def daily_returned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and returned item rows per sale date."""
    by_day = kpis.with_order_date_and_return_flag(Shop(spark, folder).items).groupBy(
        "order_date"
    )
    return by_day.agg(
        F.count("*").alias("item_rows"), F.count_if("returned").alias("returned_rows")
    )


def daily_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the daily return rate, as a percentage, from the order KPIs."""
    return _order_kpis(spark, folder).select("order_date", "return_rate")


def order_kpis_as_offered(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the order KPIs to the store's types, with a rejection reason for each invalid row."""
    return convert_for_store(_order_kpis(spark, folder), LAYOUTS[ORDER_LEVEL])


def rejected_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category KPI rows that the store rejects when all data is published as one batch."""
    shop = Shop(spark, folder)
    store = KpiStore(Warehouse.scratch(spark))
    store.upsert(
        CATEGORY_LEVEL, kpis.category_daily_kpis(shop.items, shop.products), version=0
    )
    return store.rejects(CATEGORY_LEVEL).read().drop("kpi_type", "batch_no")


def _order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return kpis.order_daily_kpis(shop.orders, shop.items)
