"""Queries that validate, load and profile the incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics import file_quality
from tillworks.datasets import ITEMS, ORDERS, PRODUCTS, Dataset
from tillworks.jobs.batches import list_batch_numbers, scheduled_runs
from tillworks.jobs.intake import Intake
from tillworks.jobs.product_stage import ProductStagingTable
from tillworks.jobs.repair import repair_quarantine
from tillworks.jobs.validator import Validator
from tillworks.operators import run_reports, validation
from tillworks.sources.landing import (
    filter_data_files,
    read_file_lines,
    build_manifest,
    reassemble_files,
)
from tillworks.sources.shop import Shop
from tillworks.storage.scratch import materialize
from tillworks.storage.warehouse import Warehouse

# These queries ingest all batches together, as a single run against a new warehouse.
SINGLE_RUN_BATCH_NO = 0


def _build_validated_warehouse(files_df: DataFrame) -> Warehouse:
    """Create a scratch warehouse, validate the files and quarantine those that fail."""
    warehouse = Warehouse.scratch(files_df.sparkSession)
    intake = Intake(warehouse, loads=False)
    intake.validate(files_df, [SINGLE_RUN_BATCH_NO])
    intake.quarantine_failed()
    return warehouse


def _load_valid_rows(shop: Shop, dataset: Dataset) -> DataFrame:
    intake = Intake(Warehouse.scratch(shop.spark), [dataset])
    intake.validate(filter_data_files(shop.objects, [dataset]), [SINGLE_RUN_BATCH_NO])
    return intake.rows_of(intake.passed(), dataset.name)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files in the dataset folders, with their sizes and archive and quarantine locations.

    These are the files a run would ingest. Unrelated objects are excluded and no file is parsed.
    """
    return build_manifest(Shop(spark, folder).files)


def dataset_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run received files for every dataset, and when each dataset last arrived.

    Only the file listing is needed, so a stalled feed is detected without opening any file.
    """
    shop = Shop(spark, folder)
    return run_reports.dataset_presence(shop.files, shop.schedule)


def validate_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every file, quarantine the failures and return the stored validation results.

    Each result lists the missing columns and null keys, so the sender knows what to fix.
    """
    return (
        Intake(_build_validated_warehouse(Shop(spark, folder).files))
        .verdicts.read()
        .drop("seen_by")
    )


def validate_first_500_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report which invalid files would pass if only their first 500 rows were validated.

    The quick and full results are returned side by side to show whether quick validation is safe for a
    feed.
    """
    return validation.compare_quick_and_full_validation(
        read_file_lines(Shop(spark, folder).files), rows=500
    )


def validation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON validation report of each scheduled run, read back from storage."""
    shop = Shop(spark, folder)
    validator = Validator(Warehouse.scratch(spark), loads=False)
    if runs := scheduled_runs(shop.schedule):
        validator.report_deliveries(shop.files, runs)
    return validator.reports.read()


def validation_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each scheduled run's stored report into one row per dataset.

    A run is validated on its own batch and is valid if every dataset has a passing file. If no products
    file arrived, a previously validated catalogue can be used instead.
    """
    return run_reports.flatten_reports(validation_reports(spark, folder))


def quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined file, unchanged, under its new object key."""
    intake = Intake(_build_validated_warehouse(Shop(spark, folder).files))
    return reassemble_files(
        intake.chunks_of(intake.quarantine.read()), "final_key", "dataset"
    )


def quarantine_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of the quarantined files, each with its validation errors.

    A single invalid line fails the whole file; this query helps locate that line.
    """
    return Intake(
        _build_validated_warehouse(Shop(spark, folder).files)
    ).explain_quarantine(SINGLE_RUN_BATCH_NO)


def repair_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the quarantined files and return what was recovered from each.

    Many files fail only because of how their header is spelled. Their valid rows are written to new CSV
    files, so the sender does not have to resend them.
    """
    return repair_quarantine(
        _build_validated_warehouse(Shop(spark, folder).files), SINGLE_RUN_BATCH_NO
    )


def load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid order files as typed rows with lineage columns.

    Each row keeps its source file and position, so a suspect value can be traced back to its line.
    """
    return _load_valid_rows(Shop(spark, folder), ORDERS)


def load_item_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid item files as typed rows with lineage columns.

    Prices are converted to exact cents. Unparseable prices are set to null and counted; their rows are kept.
    """
    return _load_valid_rows(Shop(spark, folder), ITEMS)


def bootstrap_product_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap and return the product staging table. Every valid batch is tried, but only the first is loaded.

    This seeds the catalogue of a new deployment without ever overwriting an existing one.
    """
    products_df = _load_valid_rows(Shop(spark, folder), PRODUCTS)
    staging = ProductStagingTable(Warehouse.scratch(spark))
    for batch_no in list_batch_numbers(products_df):
        staging.bootstrap(products_df.filter(F.col("batch_no") == batch_no), batch_no)
    return staging.table.read().drop("first_batch_no")


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column in the valid files, per batch.

    A type change between batches would break any consumer that reads the files without an explicit schema.
    """
    files_df = Shop(spark, folder).files
    validation_results_df = materialize(
        validation.validate_files(read_file_lines(files_df))
    )
    return file_quality.infer_column_types(
        read_file_lines(validation.filter_valid_files(files_df, validation_results_df))
    )


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, cast failures and distinct values for each required column in each batch.

    Validation does not check types, so this profile is what reveals a new upstream date or price format.
    """
    return file_quality.profile_columns(read_file_lines(Shop(spark, folder).files))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """List every distinct header layout received.

    Each includes its missing and extra columns and the batches it appeared in, showing when the schema drifted.
    """
    return file_quality.detect_header_drift(Shop(spark, folder).files)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate the content of a previously received file.

    In batch mode, a duplicate would double-count revenue regardless of its file name.
    """
    return file_quality.find_duplicate_files(Shop(spark, folder).files)
