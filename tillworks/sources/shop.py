"""Read the shop's feeds from Parquet tables in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.datasets import ITEMS, ORDERS, PRODUCTS
from tillworks.sources.landing import OBJECT_SCHEMA, filter_data_files

ID_TYPE = "bigint"

TABLE_SCHEMAS = {
    "shop_orders": ORDERS.schema(ID_TYPE),
    "order_items": ITEMS.schema(ID_TYPE),
    "products": PRODUCTS.schema(ID_TYPE),
    "drop_files": OBJECT_SCHEMA,
    "scheduled_runs": "batch_no bigint, triggered_at timestamp",
    "execution_log": (
        "execution_id bigint, storefront string, triggered_at timestamp, file_uri string, "
        "validator_exit int, report string, transform_exit int"
    ),
}


@dataclass(frozen=True)
class Shop:
    """Reads ``<folder>/<table>.parquet``. ``batch_no`` identifies the source batch and increases over time."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids inferring it from the file footers."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def orders(self) -> DataFrame:
        """Orders, with one row for each time an order was received."""
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        """Order items, with one row for each time a sold unit's record was received."""
        return self.table("order_items")

    @property
    def products(self) -> DataFrame:
        """Products, with one row for each time a catalogue entry was received."""
        return self.table("products")

    @property
    def objects(self) -> DataFrame:
        """All objects that landed in the raw bucket, with their text content."""
        return self.table("drop_files")

    @property
    def files(self) -> DataFrame:
        """The landed objects that are CSV files of a dataset."""
        return filter_data_files(self.objects)

    @property
    def schedule(self) -> DataFrame:
        """One row per scheduled run, with the latest batch visible to it."""
        return self.table("scheduled_runs")

    @property
    def executions(self) -> DataFrame:
        """The scheduler's log of workflow executions."""
        return self.table("execution_log")
