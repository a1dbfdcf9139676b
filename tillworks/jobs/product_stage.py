"""Product staging table, which lets a run proceed when no product file is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.concurrency import run_concurrently
from tillworks.datasets import PRODUCTS
from tillworks.operators.versions import filter_null_keys, upsert_rows
from tillworks.storage.warehouse import Warehouse


class ProductStagingTable:
    """Stores products with their first and latest batch numbers. Rows with a null id go to ``rejects``."""

    def __init__(self, warehouse: Warehouse):
        schema = warehouse.schema_of(PRODUCTS)
        self.table = warehouse.snapshots(
            "product_stage", f"{schema}, first_batch_no bigint"
        )
        self.rejects = warehouse.log("product_stage_rejects", schema)

    def bootstrap(self, products: DataFrame, version: int) -> bool:
        """Create the table from ``products`` as is. Skip and return False if it exists or the input is empty."""
        if self.table.versions() or products.isEmpty():
            return False
        self.table.write(
            products.selectExpr("*", "batch_no AS first_batch_no"), version
        )
        return True

    def upsert(self, products: DataFrame, version: int) -> None:
        """Upsert products by id, creating the table if it does not exist."""
        run_concurrently(
            products.sparkSession,
            lambda: self.table.write(
                upsert_rows(self.table.read(before=version), products, PRODUCTS),
                version,
            ),
            lambda: self.rejects.write(filter_null_keys(products, PRODUCTS), version),
        )
