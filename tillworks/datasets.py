"""Schemas and validation rules for the shop's three datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

# Placeholder for the id type: ids are strings in CSV files and numeric in the shop's tables.
ID = "id"
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Dataset:
    """An input dataset. Its first column is the primary key and its name is its landing subfolder.

    ``optional`` columns may be missing from a file's header; ``not_null`` columns must have a value
    in every row. ``when_absent`` controls what a run does if the dataset has no files: fail
    validation, fall back to the table stored by earlier runs, or skip the dataset.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...]
    optional: tuple[str, ...] = ()
    when_absent: Literal["fail", "use_stored", "skip"] = "fail"
    report_label: str | None = None

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def types(self, id_type: str = "string") -> dict[str, str]:
        """Return the SQL type of each column."""
        return {
            name: id_type if sql_type == ID else sql_type
            for name, sql_type in self.fields
        }

    def schema(self, id_type: str = "string") -> str:
        """Return the DDL schema of ingested rows: the dataset's columns plus ``batch_no``."""
        return ", ".join(
            [
                *(
                    f"{name} {sql_type}"
                    for name, sql_type in self.types(id_type).items()
                ),
                "batch_no bigint",
            ]
        )


_LIFECYCLE_FIELDS = (
    ("status", "string"),
    ("created_at", "timestamp"),
    ("returned_at", "timestamp"),
    ("shipped_at", "timestamp"),
    ("delivered_at", "timestamp"),
)

PRODUCTS = Dataset(
    name="products",
    fields=(
        ("id", ID),
        ("category", "string"),
        ("name", "string"),
        ("department", "string"),
        ("brand", "string"),
        ("retail_price", MONEY),
        ("cost", MONEY),
    ),
    not_null=("id", "cost"),
    when_absent="use_stored",
)

ORDERS = Dataset(
    name="orders",
    fields=(
        ("order_id", ID),
        ("user_id", ID),
        *_LIFECYCLE_FIELDS,
        ("num_of_item", "int"),
    ),
    not_null=("order_id", "user_id"),
)

ITEMS = Dataset(
    name="order_items",
    fields=(
        ("id", ID),
        ("order_id", ID),
        ("user_id", ID),
        ("product_id", ID),
        *_LIFECYCLE_FIELDS,
        ("sale_price", MONEY),
    ),
    not_null=("id", "order_id", "user_id"),
    optional=("product_id",),
    report_label="orders_items",
)

# Validation reports list the datasets in this order.
DATASETS = (PRODUCTS, ORDERS, ITEMS)


def get_dataset(name: str, datasets: Sequence[Dataset] = DATASETS) -> Dataset:
    """Look up a dataset by name, raising ``ValueError`` if it is unknown."""
    for dataset in datasets:
        if dataset.name == name:
            return dataset
    raise ValueError(
        f"No rules for dataset {name!r}; known datasets: {', '.join(d.name for d in datasets)}"
    )
