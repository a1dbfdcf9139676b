"""Order and item statuses. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column

from tillworks.functions.columns import as_column

KNOWN_STATUSES = ("processing", "shipped", "delivered", "returned", "cancelled")


def is_returned(status: Column | str = "status") -> Column:
    """Check whether the status is ``returned``. Null-safe: a null status yields false."""
    return as_column(status).eqNullSafe("returned")


def returned_flag(status: Column | str = "status") -> Column:
    """Return 1 for a returned order or item, otherwise 0."""
    return is_returned(status).cast("int")
