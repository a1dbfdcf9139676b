"""Exact decimal arithmetic, rounded to two decimal places with HALF_UP (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.datasets import MONEY
from tillworks.functions.columns import as_column

# Wide enough for any amount or row count, while leaving the quotient enough scale to round correctly.
_DIVIDEND_TYPE = "decimal(21,2)"


def to_money(amount: Column | str) -> Column:
    """Round to cents. An amount that overflows ``decimal(18,2)`` becomes null instead of failing the job."""
    return as_column(amount).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are no non-null values."""
    return to_money(F.coalesce(F.sum(amount), F.lit(0)))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide to two decimal places, returning null on division by zero."""
    return to_money(F.try_divide(as_column(dividend).try_cast(_DIVIDEND_TYPE), divisor))


def percent(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend`` as a percentage of ``divisor``, or null if ``divisor`` is zero."""
    return ratio(as_column(dividend) * 100, divisor)
