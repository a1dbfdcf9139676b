"""Date and time expressions. Dates are in UTC regardless of the session time zone; weeks start on Monday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def date_key(day: Column | str) -> Column:
    """Format a date as the ``yyyy-MM-dd`` key used by the KPI tables."""
    return as_column(day).cast("string")


def event_id(timestamp: Column | str) -> Column:
    """Convert a run's trigger timestamp to its event id: whole epoch seconds as a string."""
    return F.unix_seconds(timestamp).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, or null if either is null or the duration is negative."""
    elapsed = F.unix_micros(end) - F.unix_micros(start)
    return F.when(elapsed >= 0, elapsed)


def explode_periods(day: Column | str, *period_types: str) -> Column:
    """Explode a date into one ``(period_type, period_start)`` row per requested period type.

    Supported types are ``day``, ``week``, ``month`` and ``all``, which has a null start.
    """
    starts = {
        "day": as_column(day),
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period_type"), starts[name].alias("period_start"))
        for name in period_types
    ]
    return F.inline(F.array(*periods))
