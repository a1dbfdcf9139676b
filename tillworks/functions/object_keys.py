"""Expressions for object store URIs of the form ``scheme://bucket/key``. Values are not percent-decoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(uri: Column | str) -> Column:
    """Extract the bucket name from a URI."""
    return F.get(F.split(uri, "/", 4), 2)


def object_key(uri: Column | str) -> Column:
    """Extract the object key from a URI, or null if no slash follows the bucket."""
    return F.get(F.split(uri, "/", 4), 3)


def top_folder(key: Column | str) -> Column:
    """Return the key's top-level prefix, up to the first slash."""
    return F.substring_index(key, "/", 1)


def file_stem(key: Column | str) -> Column:
    """Return the file name with every occurrence of ``.csv`` removed."""
    return F.replace(F.substring_index(key, "/", -1), F.lit(".csv"))


def archive_key(key: Column | str) -> Column:
    """Build the archive key for a processed file."""
    return F.concat(F.lit("archive/"), key)


def quarantine_key(key: Column | str) -> Column:
    """Build the quarantine key for a file that failed validation."""
    return F.concat(F.lit("quarantine/"), key)


def report_name(event_id: Column | str) -> Column:
    """Build the name of a run's validation report."""
    return F.concat(F.lit("validation_summary_"), event_id)
