"""File system helpers that use Hadoop on the driver and Arrow in executor tasks."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_arrow_fs_and_path(url: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URL from ``qualify_path``, mapping s3a and s3n to s3."""
    scheme, host, path = re.fullmatch(
        r"([^:/]+):(//[^/]*|)(.*)", url, re.DOTALL
    ).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{host or '//'}{quote(path)}"
    )
