"""Tables stored as immutable versions, which makes every job idempotent.

A version is one Spark write to ``<table>/version=<n>/attempt=<revision>_<random>``. It is committed
once Spark writes the ``_SUCCESS`` marker. Interrupted writes are therefore invisible, repeated writes
are skipped, and nothing is ever renamed, overwritten or deleted. Readers use the attempt with the
highest revision; an attempt named ``withdrawn`` is a tombstone that rolls the version back. Each table
supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.storage.files import glob, touch

logger = logging.getLogger(__name__)

# Runs use integer versions. Writes between two runs add a fraction to the earlier run's version.
Version = int | Decimal

FORMAT_OPTIONS = {
    # A row may hold megabytes of file content, so check the page size sooner than the default of 100 rows.
    "parquet": {"parquet.page.size.row.check.min": 1},
    "json": {},
    # Match the CSV dialect of the source files: header row, doubled quotes and no whitespace trimming.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT typed.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS typed) LIMIT 0"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as per-run metadata. Uses Arrow so reading it needs no Python worker."""
    column_names = _parse_schema(schema).names
    table = pa.Table.from_pylist(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return (
        spark.createDataFrame(table, _parse_schema(schema))
        if table.num_rows
        else create_empty_df(spark, schema)
    )


def schema_of(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _parse_version(folder: str) -> Version:
    version_str = folder.rpartition("version=")[2].partition("/")[0]
    return Decimal(version_str) if "." in version_str else int(version_str)


@dataclass(frozen=True)
class VersionedTable:
    """Base class for log and snapshot tables that writes, lists and reads versions.

    Only the version directory names are listed in full; each call inspects just the directories it needs.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def versions(
        self, before: Version | None = None, after: Version | None = None
    ) -> dict[Version, str]:
        """Map committed versions to their directories in ascending order, optionally within exclusive bounds."""
        return self._complete(self._numbers(before, after))

    def latest(self, before: Version | None = None) -> Version | None:
        """Return the latest committed version, optionally below ``before``, or None if there is none."""
        return next(
            (
                version
                for version in reversed(self._numbers(before))
                if self._complete([version])
            ),
            None,
        )

    def has_reached(self, version: Version) -> bool:
        """Return whether this version or a later one is committed."""
        return bool(self._complete([v for v in self._numbers() if v >= version]))

    def write(self, df: DataFrame, version: Version) -> None:
        """Write ``df`` as a version unless it already exists. New versions must be written in ascending order."""
        if not self.has_reached(version):
            self._save(df, version)
        elif not self._complete([version]):
            raise ValueError(
                f"{self.path} is at version {self.latest()} and cannot take version {version}"
            )

    def withdraw(self, version: Version) -> None:
        """Roll back a version by writing a tombstone. The version can then be written again."""
        if self._complete([version]):
            touch(self.spark, f"{self._next_attempt(version, 'withdrawn')}/_SUCCESS")
            logger.info("Withdrew version %s of %s", version, self.path)

    def at(self, version: Version | None) -> DataFrame:
        """Read a single version, or return an empty DataFrame if it does not exist."""
        return self._load([] if version is None else self._complete([version]).values())

    def _numbers(
        self, before: Version | None = None, after: Version | None = None
    ) -> list[Version]:
        versions = sorted(
            map(_parse_version, glob(self.spark, f"{self.path}/version=*"))
        )
        return [
            v
            for v in versions
            if (before is None or v < before) and (after is None or v > after)
        ]

    def _last_attempts(self, versions: Sequence[Version]) -> dict[Version, str]:
        version_glob = (
            str(versions[0])
            if len(versions) == 1
            else "{" + ",".join(map(str, versions)) + "}"
        )
        markers = (
            glob(self.spark, f"{self.path}/version={version_glob}/attempt=*/_SUCCESS")
            if versions
            else []
        )
        return {
            _parse_version(marker): marker.removesuffix("/_SUCCESS")
            for marker in markers
        }

    def _complete(self, versions: Sequence[Version]) -> dict[Version, str]:
        attempts = sorted(self._last_attempts(versions).items())
        return {
            version: folder
            for version, folder in attempts
            if not folder.endswith("_withdrawn")
        }

    def _next_attempt(self, version: Version, suffix: str) -> str:
        last_attempt = self._last_attempts([version]).get(version)
        revision = (
            int(last_attempt.rpartition("attempt=")[2].partition("_")[0]) + 1
            if last_attempt
            else 0
        )
        return f"{self.path}/version={version}/attempt={revision:09d}_{suffix}"

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.to(_parse_schema(self.schema))

    def _save(self, df: DataFrame, version: Version) -> None:
        (
            self._laid_out(df)
            .write.format(self.file_format)
            .options(**FORMAT_OPTIONS[self.file_format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(self._next_attempt(version, uuid.uuid4().hex))
        )
        logger.info("Wrote version %s of %s", version, self.path)

    def _stored_schema(self) -> str:
        return self.schema

    def _load(self, paths: Iterable[str], where: Column | None = None) -> DataFrame:
        paths = list(paths)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        df = (
            reader.schema(self._stored_schema())
            .option("basePath", self.path)
            .load(paths)
        )
        return (df if where is None else df.filter(where)).to(
            _parse_schema(self.schema)
        )


class LogTable(VersionedTable):
    """An append-only table: each version adds rows."""

    def read(
        self,
        before: Version | None = None,
        after: Version | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the log, optionally filtered by ``where`` and the exclusive version bounds ``after`` and ``before``."""
        compacted = self._compacted()
        base_version = compacted.latest(before) if after is None else None
        if base_version is None:
            return self._load(self.versions(before, after).values(), where)
        uncompacted_df = self._load(self.versions(before, base_version).values(), where)
        return compacted._load(
            compacted._complete([base_version]).values(), where
        ).union(uncompacted_df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as the next version of a sequentially numbered log."""
        self.write(df, (self.latest() or 0) + 1)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Apply ``transform`` to the full log and write a compacted copy, used by reads with no ``after`` bound."""
        if (latest_version := self.latest()) is not None:
            self._compacted().write(transform(self.read()), latest_version)

    def _compacted(self) -> LogTable:
        return replace(self, path=f"{self.path}_compacted")


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot. A new version may be computed from the previous one."""

    def read(self, before: Version | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below ``before``, or return an empty DataFrame if there is none."""
        return self.at(self.latest(before))

    def revise(self, df: DataFrame) -> None:
        """Write a new revision of the latest snapshot between runs, without consuming the next run's version."""
        self._save(df, self.latest() or 0)
