"""The warehouse: the root directory for all tables of a deployment."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.datasets import Dataset
from tillworks.storage.clustered import ClusteredLog
from tillworks.storage.files import glob, qualify_path
from tillworks.storage.scratch import new_scratch_path
from tillworks.storage.tables import (
    LogTable,
    SnapshotTable,
    Version,
    VersionedTable,
    create_empty_df,
    schema_of,
    create_small_df,
)


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables by name under ``root``. It is stateless, so a restarted job can simply create a new one.

    ``id_type`` is the SQL type of order, item, product and user ids in these tables.
    """

    spark: SparkSession
    root: str
    id_type: str = "string"

    @classmethod
    def scratch(cls, spark: SparkSession, id_type: str = "string") -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), id_type)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def log(
        self, name: str, schema: str, *partition_by: str, file_format: str = "parquet"
    ) -> LogTable:
        return LogTable(self.spark, self.path(name), schema, partition_by, file_format)

    def clustered_log(self, name: str, schema: str, key: str) -> ClusteredLog:
        return ClusteredLog(self.spark, self.path(name), schema, key=key)

    def snapshots(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and read it back. Readers see the previous snapshot until the write commits."""
        table = self.snapshots(name, schema_of(df))
        table.revise(df)
        return table.read()

    def withdraw(self, version: Version, but: Collection[VersionedTable] = ()) -> None:
        """Undo a run by rolling back its version in every table except the settings and those in ``but``."""
        excluded_paths = {
            qualify_path(self.spark, table.path) for table in (*but, self._settings)
        }
        for version_dir in glob(self.spark, self.path(f"{{*,*/*}}/version={version}")):
            if (table_path := version_dir.rpartition("/")[0]) not in excluded_paths:
                VersionedTable(self.spark, table_path, schema="").withdraw(version)

    @property
    def _settings(self) -> SnapshotTable:
        return self.snapshots("settings", "name string, value string")

    def settings(self) -> dict[str, str]:
        """Return the settings persisted by ``bind``."""
        return dict(self._settings.read().collect())

    def bind(self, **choices: str) -> None:
        """Persist immutable warehouse settings, raising ``ValueError`` if one conflicts with its stored value."""
        stored = self.settings()
        for name, value in choices.items():
            if stored.get(name, value) != value:
                raise ValueError(
                    f"The {name} of {self.root} is {stored[name]!r} and cannot become {value!r}"
                )
        if not choices.keys() <= stored.keys():
            settings_df = create_small_df(
                self.spark, (stored | choices).items(), self._settings.schema
            )
            self._settings.revise(settings_df.coalesce(1))

    def schema_of(self, dataset: Dataset) -> str:
        return dataset.schema(self.id_type)

    def or_empty(self, df: DataFrame | None, dataset: Dataset) -> DataFrame:
        """Return ``df``, or an empty DataFrame with the dataset's schema if ``df`` is None."""
        return (
            create_empty_df(self.spark, self.schema_of(dataset)) if df is None else df
        )
