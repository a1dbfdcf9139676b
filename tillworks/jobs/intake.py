"""Ingest landed files and store their raw bytes, typed rows, validation results and archive or quarantine records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.datasets import DATASETS, Dataset, get_dataset
from tillworks.functions import object_keys
from tillworks.operators import validation
from tillworks.operators.joins import lookup_join
from tillworks.operators.loading import parse_lines, typed_schema
from tillworks.sources.folders import LandingFolder
from tillworks.sources.landing import (
    CHUNK_SCHEMA,
    FILE_KEY,
    explode_chunks_to_lines,
    filter_data_files,
    split_files_into_chunks,
)
from tillworks.storage.tables import LogTable, VersionedTable
from tillworks.storage.warehouse import Warehouse

VALIDATION_RESULT_SCHEMA = (
    "uri string, batch_no bigint, dataset string, status string, unreadable boolean, row_count bigint, "
    "missing_cols array<string>, null_violations array<string>, seen_by bigint"
)
MOVE_SCHEMA = (
    "uri string, batch_no bigint, final_key string, moved_by bigint, dataset string"
)
QUARANTINED_LINE_SCHEMA = "uri string, batch_no bigint, row_no bigint, dataset string, line string, reason string"

# Producers write this file to mark a subfolder of a dataset's folder as complete.
SUCCESS_MARKER = "_SUCCESS"


def first_run_at_or_after(col_name: str, run_numbers: Sequence[int]) -> Column:
    """Return the first of the ascending ``run_numbers`` that is >= the column value, or the last if there is none."""
    when_clauses = " ".join(
        f"WHEN {col_name} <= {run_no}L THEN {run_no}L" for run_no in run_numbers[:-1]
    )
    return F.expr(
        f"CASE {when_clauses} ELSE {run_numbers[-1]}L END"
        if when_clauses
        else f"{run_numbers[-1]}L"
    )


class Intake:
    """Ingests landed files (see ``sources.landing``) and routes them to the quarantine or archive.

    Each file is read once into ``content`` as chunks, which are parsed once into typed rows with error
    flags. Validation and loading both use these rows, so the same bytes are validated, loaded and
    retained, and a run never shuffles file content.

    ``quarantine`` and ``archive`` share this content store. Moves are metadata-only: the file is recorded
    in one of the two tables under its ``final_key``, so no move can go unrecorded. The landing area is
    never modified.

    Steps take ascending ``run_numbers`` and read the files once regardless of the number of runs. Output
    is versioned by the last run number, so a table's latest version acts as the step's checkpoint. Each
    validation result records the first run to see the file (``seen_by``). Typed rows are not stored when
    ``loads`` is false.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        datasets: Sequence[Dataset] = DATASETS,
        loads: bool = True,
    ):
        self._warehouse = warehouse
        self._datasets = datasets
        self._loads = loads
        self.content = warehouse.log("content", CHUNK_SCHEMA, "dataset")
        self.verdicts = warehouse.log("verdicts", VALIDATION_RESULT_SCHEMA)
        self.quarantine = warehouse.log("quarantine", MOVE_SCHEMA, "dataset")
        self.quarantined_lines = warehouse.log(
            "quarantined_lines", QUARANTINED_LINE_SCHEMA, "dataset"
        )
        self.archive = warehouse.log("archive", MOVE_SCHEMA, "dataset")
        self.finished_folders = warehouse.log("finished_folders", "uri string")

    @property
    def tables(self) -> list[VersionedTable]:
        """All tables that the intake writes."""
        tracking_tables = [
            self.quarantine,
            self.quarantined_lines,
            self.archive,
            self.finished_folders,
        ]
        return [
            self.content,
            *map(self._typed, self._datasets),
            self.verdicts,
            *tracking_tables,
        ]

    def unjudged(self, files: DataFrame) -> DataFrame:
        """Return the files that have not been validated yet.

        These are usually just the latest deliveries. When the listing confirms this, a filter on ``batch_no``
        selects them and avoids a join on rows that carry file content.
        """
        if self.verdicts.latest() is None:
            return files
        validated = self._since_first_of(files, self.verdicts.read()).selectExpr(
            *FILE_KEY, "true AS judged"
        )
        listing = files.select(FILE_KEY).join(validated, FILE_KEY, "left")
        bound_exprs = (
            "min(batch_no) FILTER (WHERE judged IS NULL)",
            "max(batch_no) FILTER (WHERE judged)",
        )
        first_new_batch, last_validated_batch = listing.selectExpr(*bound_exprs).first()
        if first_new_batch is None:
            return files.limit(0)
        candidates = files.filter(F.col("batch_no") >= first_new_batch)
        return (
            candidates
            if last_validated_batch is None or last_validated_batch < first_new_batch
            else candidates.join(validated, FILE_KEY, "left_anti")
        )

    def validate(self, files: DataFrame, run_numbers: Sequence[int]) -> DataFrame:
        """Store the content of files not yet validated, then write and return their validation results."""
        version = run_numbers[-1]
        validated_version = self.verdicts.latest()
        if validated_version is None or validated_version < version:
            # Roll back output from an interrupted validation: it has no results, and its files will be read again.
            for table in (self.content, *map(self._typed, self._datasets)):
                for stale_version in table.versions(after=validated_version):
                    table.withdraw(stale_version)
            self.content.write(split_files_into_chunks(self.unjudged(files)), version)
            results = validation.validate_flagged_lines(
                self._parse(self.content.at(version), run_numbers), self._datasets
            )
            self.verdicts.write(
                results.withColumn(
                    "seen_by", first_run_at_or_after("batch_no", run_numbers)
                ),
                version,
            )
        return self.verdicts.at(version)

    def rows_of(
        self, files: DataFrame, dataset_name: str, seen_by: Sequence[int] = ()
    ) -> DataFrame:
        """Return one dataset's typed rows from the given validated files.

        Pass ``seen_by``, the runs that first saw the files, to read only those partitions.
        """
        if not self._loads:
            raise ValueError("This intake keeps no typed rows")
        table = self._typed(get_dataset(dataset_name, self._datasets))
        df = (
            table.read(after=min(seen_by) - 1).filter(F.col("seen_by").isin(*seen_by))
            if seen_by
            else table.read()
        )
        df = df.filter("row_no > 0").drop(*self._checks, "seen_by")
        return lookup_join(df, files.select(FILE_KEY), FILE_KEY, "left_semi")

    def passed(self) -> DataFrame:
        """Return the validation results of the files that passed."""
        return self.verdicts.read().filter("status = 'passed'")

    def quarantine_failed(self) -> None:
        """Quarantine the files that have failed validation since the last call."""
        version = self.verdicts.latest()
        quarantined_version = self.quarantine.latest()
        if version != quarantined_version:
            failed_files = (
                self.verdicts.read(after=quarantined_version)
                .filter("status = 'failed'")
                .withColumnRenamed("seen_by", "moved_by")
            )
            final_key = object_keys.quarantine_key(object_keys.object_key("uri"))
            self.quarantine.write(
                failed_files.withColumn("final_key", final_key), version
            )

    def archive_consumed(self, files: DataFrame, run_numbers: Sequence[int]) -> None:
        """Archive valid files, attributing each move to the first consuming run that sees the file."""
        final_key = object_keys.archive_key(object_keys.object_key("uri"))
        archived_files = files.withColumns(
            {
                "final_key": final_key,
                "moved_by": first_run_at_or_after("seen_by", run_numbers),
            }
        )
        self.archive.write(archived_files, run_numbers[-1])

    def chunks_of(self, moved_files: DataFrame) -> DataFrame:
        """Join archive, quarantine or ledger records to their stored chunks."""
        return self.content.read().join(moved_files, [*FILE_KEY, "dataset"])

    def quarantined_chunks(self, after: int | None, up_to: int) -> DataFrame:
        """Return the chunks of files quarantined in the version range ``(after, up_to]``."""
        quarantined_files = self.quarantine.read(up_to + 1, after)
        return self.content.read(up_to + 1, after).join(
            quarantined_files, FILE_KEY, "left_semi"
        )

    def explain_quarantine(self, version: int) -> DataFrame:
        """Write and return the lines of files quarantined in a version, annotated with their error reasons."""
        lines = explode_chunks_to_lines(
            self.quarantined_chunks(self.quarantine.latest(before=version), version)
        )
        self.quarantined_lines.write(
            validation.with_line_error_reason(lines, self._datasets), version
        )
        return self.quarantined_lines.at(version)

    def ledger(self) -> DataFrame:
        """Return each moved file's destination and the run that moved it."""
        quarantined = self.quarantine.read().selectExpr("*", "'quarantined' AS state")
        return quarantined.union(
            self.archive.read().selectExpr("*", "'archived' AS state")
        )

    def unmoved(self, files: DataFrame) -> DataFrame:
        """Return the keys of files that are neither quarantined nor archived."""
        return files.select(FILE_KEY).join(
            self._since_first_of(files, self.ledger()), FILE_KEY, "left_anti"
        )

    def listing(self, landing: LandingFolder) -> DataFrame:
        """List the objects in a landing folder without traversing ``finished_folders``."""
        return landing.objects(skip=self.finished_folders.read())

    def finish_folders(self, objects: DataFrame, open_files: DataFrame) -> None:
        """Mark folders as finished if they contain a ``SUCCESS_MARKER`` and none of the ``open_files``.

        The marker is required because a folder without one may still receive files.
        """
        markers = objects.filter(
            object_keys.object_key("uri").rlike(rf"/.*/{SUCCESS_MARKER}\z")
        )
        if not markers.isEmpty():
            ancestors_expr = "transform(split(uri, '/'), (part, depth) -> substring_index(uri, '/', depth))"
            marked_folders = markers.selectExpr(
                f"element_at({ancestors_expr}, -1) AS uri"
            )
            finished = marked_folders.join(
                open_files.selectExpr(f"explode({ancestors_expr}) AS uri").distinct(),
                "uri",
                "left_anti",
            )
            self.finished_folders.append(finished)

    def whereabouts(self, objects: DataFrame) -> DataFrame:
        """Return the state of every landed object: ``archived``, ``quarantined``, ``waiting`` or ``ignored``."""
        listing = objects.select(*FILE_KEY)
        data_files = filter_data_files(listing, self._datasets).selectExpr(
            *FILE_KEY, "'waiting' AS unless_moved"
        )
        return (
            listing.join(data_files, FILE_KEY, "left")
            .join(self.ledger(), FILE_KEY, "left")
            .select(
                *FILE_KEY,
                F.coalesce("state", "unless_moved", F.lit("ignored")).alias("state"),
                F.coalesce("final_key", object_keys.object_key("uri")).alias(
                    "final_key"
                ),
                "moved_by",
            )
        )

    @staticmethod
    def _since_first_of(files: DataFrame, records: DataFrame) -> DataFrame:
        return records.filter(
            F.col("batch_no") >= files.agg(F.min("batch_no")).scalar()
        )

    @property
    def _checks(self) -> list[str]:
        return ["header_line", *validation.error_flag_columns(self._datasets)]

    def _typed(self, dataset: Dataset) -> LogTable:
        flag_schema = ", ".join(
            f"{flag} boolean" for flag in validation.error_flag_columns(self._datasets)
        )
        schema = f"{typed_schema(dataset, self._warehouse.id_type)}, header_line string, {flag_schema}, seen_by bigint"
        return self._warehouse.log(f"typed/{dataset.name}", schema, "seen_by")

    def _parse(self, chunks: DataFrame, run_numbers: Sequence[int]) -> DataFrame:
        """Parse chunks into lines with error flags, staging them as typed rows if loading is enabled."""
        if not self._loads:
            return validation.with_error_flags(
                explode_chunks_to_lines(chunks), self._datasets
            )

        def stage_dataset(dataset: Dataset) -> DataFrame:
            col_names = validation.referenced_columns(dataset, self._datasets)
            lines = explode_chunks_to_lines(
                chunks.filter(F.col("dataset") == dataset.name), locate=col_names
            )
            table = self._typed(dataset)
            flagged_lines = validation.with_error_flags(lines, self._datasets)
            typed_rows = parse_lines(
                flagged_lines, dataset, self._warehouse.id_type, keep=self._checks
            )
            table.write(
                typed_rows.withColumn(
                    "seen_by", first_run_at_or_after("batch_no", run_numbers)
                ),
                run_numbers[-1],
            )
            return table.at(run_numbers[-1]).selectExpr(
                *FILE_KEY, f"'{dataset.name}' AS dataset", "row_no", *self._checks
            )

        tasks = (partial(stage_dataset, dataset) for dataset in self._datasets)
        return reduce(DataFrame.union, run_concurrently(self._warehouse.spark, *tasks))
