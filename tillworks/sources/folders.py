"""Read landed CSV files from a folder or bucket.

Spark's built-in file sources list on a single machine, skip empty files and cannot read raw byte
ranges. Tasks therefore list folders and read files directly through Arrow's file systems.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.storage.files import get_arrow_fs_and_path, glob, qualify_path
from tillworks.storage.scratch import materialize
from tillworks.storage.tables import (
    FORMAT_OPTIONS,
    create_empty_df,
    schema_of,
    create_small_df,
)

# A chunk holds the lines that start in one CHUNK_BYTES range of its file. Each task reads about TASK_BYTES.
CHUNK_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20
FOLDERS_PER_TASK = 64
# The folder where Hadoop writers keep uncommitted output.
TEMPORARY_FOLDER = "_temporary"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read trusted CSV files that all have the same header, inferring types if no schema is given.

    A file with a different header fails the read instead of having its columns silently swapped.
    """
    options = {
        **FORMAT_OPTIONS["csv"],
        "enforceSchema": False,
        "inferSchema": schema is None,
    }
    return spark.read.options(**options).csv(path, schema=schema)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if its path does not exist. Other errors propagate."""
    if not glob(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])


@dataclass(frozen=True)
class LandingFolder:
    """Exposes the files under ``root`` as *objects* (see ``sources.landing``).

    Files in a folder have no batch number, so their modification time in epoch milliseconds serves as
    ``batch_no``: later files have higher values, and an overwritten path counts as a new file. Their
    ``uri`` is ``landing://<folder name>/<relative path>``.
    """

    spark: SparkSession
    root: str

    def objects(self, skip: DataFrame | None = None) -> DataFrame:
        """Recursively list all files, regardless of age or size, excluding folders whose ``uri`` is in ``skip``.

        Folders at the same depth are listed in parallel, and the listing is never collected to the driver.
        """
        root = qualify_path(self.spark, self.root).rstrip("/")

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = get_arrow_fs_and_path(root)
            for folder in (
                folder for batch in batches for folder in batch["key"].to_pylist()
            ):
                entries = [
                    (
                        f"{folder}/{entry.base_name}",
                        entry.is_file,
                        entry.size or 0,
                        (entry.mtime_ns or 0) // 10**6,
                    )
                    for entry in file_system.get_file_info(FileSelector(path + folder))
                    if entry.is_file
                    or (
                        entry.type == FileType.Directory
                        and entry.base_name != TEMPORARY_FOLDER
                    )
                ]
                if entries:
                    yield pa.record_batch(
                        list(zip(*entries)),
                        ["key", "is_file", "size_bytes", "batch_no"],
                    )

        uri = F.concat(F.lit(f"landing://{root.rpartition('/')[2]}"), "key")
        folders = create_small_df(self.spark, [[""]], "key string")
        levels = []
        while True:
            level = folders.mapInArrow(
                list_folders,
                "key string, is_file boolean, size_bytes bigint, batch_no bigint",
            )
            levels.append(materialize(level).withColumn("uri", uri))
            folders = levels[-1].filter("NOT is_file")
            folders = (
                folders if skip is None else folders.join(skip, "uri", "left_anti")
            )
            if not (folder_count := folders.count()):
                break
            folders = folders.repartition(
                _get_num_partitions(
                    self.spark, folder_count, folder_count // FOLDERS_PER_TASK
                )
            )
        files = (
            reduce(DataFrame.union, levels)
            .filter("is_file")
            .withColumn("url", F.concat(F.lit(root), "key"))
        )
        return files.selectExpr(
            "uri",
            "batch_no",
            "timestamp_millis(batch_no) AS landed_at",
            "url",
            "size_bytes",
        )


def is_listing(objects: DataFrame) -> bool:
    """Return whether the objects reference their content by URL instead of storing it inline."""
    return "url" in objects.columns and "body" not in objects.columns


def _get_num_partitions(spark: SparkSession, pieces: int, needed: int) -> int:
    """Return the larger of ``needed`` and the default parallelism, capped at ``pieces`` work items (minimum 1)."""
    return max(min(pieces, max(needed, spark.sparkContext.defaultParallelism)), 1)


def _split_lines(content: bytes, starts_file: bool) -> list[bytes]:
    return list(
        filter(
            None,
            re.split(
                rb"\r?\n", content.removeprefix(BOM_UTF8) if starts_file else content
            ),
        )
    )


def _read_chunk(chunk: Mapping, chunk_bytes: int) -> tuple[bytes | None, bytes]:
    """Return the file's first non-empty line and the raw bytes of all lines that start in the chunk's byte range.

    A range in the middle of a very long line returns no header and empty content.
    """
    file_system, path = get_arrow_fs_and_path(chunk["url"])
    start = chunk["chunk_no"] * chunk_bytes
    with io.BufferedReader(file_system.open_input_file(path), 2**16) as file:
        file.seek(max(start - 1, 0))
        if start:
            file.readline(chunk_bytes + 1)
        content = file.read(start + chunk_bytes - file.tell())
        if content and not content.endswith(b"\n"):
            content += file.readline()
        file.seek(0)
        lines = (
            line
            for line_no, raw_line in enumerate(file)
            for line in _split_lines(raw_line, line_no == 0)
        )
        header = next(lines, None) if content or chunk["is_last"] else None
    file_info = file_system.get_file_info(path)
    if (
        file_info.size != chunk["size_bytes"]
        or file_info.mtime_ns // 10**6 > chunk["batch_no"]
    ):
        raise OSError(f"{chunk['url']} was changed while it was read")
    return header, content


def read_chunks(files: DataFrame) -> DataFrame:
    """Read listed files as *chunks* (see ``sources.landing``), splitting large files across tasks.

    Lines are counted first, in every chunk except a file's last, so that only counts are shuffled, not content.
    """
    chunk_bytes = CHUNK_BYTES
    chunk_columns = ["url", "batch_no", "size_bytes", "chunk_no", "is_last"]
    last_chunk_sql = f"greatest(size_bytes - 1, 0) DIV {chunk_bytes}"
    file_count, extra_chunks, total_bytes = files.selectExpr(
        "count(*)", f"nvl(sum({last_chunk_sql}), 0)", "nvl(sum(size_bytes), 0)"
    ).first()
    num_partitions = _get_num_partitions(
        files.sparkSession, file_count + extra_chunks, total_bytes // TASK_BYTES
    )

    def count_chunk_lines(chunk: Mapping) -> int:
        return (
            0
            if chunk["is_last"]
            else len(
                _split_lines(_read_chunk(chunk, chunk_bytes)[1], chunk["chunk_no"] == 0)
            )
        )

    @F.arrow_udf("bigint")
    def count_lines(chunks: pa.Array) -> pa.Array:
        return pa.array(map(count_chunk_lines, chunks.to_pylist()), pa.int64())

    def read_chunk_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, chunk in enumerate(batch.select(chunk_columns).to_pylist()):
                header, content = (
                    pa.array([part], pa.binary())
                    for part in _read_chunk(chunk, chunk_bytes)
                )
                yield batch.slice(row_index, 1).append_column(
                    "header_line", header
                ).append_column("bytes", content)

    chunks = (
        files.selectExpr(
            "*", f"explode(sequence(0, int({last_chunk_sql}))) AS chunk_no"
        )
        .selectExpr(
            "*", f"chunk_no = {last_chunk_sql} AS is_last", "0L AS lines_before"
        )
        .repartition(num_partitions, "url", "chunk_no")
    )
    if extra_chunks:
        file_window = Window.partitionBy("url").orderBy("chunk_no")
        chunks = (
            chunks.withColumn("lines", count_lines(F.struct(chunk_columns)))
            .withColumn(
                "lines_before", F.sum("lines").over(file_window) - F.col("lines")
            )
            .drop("lines")
            .repartition(num_partitions, "url", "chunk_no")
        )
    return (
        chunks.mapInArrow(
            read_chunk_contents,
            f"{schema_of(chunks)}, header_line binary, bytes binary",
        )
        .withColumn("header_line", F.expr("try_validate_utf8(string(header_line))"))
        .drop("url", "size_bytes")
    )
