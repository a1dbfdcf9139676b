"""Parse landed objects into CSV lines.

Four DataFrame schemas are used throughout the library:

objects
    ``uri``, ``batch_no`` and ``landed_at``. The first two form the key: a URI reused in a later batch
    is a different file. In a table, an object has its ``body`` as text or bytes, null if it could not be
    fetched. In a folder listing (``sources.folders``) it has a ``url`` and ``size_bytes`` instead.
files
    The objects that are CSV files of a dataset, with ``object_key`` and ``dataset``.
chunks
    A file's ``bytes`` split on line boundaries; concatenating them in ``chunk_no`` order reproduces the file.
    Each has the ``header_line``, a count of preceding non-empty lines (``lines_before``) and an ``is_last`` flag,
    so it can be parsed independently. Every file has at least one chunk, with null bytes if there was no body.
lines
    One row per data row: ``uri``, ``batch_no``, ``dataset``, ``header_line``, ``header``, ``row_no``
    (1-based), ``line`` and ``fields``. ``header`` and ``fields`` are null if malformed, and ``line`` is null if it
    is not valid UTF-8. A file without data rows yields one row with ``row_no`` 0, so no file is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import DATASETS, Dataset
from tillworks.functions import object_keys
from tillworks.functions.columns import sql_string_literals
from tillworks.functions.csv_text import (
    RAW_CHARSET,
    split_into_blocks,
    first_line,
    split_fields,
    split_lines,
    parse_field,
)
from tillworks.sources.folders import is_listing, read_chunks

OBJECT_SCHEMA = "uri string, batch_no bigint, landed_at timestamp, body string"
CHUNK_SCHEMA = (
    "uri string, batch_no bigint, landed_at timestamp, dataset string, "
    "chunk_no int, is_last boolean, lines_before bigint, header_line string, bytes binary"
)
FILE_KEY = ["uri", "batch_no"]

LINES_PER_BLOCK = 2_000


def filter_data_files(
    objects: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Keep the ``.csv`` objects at any depth under a dataset's folder."""
    return (
        objects.withColumn("object_key", object_keys.object_key("uri"))
        .withColumn("dataset", object_keys.top_folder("object_key"))
        .filter(
            F.col("uri").endswith(".csv")
            & F.col("dataset").isin([dataset.name for dataset in datasets])
        )
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """List files with their size, URI components, and archive and quarantine keys."""
    return files.select(
        *FILE_KEY,
        object_keys.bucket("uri").alias("bucket"),
        "object_key",
        "dataset",
        object_keys.file_stem("object_key").alias("file_stem"),
        (
            "size_bytes"
            if is_listing(files)
            else F.octet_length("body").cast("bigint").alias("size_bytes")
        ),
        "landed_at",
        object_keys.archive_key("object_key").alias("archive_key"),
        object_keys.quarantine_key("object_key").alias("quarantine_key"),
    )


def split_files_into_chunks(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split files of any size or encoding into chunks without shuffling their content."""
    file_columns = [*FILE_KEY, "landed_at", "dataset"]
    if is_listing(files):
        return read_chunks(files.select(*file_columns, "url", "size_bytes"))
    return (
        files.withColumn(
            "blocks",
            split_into_blocks(f"decode(binary(body), {RAW_CHARSET})", lines_per_block),
        )
        .withColumn("header_line", first_line("get(blocks, 0)"))
        .selectExpr(
            *file_columns,
            "header_line",
            "array_size(blocks) AS count",
            "posexplode_outer(blocks)",
        )
        .selectExpr(
            *file_columns,
            "coalesce(pos, 0) AS chunk_no",
            "coalesce(pos + 1 = count, true) AS is_last",
            f"coalesce(pos, 0) * {lines_per_block}L AS lines_before",
            "header_line",
            f"encode(col, {RAW_CHARSET}) AS bytes",
        )
    )


def with_lines(chunks: DataFrame) -> DataFrame:
    """Add each chunk's non-empty ``lines``. A file's first line is its header."""
    return chunks.withColumn(
        "lines", F.coalesce(split_lines("bytes", starts_file="chunk_no = 0"), F.array())
    )


def explode_chunks_to_lines(
    chunks: DataFrame,
    split_header: Callable[[str], Column] = split_fields,
    locate: Iterable[str] = (),
) -> DataFrame:
    """Explode chunks into lines without a shuffle.

    Header indexes for the columns in ``locate`` are computed once per chunk, so ``header_index_sql`` avoids a
    search per line.
    """
    header_indexes = {
        f"{name}_place": F.expr(_header_search_sql(name)) for name in locate
    }
    file_columns = [*FILE_KEY, "dataset", "header_line", "header", *header_indexes]
    first_row_sql = "IF(no_rows, 0, greatest(lines_before, 1)) AS first_row"
    data_rows = """CASE WHEN no_rows THEN array(NULL)
                        WHEN lines_before = 0 THEN slice(lines, 2, array_size(lines))
                        ELSE lines END"""
    numbered_lines = (
        with_lines(chunks)
        .withColumn("header", split_header("header_line"))
        .withColumns(header_indexes)
        .selectExpr("*", "is_last AND lines_before + array_size(lines) <= 1 AS no_rows")
        .selectExpr(*file_columns, first_row_sql, f"posexplode({data_rows})")
        .selectExpr(*file_columns, "first_row + pos AS row_no", "col AS line")
    )
    return with_fields(numbered_lines)


def read_file_lines(
    files: DataFrame,
    lines_per_block: int = LINES_PER_BLOCK,
    first_rows: int | None = None,
) -> DataFrame:
    """Read files as lines without persisting them, optionally limited to each file's ``first_rows``.

    Chunks of files stored in a table are repartitioned first, so that one very large file does not cause task skew.
    """
    chunks = split_files_into_chunks(files, lines_per_block)
    if first_rows is not None:
        chunks = chunks.filter(F.col("lines_before") <= max(first_rows, 1))
    lines = explode_chunks_to_lines(
        chunks if is_listing(files) else chunks.repartition(*FILE_KEY, "chunk_no")
    )
    return lines if first_rows is None else lines.filter(F.col("row_no") <= first_rows)


def reassemble_files(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Concatenate chunks into each file's text ``body``. Use ``jobs.restore`` for files too large for one row."""
    sorted_text_sql = (
        "sort_array(collect_list(struct(chunk_no, string(bytes) AS text))).text"
    )
    body = F.expr(
        f"IF(count(bytes) > 0, array_join({sorted_text_sql}, ''), NULL) AS body"
    )
    return (
        chunks.groupBy(*FILE_KEY, "landed_at", *extra_columns)
        .agg(body)
        .select(*FILE_KEY, "landed_at", "body", *extra_columns)
    )


def with_fields(numbered_lines: DataFrame) -> DataFrame:
    """Add ``fields``: null if the line has malformed quotes, more fields than its header or no valid header."""
    return numbered_lines.withColumn("fields", split_fields("line")).withColumn(
        "fields",
        F.expr("CASE WHEN array_size(fields) <= array_size(header) THEN fields END"),
    )


def _header_search_sql(name: str) -> str:
    return f"int(array_position(header, {sql_string_literals([name])}) - 1)"


def header_index_sql(lines: DataFrame, name: str) -> str:
    """Return SQL for the zero-based index of the first occurrence of ``name`` in a line's header, or -1 if absent."""
    return (
        f"{name}_place"
        if f"{name}_place" in lines.columns
        else _header_search_sql(name)
    )


def with_text_columns(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``<name>_text`` for each name: the first matching column's value, or null if absent or a null marker.

    Each field is looked up once, in a separate projection. Inlining the lookup at every use
    makes the generated method too long for the JVM to compile.
    """
    field_exprs = [
        f"get(fields, {header_index_sql(lines, name)}) AS {name}_text" for name in names
    ]
    return lines.selectExpr("*", *field_exprs).withColumns(
        {f"{name}_text": parse_field(f"{name}_text") for name in names}
    )
