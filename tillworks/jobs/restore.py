"""Restore archived and quarantined files to a folder, byte for byte, without reading the landing area."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame

from tillworks.jobs.intake import Intake
from tillworks.sources.landing import FILE_KEY
from tillworks.storage.files import get_arrow_fs_and_path, qualify_path
from tillworks.storage.tables import schema_of
from tillworks.storage.warehouse import Warehouse

FILE_COLUMNS = [*FILE_KEY, "dataset", "state"]
MAX_NAME_CHARS = 100


def _build_restore_path(uri: str, batch_no: int, dataset: str, state: str) -> str:
    """Build a path from the batch number, URI hash and sanitized file name, as names may be reused or unsafe."""
    safe_name = re.sub(r"[^A-Za-z0-9._-]", "_", uri.rpartition("/")[2])[
        -MAX_NAME_CHARS:
    ]
    return f"{state}/{dataset}/{batch_no}-{hashlib.sha256(uri.encode()).hexdigest()[:24]}-{safe_name}"


def _write_file(
    file_system: FileSystem, path: str, chunks: Iterable[pa.Buffer]
) -> tuple[int, str]:
    digest = hashlib.sha256()
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
        return stream.tell(), digest.hexdigest()


def restore_files(
    warehouse: Warehouse, output_dir: str, where: Column | str = "true"
) -> DataFrame:
    """Restore the files whose ledger record matches ``where``, and return a manifest.

    Files are streamed chunk by chunk, so they need not fit in memory. The manifest, also written to
    ``manifest`` under ``output_dir``, lists each restored file's relative ``path``, ``size_bytes`` and
    ``sha256``. All three are null for a file whose content could not be fetched.
    """
    intake, output_dir = Intake(warehouse), qualify_path(warehouse.spark, output_dir)
    chunks = intake.chunks_of(intake.ledger().filter(where))
    schema = f"{schema_of(chunks.select(FILE_COLUMNS))}, path string, size_bytes bigint, sha256 string"

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_fs_and_path(output_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch.select(FILE_COLUMNS).to_pylist(), batch["bytes"])
        )
        for (file_info, has_content), file_rows in groupby(
            rows, key=lambda row: (row[0], row[1].is_valid)
        ):
            path = size = digest = None
            if has_content:
                path = _build_restore_path(**file_info)
                size, digest = _write_file(
                    file_system,
                    f"{root}/{path}",
                    (chunk.as_buffer() for _, chunk in file_rows),
                )
            manifest_fields = {
                "path": (path, pa.string()),
                "size_bytes": (size, pa.int64()),
                "sha256": (digest, pa.string()),
            }
            columns = {
                name: pa.array([value], arrow_type)
                for name, (value, arrow_type) in manifest_fields.items()
            }
            yield pa.record_batch(
                {**{name: [value] for name, value in file_info.items()}, **columns}
            )

    sorted_chunks = chunks.repartition(*FILE_KEY).sortWithinPartitions(
        *FILE_KEY, "chunk_no"
    )
    sorted_chunks.select(*FILE_COLUMNS, "bytes").mapInArrow(
        restore_partition, schema
    ).write.parquet(f"{output_dir}/manifest")
    return warehouse.spark.read.schema(schema).parquet(f"{output_dir}/manifest")
