"""Store a corpus as raw token ids for sequential streaming or constant-time lookup by document id.

A store is a directory containing:

* ``shards/<name>.ids``: raw little-endian token ids for a range of documents, sorted by ascending ``doc_id``;
* ``shards/<name>.index``: a zip archive of NumPy arrays. A minimal perfect hash (``bits``, ``level_sizes``)
  maps each document key to an entry in ``slots``, which holds its fingerprint, token offset and token count;
* ``shards/<name>.keys``: the document keys in storage order, used to enumerate the documents;
* ``manifest``: a Parquet table listing the shards in order.

A key is a ``doc_id`` and its zero-based occurrence number within the shard. Each task attempt writes
uniquely named files, and only successful attempts are recorded in the manifest, which Spark commits
last. Executor failures and task retries therefore leave orphaned files at worst.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.llm import words as W
from tillworks.llm.bits import BitVector
from tillworks.llm.encoding import Encoder, Vocabulary
from tillworks.llm.frames import releasing_shuffles
from tillworks.llm.perfect_hash import PerfectHash
from tillworks.storage.files import get_arrow_fs_and_path, qualify_path

SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("offset", "<i8"), ("count", "<i8")])
# Rows with a null doc_id sort last and are keyed as id 0, with occurrence numbers starting at this offset.
NULL_ID_OCCURRENCE_OFFSET = 1 << 62
ENCODING_SLICE_BYTES = 4 << 20
READ_BATCH_TOKENS = 1 << 21

SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "name": pa.string(),
        "id_type": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Fingerprint each key. First occurrences never collide, so a missing id is not mistaken for a stored one."""
    return W.combine(keys[:, 1], W.mix64(keys[:, 0].astype(np.uint64)))


def _build_index_keys(doc_ids: pa.Array) -> np.ndarray:
    ids = doc_ids.fill_null(0).to_numpy()
    null_offsets = NULL_ID_OCCURRENCE_OFFSET * doc_ids.is_null().to_numpy(
        zero_copy_only=False
    )
    return np.column_stack(
        [ids, null_offsets + pd.Series(ids).groupby([ids, null_offsets]).cumcount()]
    )


def _write_index(
    fs: FileSystem, path_prefix: str, keys: np.ndarray, token_counts: np.ndarray
) -> None:
    perfect_hash = PerfectHash.of(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots[perfect_hash.slots(keys)] = np.rec.fromarrays(
        [_fingerprints(keys), W.counts_to_bounds(token_counts)[:-1], token_counts],
        SLOT_DTYPE,
    )
    index_buffer = io.BytesIO()
    np.savez(
        index_buffer,
        bits=perfect_hash.bits.words,
        level_sizes=perfect_hash.level_sizes,
        slots=slots,
    )
    for suffix, content in (
        (".index", index_buffer.getvalue()),
        (".keys", keys.astype("<i8").tobytes()),
    ):
        with fs.open_output_stream(path_prefix + suffix) as file:
            file.write(content)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    store_path: str,
    encoder: Encoder,
    shard_tokens: int,
) -> Iterator[dict]:
    """Encode a sorted partition into shards of about ``shard_tokens`` tokens and yield their manifest entries."""
    fs, root = get_arrow_fs_and_path(store_path)
    slice_bytes = min(ENCODING_SLICE_BYTES, shard_tokens)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in W.iter_slices(batch["text"], slice_bytes)
    )
    for shard_number, first_chunk in enumerate(chunks):
        partition_id = TaskContext.get().partitionId()
        shard_name = f"{partition_id:06}-{shard_number:04}-{uuid.uuid4().hex}"
        doc_ids, token_counts = [], []
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/shards/{shard_name}.ids") as ids_file:
            for chunk in chain([first_chunk], chunks):
                token_ids, chunk_token_counts = encoder.encode(
                    chunk["text"].fill_null("")
                )
                ids_file.write(token_ids)
                doc_ids += chunk["doc_id"].to_pylist()
                token_counts.append(chunk_token_counts)
                if ids_file.tell() >= shard_tokens * encoder.id_type.itemsize:
                    break
        token_counts = np.concatenate(token_counts)
        _write_index(
            fs,
            f"{root}/shards/{shard_name}",
            _build_index_keys(pa.array(doc_ids, pa.int64())),
            token_counts,
        )
        yield {
            "part": partition_id,
            "number": shard_number,
            "name": shard_name,
            "id_type": encoder.id_type.str,
            "n_documents": len(token_counts),
            "n_tokens": int(token_counts.sum()),
            "last_doc_id": next(
                (doc_id for doc_id in reversed(doc_ids) if doc_id is not None), None
            ),
        }


def write_token_store(
    docs: DataFrame,
    store_path: str,
    vocabulary: Vocabulary,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document in full into a new store. Executors must be able to access the path through PyArrow.

    ``doc_id`` must be an integer. A null or empty text is encoded as just the end token. Rows with duplicate
    ids are all written, ordered by text hash, and null ids sort last. Empty input produces a store with no
    shards, and other columns are ignored. The texts are shuffled once, to range-partition them by id.
    """
    store_path = qualify_path(docs.sparkSession, store_path)
    # Worker processes cache broadcast values between tasks, so tasks can reuse an encoder and its cached state.
    encoder_pool = docs.sparkSession.sparkContext.broadcast([])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (
            encoder_pool.value.pop() if encoder_pool.value else Encoder(vocabulary)
        )
        manifest_entries = list(
            _write_shards(batches, store_path, encoder, shard_tokens)
        )
        encoder_pool.value.append(encoder)
        yield pa.RecordBatch.from_pylist(manifest_entries, SHARD_SCHEMA)

    # The order of identical rows is irrelevant, so break ties by source partition id to reduce skew from duplicates.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    shards = (
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, from_arrow_schema(SHARD_SCHEMA))
    )
    # This unpartitioned window runs in a single task, but only processes one small row per shard.
    preceding_window = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with releasing_shuffles(docs.sparkSession):
        shards.withColumn(
            "start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
        ).write.parquet(f"{store_path}/manifest")


class Shard:
    """Reader for the shard described by a manifest entry. Holds the shard's index in memory."""

    def __init__(self, store_path: str, entry: Mapping) -> None:
        self._files, root = get_arrow_fs_and_path(store_path)
        self._stem = f"{root}/shards/{entry['name']}"
        self._id_type = np.dtype(entry["id_type"])
        index = np.load(io.BytesIO(self._read(".index")))
        self._function = PerfectHash(BitVector(index["bits"]), index["level_sizes"])
        self._slots = index["slots"]

    def _read(self, suffix: str, offset: int = 0, size: int | None = None) -> bytes:
        with self._files.open_input_file(self._stem + suffix) as file:
            return file.read_at(file.size() if size is None else size, offset)

    def keys(self) -> np.ndarray:
        """Return the document keys in storage order."""
        return np.frombuffer(self._read(".keys"), "<i8").reshape(-1, 2)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys and return a found mask and their index slots, which are valid only where found."""
        slot_indices = self._function.slots(keys)
        slots = self._slots[slot_indices]
        return (slot_indices >= 0) & (
            slots["fingerprint"] == _fingerprints(keys)
        ), slots

    def ids(self, offset: int, count: int) -> np.ndarray:
        """Fetch ``count`` token ids starting at ``offset`` in a single read."""
        itemsize = self._id_type.itemsize
        return np.frombuffer(
            self._read(".ids", int(offset) * itemsize, int(count) * itemsize),
            self._id_type,
            int(count),
        )


class TokenStore:
    """Random-access document reader that needs no Spark. A lookup costs one read once the shard's index is loaded."""

    def __init__(self, store_path: str) -> None:
        store_path = (
            store_path if ":/" in store_path else f"file:{os.path.abspath(store_path)}"
        )
        fs, root = get_arrow_fs_and_path(store_path)
        manifest = (
            pq.read_table(f"{root}/manifest", filesystem=fs)
            .drop_null()
            .sort_by("start")
        )
        self._folder = store_path
        self._entries = manifest.to_pylist()
        self._shards = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids, including the end token, of the first document with ``doc_id``, or None if absent."""
        shard_number = bisect_left(
            self._entries, doc_id, key=lambda entry: entry["last_doc_id"]
        )
        if shard_number == len(self._entries):
            return None
        if shard_number not in self._shards:
            self._shards[shard_number] = Shard(
                self._folder, self._entries[shard_number]
            )
        (found,), (slot,) = self._shards[shard_number].find(np.array([[doc_id, 0]]))
        return (
            self._shards[shard_number].ids(slot["offset"], slot["count"])
            if found
            else None
        )


def _read_shard(store_path: str, entry: Mapping) -> Iterator[pa.RecordBatch]:
    shard = Shard(store_path, entry)
    keys = shard.keys()
    found, slots = shard.find(keys)
    if not found.all():
        raise OSError(f"The index of shard {entry['name']} does not match its keys")
    for row_indices in np.split(
        np.arange(len(keys)),
        np.flatnonzero(np.diff(slots["offset"] // READ_BATCH_TOKENS)) + 1,
    ):
        offsets = slots["offset"][row_indices]
        token_counts = slots["count"][row_indices]
        token_ids = shard.ids(offsets[0], token_counts.sum()).astype("<i4")
        bounds = np.append(offsets - offsets[0], len(token_ids))
        columns = {
            "doc_id": pa.array(
                keys[row_indices, 0],
                mask=keys[row_indices, 1] >= NULL_ID_OCCURRENCE_OFFSET,
            ),
            "start": entry["start"] + offsets,
            "n_tokens": token_counts,
            "ids_crc32": pa.array(
                [zlib.crc32(token_ids[start:end]) for start, end in pairwise(bounds)],
                pa.int64(),
            ),
            "ids": W.to_list_array(bounds, token_ids),
        }
        yield pa.record_batch(columns)


def read_token_store(
    spark: SparkSession, store_path: str, with_ids: bool = True
) -> DataFrame:
    """Read all documents in a store through the shard indexes, using one task per shard.

    Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids_crc32`` (the checksum
    of the token ids as little-endian 32-bit integers), plus ``ids`` if ``with_ids`` is true.
    """
    store_path = qualify_path(spark, store_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from (
                doc_batch if with_ids else doc_batch.drop_columns("ids")
                for doc_batch in _read_shard(store_path, entry)
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    manifest = spark.read.parquet(f"{store_path}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_partition, schema
    )
