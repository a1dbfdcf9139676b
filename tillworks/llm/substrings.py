"""Exact substring deduplication: remove long repeated word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so the data is sharded
by content. The *anchor* (minimizer) of a window of words is its n-gram with the lowest hash. Identical
windows have the same anchor and adjacent windows usually share one, so a document splits into overlapping
*passages*, one per anchor, and each passage only needs to be checked against its anchor's shard.

1. Count the anchors. A passage with a unique anchor cannot be a duplicate, so it is not shuffled.
2. Extract and deduplicate the remaining passages. A hot anchor, one with very many distinct passages,
   would skew its shard, so each of its windows becomes a separate passage anchored by its own hash.
3. Index each shard and stream its passages through the index. Where a matching statistic reaches the
   window length, join the interval back to every document that contains the passage.

Hashes are used only for partitioning. Duplicates are detected by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.fm_index import END_SYMBOL, FmIndex
from tillworks.llm.frames import digest, select_key_and_text, checkpoint_to_storage
from tillworks.operators.joins import lookup_join

INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect results.

    An anchor is an n-gram of ``anchor_words`` words. It is treated as a hot key if it has more than about
    ``crowd`` distinct passages. A shard is filled with whole anchor groups until it has ``shard_bytes`` of text.
    """

    anchor_words: int = 10
    crowd: int = 2000
    shard_bytes: int = 2 << 20


@dataclass(frozen=True)
class _Passages:
    """Runs of consecutive windows that share an anchor. ``first`` is a word offset into the concatenated texts."""

    text_no: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray
    window_hashes: np.ndarray

    @classmethod
    def of(cls, words: W.Words, window: int, anchor_words: int) -> _Passages:
        ngram_hashes = W.sliding_reduce(
            W.hash_strings(words.values), min(anchor_words, window)
        )
        ngrams_per_window = window - min(anchor_words, window) + 1
        starts = W.window_starts(words.bounds, window)
        # Pack the position into the low 32 bits of each hash so that the sliding minimum also gives the argmin.
        packed = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchor_positions = W.sliding_reduce(packed, ngrams_per_window, np.minimum)[
            starts
        ].astype(np.uint32)
        anchors = ngram_hashes[anchor_positions]

        # The anchor never changes in periodic text, so runs are also split every ``ngrams_per_window`` windows.
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
        run_bounds = np.append(np.flatnonzero(is_run_start), len(starts))
        passage_bounds = np.append(
            np.flatnonzero(
                W.concat_ranges(0, np.diff(run_bounds)) % ngrams_per_window == 0
            ),
            len(starts),
        )
        first_windows = passage_bounds[:-1]
        last_windows = passage_bounds[1:] - 1
        return cls(
            text_no=np.searchsorted(words.bounds, starts[first_windows], side="right")
            - 1,
            first=starts[first_windows],
            windows=np.diff(passage_bounds),
            anchor=anchors[first_windows],
            anchor_recurs=anchor_positions[first_windows]
            != anchor_positions[last_windows],
            window_hashes=W.sliding_reduce(ngram_hashes, ngrams_per_window),
        )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, W.Words]]:
    for batch in batches:
        for rows in W.iter_slices(batch["text"]):
            yield batch[rows], W.Words.of(batch["text"][rows].fill_null(""))


def _find_repeated_anchors(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each document's repeated anchors by ``key_hash``: hot anchors in ``crowded``, the rest in ``whole``."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_word_batches(batches):
            passages = _Passages.of(words, window, sharding.anchor_words)
            fingerprints = W.combine(
                passages.window_hashes[passages.first],
                passages.window_hashes[passages.first + passages.windows - 1],
            )
            columns = {
                "key_hash": batch["key_hash"].take(passages.text_no),
                "anchor": passages.anchor.view(np.int64),
                "places": 1 + passages.anchor_recurs.astype(np.int8),
                "wording": fingerprints.astype(np.int16),
            }
            yield pa.record_batch(columns)

    schema = "key_hash long, anchor long, places byte, wording short"
    anchors = checkpoint_to_storage(
        texts.select("key_hash", "text").mapInArrow(extract_anchors, schema)
    )
    repeated_anchors = checkpoint_to_storage(
        anchors.groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            F.approx_count_distinct("wording", 0.3).alias("wordings"),
        )
        .filter("places > 1")
        .select("anchor", (F.col("wordings") > sharding.crowd).alias("is_crowded"))
    )
    return checkpoint_to_storage(
        lookup_join(
            anchors.select("key_hash", "anchor"), repeated_anchors, "anchor", "inner"
        )
        .groupBy("key_hash")
        .agg(
            F.expr("collect_set(anchor) FILTER (WHERE NOT is_crowded) AS whole"),
            F.expr("collect_set(anchor) FILTER (WHERE is_crowded) AS crowded"),
        )
    )


def _extract_candidate_passages(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each candidate duplicate ``passage`` with its document ``key``, word ``offset`` and ``anchor``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_word_batches(batches):
            passages = _Passages.of(words, window, sharding.anchor_words)
            anchors = pa.array(passages.anchor.view(np.int64))
            regular_idx, hot_idx = (
                np.flatnonzero(pc.is_in(anchors, batch[name].flatten()))
                for name in ("whole", "crowded")
            )
            hot_starts = W.concat_ranges(
                passages.first[hot_idx], passages.windows[hot_idx]
            )
            starts = np.concatenate([passages.first[regular_idx], hot_starts])
            sizes = np.concatenate(
                [
                    passages.windows[regular_idx] + window - 1,
                    np.full(len(hot_starts), window),
                ]
            )
            shard_keys = np.concatenate(
                [passages.anchor[regular_idx], passages.window_hashes[hot_starts]]
            ).view(np.int64)
            chunk_size = max(W.SLICE_BYTES // window // 4, 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(starts), chunk_size)
            ):
                text_idx = (
                    np.searchsorted(words.bounds, starts[chunk], side="right") - 1
                )
                passage_words = W.Words(
                    words.values.take(W.concat_ranges(starts[chunk], sizes[chunk])),
                    W.counts_to_bounds(sizes[chunk]),
                )
                columns = {
                    "key": batch["key"].take(text_idx),
                    "offset": starts[chunk] - words.bounds[text_idx],
                    "anchor": shard_keys[chunk],
                    "passage": passage_words.joined(),
                }
                yield pa.record_batch(columns)

    schema = f"key {texts.schema['key'].dataType.simpleString()}, offset long, anchor long, passage string"
    return checkpoint_to_storage(
        texts.join(
            _find_repeated_anchors(texts, window, sharding), "key_hash"
        ).mapInArrow(extract_passages, schema)
    )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor into shards, without splitting an anchor across shards."""
    buffer = []
    for batch in batches:
        for rows in W.iter_slices(batch["passage"], max(shard_bytes // 4, 1)):
            buffer.append(batch[rows])
            if sum(chunk["passage"].nbytes for chunk in buffer) >= shard_bytes:
                merged = pa.concat_batches(buffer)
                anchors = merged["anchor"].to_numpy()
                last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
                buffer = [merged[last_anchor_start:]]
                if last_anchor_start:
                    yield merged[:last_anchor_start]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _mask_to_intervals(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a word mask to the maximal intervals of masked words in each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    interval_bounds = np.searchsorted(starts, bounds)
    text_offsets = bounds[W.segment_ids(interval_bounds)]
    return W.to_list_array(
        interval_bounds, W.record(start=starts - text_offsets, end=ends - text_offsets)
    )


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = W.Words.of(shard["passage"])
    symbols = words.distinct()[1] + 1
    # Every passage matches itself, so a repeat needs two matches. Indexing duplicates twice covers any copy count.
    text = np.insert(symbols, words.bounds[1:], END_SYMBOL)
    is_duplicate = np.repeat(shard["copies"].to_numpy() > 1, words.counts + 1)
    lengths = FmIndex(np.concatenate([text, text[is_duplicate]])).matching_statistics(
        symbols, words.bounds, min_count=2
    )
    starts = np.flatnonzero(lengths >= window)
    repeat_mask = W.intervals_to_mask(starts, starts + lengths[starts], len(symbols))
    return pa.record_batch(
        {
            "digest": shard["digest"],
            "intervals": _mask_to_intervals(repeat_mask, words.bounds),
        }
    )


def _find_repeated_intervals(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the possibly overlapping ``repeats`` intervals by document ``key``, omitting documents with none."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_shard(shard, window)
            for shard in _shards(batches, sharding.shard_bytes)
        )

    passages = _extract_candidate_passages(texts, window, sharding)
    matches = checkpoint_to_storage(
        passages.groupBy("anchor", "passage")
        .agg(F.count("*").alias("copies"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("digest", digest("passage"))
        .mapInArrow(search_shards, f"digest binary, intervals {INTERVALS_SCHEMA}")
        .select("digest", F.inline("intervals"))
    )
    return checkpoint_to_storage(
        lookup_join(
            passages.select("key", "offset", digest("passage").alias("digest")),
            matches,
            "digest",
            "inner",
        )
        .groupBy("key")
        .agg(
            F.expr(
                "collect_set(struct(offset + start AS start, offset + end AS end)) AS repeats"
            )
        )
    )


def _remove_intervals(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = W.Words.of(texts)
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts, ends = (
        text_offsets + endpoints.to_numpy() for endpoints in repeats.flatten().flatten()
    )
    repeat_mask = W.intervals_to_mask(starts, ends, len(words.values))
    remaining_words = W.Words(
        words.values.filter(~repeat_mask),
        W.counts_to_bounds(~repeat_mask)[words.bounds],
    )
    return W.record(
        n_words=words.counts,
        n_removed=words.counts - remaining_words.counts,
        intervals=_mask_to_intervals(repeat_mask, words.bounds),
        text=remaining_words.joined(),
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and words are compared exactly. For each
    document, returns ``n_words``, ``n_removed``, the maximal ``intervals`` of removed words (zero-based, ``end``
    exclusive) and the remaining ``text``, joined with single spaces. Duplicate rows count as separate
    occurrences. A null or empty text has no words, and a text shorter than the window keeps all its words.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    texts = select_key_and_text(docs)
    repeats = _find_repeated_intervals(
        texts.withColumn("key_hash", F.xxhash64("key")), window, sharding
    )

    @F.arrow_udf(
        f"n_words long, n_removed long, intervals {INTERVALS_SCHEMA}, text string"
    )
    def remove_repeats_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return W.map_slices(_remove_intervals, texts, repeats)

    cleaned = texts.join(repeats, "key", "left").select(
        "key.doc_id", remove_repeats_udf("text", "repeats").alias("cleaned")
    )
    return cleaned.select("doc_id", "cleaned.*")
