"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Items and documents are normalized to ``templates``, and their token windows are joined by hash, both verbatim
and with placeholders. Nearby matching windows are merged into a passage. A long passage is a leak if its
slots are filled consistently: the document repeats a value wherever the item does, and introduces a new
value wherever the item does. The verbatim part of a passage counts regardless of consistency.

A Bloom filter of benchmark windows drops nearly all non-matching windows during the scan, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.counters import BloomFilter
from tillworks.llm.frames import row_key, checkpoint_to_storage
from tillworks.llm.templates import Templates
from tillworks.operators.joins import lookup_join

TEMPLATE_SLICE_BYTES = 4 << 20
# The words on either side of a verbatim excerpt may match the item's slots by chance.
EDGE_WINDOWS = 2


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for detecting benchmark leaks.

    Texts are compared in windows of ``window`` tokens. A window that is mostly slots matches only together with
    its surrounding context. An item shorter than ``window`` is a single window, and items under ``min_item_tokens``
    are skipped as too common. A passage must cover ``min_tokens`` or ``min_item_share`` of its item, whichever is
    smaller. Verbatim windows always count. Altered windows count if the consistent fraction is at least
    ``min_consistency``, which allows for an item repeating a number by chance.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 12
    min_item_share: float = 0.6
    min_consistency: float = 0.5


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Extract the token windows of each ``text`` with its ``key``. ``slots`` holds each slot's back reference.

    ``offset`` is the window's offset in its template; ``position`` and ``end`` are word offsets in the text.
    """

    def build_batches(
        keys: pa.Array, templates: Templates, width: int, min_slots: int
    ) -> Iterator[pa.RecordBatch]:
        starts, hashes = templates.windows(width, quoting=bloom_filter is not None)
        if bloom_filter is not None:
            is_candidate = bloom_filter.may_contain(hashes)
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
        slots = np.flatnonzero(templates.kinds)
        first_slot = np.searchsorted(slots, starts)
        slot_count = np.searchsorted(slots, starts + width) - first_slot
        text_index = np.searchsorted(templates.bounds, starts, side="right") - 1
        references = templates.back_references()[
            slots[W.concat_ranges(first_slot, slot_count)]
        ]
        text_start = templates.places[templates.bounds[text_index]]
        columns = {
            "key": keys.take(text_index),
            "n_tokens": np.diff(templates.bounds)[text_index],
            "offset": starts - templates.bounds[text_index],
            "position": templates.places[starts] - text_start,
            "end": templates.places[starts + width] - text_start,
            "width": np.full(len(starts), width),
            "hash": hashes.view(np.int64),
            "slots": W.to_list_array(W.counts_to_bounds(slot_count), references),
        }
        yield pa.record_batch(columns).filter(slot_count >= min_slots)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in W.iter_slices(batch["text"], TEMPLATE_SLICE_BYTES):
                verbatim, templates = Templates.of(
                    batch["text"][row_slice].fill_null("")
                )
                for width in widths:
                    yield from build_batches(
                        batch["key"][row_slice], verbatim, width, min_slots=0
                    )
                    yield from build_batches(
                        batch["key"][row_slice], templates, width, min_slots=1
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    long_fields = ", ".join(
        f"{name} long"
        for name in ("n_tokens", "offset", "position", "end", "width", "hash")
    )
    schema = f"key {key_type}, {long_fields}, slots array<int>"
    return texts.select("key", F.make_valid_utf8("text").alias("text")).mapInArrow(
        scan_partition, schema
    )


def _extract_benchmark_windows(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the distinct benchmark windows, each with the ``first_item`` and ``last_item`` that contain it."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("key"))
    min_coverage = F.least(
        F.lit(rules.min_tokens), F.ceil(F.col("n_tokens") * rules.min_item_share)
    )
    return checkpoint_to_storage(
        _extract_windows(
            items, range(min(rules.min_item_tokens, rules.window), rules.window + 1)
        )
        .filter(F.col("width") == F.least("n_tokens", F.lit(rules.window)))
        .groupBy(
            "hash",
            "width",
            F.expr("slots AS item_slots"),
            F.expr("if(size(slots) > 0, offset, 0) AS offset"),
        )
        .agg(
            F.min("key").alias("first_item"),
            F.max("key").alias("last_item"),
            F.min(min_coverage).alias("needed"),
        )
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the document windows that match the benchmark, with ``altered`` and ``consistent`` flags.

    A verbatim match takes precedence when determining a window's extent and item ids.
    """
    benchmark_windows = _extract_benchmark_windows(benchmark, rules)
    widths = sorted(
        row.width for row in benchmark_windows.select("width").distinct().collect()
    )
    candidates = _extract_windows(
        docs.select(row_key(docs).alias("key"), "text"),
        widths,
        BloomFilter.of(benchmark_windows, "hash"),
    )
    candidates = checkpoint_to_storage(candidates.drop("n_tokens", "offset").distinct())

    # A value that is new in the item may already appear in the document before the item starts.
    slot_match_sql = "if(theirs > 0, ours = theirs, ours = 0 OR ours >= offset + width)"
    consistency_sql = f"NOT array_contains(zip_with(slots, item_slots, (ours, theirs) -> {slot_match_sql}), false)"
    agg_by_column = {
        "first_item": "min",
        "last_item": "max",
        "end": "max",
        "width": "max",
    }
    return (
        lookup_join(candidates, benchmark_windows, ["hash", "width"], "inner")
        .groupBy("key", "position")
        .agg(
            *(
                F.expr(
                    f"coalesce({agg}(`{name}`) FILTER (WHERE size(slots) = 0), {agg}(`{name}`))"
                ).alias(name)
                for name, agg in agg_by_column.items()
            ),
            F.min("needed").alias("needed"),
            F.expr("min(size(slots)) > 0 AS altered"),
            F.expr(f"bool_or({consistency_sql}) AS consistent"),
        )
    )


def _coverage(predicate: str, prev_end_col: str) -> Column:
    """Aggregate a passage's windows that satisfy ``predicate``. ``prev_end_col`` is the max end of preceding ones."""
    filter_sql = f"FILTER (WHERE {predicate})"
    # A slot counts as one token, regardless of how many words fill it.
    new_tokens = f"greatest(width - greatest({prev_end_col} - position, 0), int(`end` > {prev_end_col}))"
    unambiguous_ids = (
        f"collect_set(first_item) FILTER (WHERE {predicate} AND first_item = last_item)"
    )
    return F.struct(
        F.expr(f"sum({new_tokens}) {filter_sql} AS covered"),
        F.expr(f"min(needed) {filter_sql} AS needed"),
        F.expr(
            f"if(size({unambiguous_ids}) > 0, {unambiguous_ids}, collect_set(first_item) {filter_sql}) AS item_ids"
        ),
        F.expr(
            f"bool_and(altered) {filter_sql} OR count_if(altered AND {predicate}) > {EDGE_WINDOWS} AS altered"
        ),
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per contaminated document ``key``."""
    position_window = Window.partitionBy("key").orderBy("position")
    preceding_rows = position_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_passage = F.col("position") > F.col("reached") + rules.window
    passages = (
        _match_windows(docs, benchmark, rules)
        .select(
            "*",
            F.max("end").over(preceding_rows).alias("reached"),
            F.max(F.when(~F.col("altered"), F.col("end")))
            .over(preceding_rows)
            .alias("reached_verbatim"),
        )
        .withColumn("passage", F.count_if(starts_passage).over(position_window))
        .groupBy("key", "passage")
        .agg(
            _coverage("true", "reached").alias("whole"),
            _coverage("NOT altered", "reached_verbatim").alias("verbatim"),
            F.expr("avg(int(consistent)) FILTER (WHERE altered) AS consistency"),
        )
        .selectExpr(
            "key",
            f"if(consistency >= {rules.min_consistency}, whole, verbatim) AS counted",
        )
        .select("key", "counted.*")
    )
    return checkpoint_to_storage(
        passages.filter("covered >= needed")
        .groupBy("key")
        .agg(
            F.sum("covered").alias("n_leaked_tokens"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
            F.bool_or("altered").alias("altered"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag whether each document is ``contaminated`` by the benchmark (``item_id``, ``text``).

    ``n_leaked_tokens`` counts the leaked tokens and ``item_ids`` lists the matched items. If a leak matches
    several items ambiguously, the lowest id is reported. ``leak_kind`` is ``reparameterised`` if values
    within a leak were changed, ``verbatim`` if not, and null if there is no leak.
    Null or empty text on either side never matches, and duplicate rows get the same result.
    Long text is not truncated, other columns are ignored, and empty input produces no rows.
    """
    keys = docs.select(row_key(docs).alias("key"))
    return keys.join(_find_leaks(docs, benchmark, rules), "key", "left").selectExpr(
        "key.doc_id AS doc_id",
        "altered IS NOT NULL AS contaminated",
        "coalesce(n_leaked_tokens, 0) AS n_leaked_tokens",
        "coalesce(item_ids, array()) AS item_ids",
        "CASE altered WHEN true THEN 'reparameterised' WHEN false THEN 'verbatim' END AS leak_kind",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    leaks = _find_leaks(docs, benchmark, rules).select("key")
    return docs.join(leaks, row_key(docs) == leaks["key"], "left_anti")
