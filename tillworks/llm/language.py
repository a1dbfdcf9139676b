"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context in which it was observed, after an escape from each longer one. Escapes use method C
with exclusion, and the model is not updated during encoding, so a text's code length is exactly its
negative log probability. The predicted language is the one with the shortest code length.

An n-gram is a byte plus the ``depth`` preceding bytes, packed into one big-endian integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.frames import (
    select_key_and_text,
    select_document_result,
    row_key,
    checkpoint_to_storage,
)
from tillworks.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_ORDER = 6
COUNT_SLICE_BYTES = 4 << 20
# Number of cells (bytes x languages) scored per chunk.
CODING_CELLS = 1 << 19
# Maximum model size (distinct n-grams x languages) to send to every task.
BROADCAST_CELLS = 1 << 24


def _iter_byte_ngrams(
    texts: pa.Array, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the n-grams ending at each byte of the lowercased texts, with per-chunk text offsets.

    Each text is left-padded with spaces to form its initial context.
    """
    data, offsets = W.utf8_bytes(pc.utf8_lower(texts))
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    space_padding = int.from_bytes(b" " * (order + 1))
    for start in range(0, len(data), chunk_size):
        ngrams = byte_windows[start : start + chunk_size] & (256 ** (order + 1) - 1)
        for prefix_len in range(1, order + 1):
            positions = (
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1 - start
            )
            positions = positions[(positions >= 0) & (positions < len(ngrams))]
            ngrams[positions] = (
                ngrams[positions] % 256**prefix_len
                + space_padding
                - space_padding % 256**prefix_len
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


@dataclass(frozen=True)
class _TreeLevel:
    """Code length tables for one context tree depth, with one column per language.

    ``gram_bits`` is the total cost of an n-gram, including escapes, and ``escape_bits`` is the cost of
    escaping a context. Both end with a sentinel row of zeros for entries not seen in any language.
    """

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


def _code_lengths(levels: list[_TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return per-language code lengths for n-grams at the deepest level. The final backoff is a uniform 8 bits."""
    if not levels:
        return np.full((len(ngrams), 1), 8.0)
    *lower_levels, level = levels
    rows = level.grams.get_indexer(ngrams)
    bits = level.gram_bits.take(rows, axis=0)
    unseen = np.flatnonzero(rows < 0)
    escape_bits = level.escape_bits[level.contexts.get_indexer(ngrams[unseen] >> 8)]
    bits[unseen] = escape_bits + _code_lengths(
        lower_levels, ngrams[unseen] % 256 ** len(lower_levels)
    )
    return bits


def _build_next_level(
    shorter: list[_TreeLevel], nodes: pd.DataFrame, language_count: int
) -> _TreeLevel:
    node_ngrams = nodes["gram"].to_numpy()
    language_idx = nodes["language"].to_numpy()
    ngrams, ngram_idx = np.unique(node_ngrams, return_inverse=True)
    contexts, context_idx = np.unique(node_ngrams >> 8, return_inverse=True)
    probability = nodes["probability"].to_numpy()
    backoff_bits = _code_lengths(shorter, ngrams % 256 ** len(shorter)) + np.zeros(
        language_count
    )

    # After an escape, exclude the bytes seen in this context and renormalize the lower-order distribution.
    predicted_mass, excluded_mass = np.zeros((2, len(contexts) + 1, language_count))
    np.add.at(predicted_mass, (context_idx, language_idx), probability)
    np.add.at(
        excluded_mass,
        (context_idx, language_idx),
        np.exp2(-backoff_bits[ngram_idx, language_idx]),
    )
    escape_bits = np.log2(np.maximum(1 - excluded_mass, np.finfo(float).eps)) - np.log2(
        1 - predicted_mass
    )

    ngram_bits = np.zeros((len(ngrams) + 1, language_count))
    ngram_bits[:-1] = escape_bits[np.searchsorted(contexts, ngrams >> 8)] + backoff_bits
    ngram_bits[ngram_idx, language_idx] = -np.log2(probability)
    return _TreeLevel(pd.Index(ngrams), ngram_bits, pd.Index(contexts), escape_bits)


@dataclass(frozen=True)
class ContextTrees:
    """A fitted in-memory PPM model. ``languages`` is sorted alphabetically."""

    languages: list[str]
    levels: list[_TreeLevel]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each non-null text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.languages)))
        for ngrams, offsets in _iter_byte_ngrams(
            texts, len(self.levels) - 1, CODING_CELLS // len(self.languages)
        ):
            non_empty = np.flatnonzero(np.diff(offsets))
            lengths[non_empty] += np.add.reduceat(
                _code_lengths(self.levels, ngrams), offsets[non_empty]
            )
        return lengths


@dataclass(frozen=True)
class DistributedContextTrees:
    """A PPM model too large to broadcast, stored as a ``terms`` DataFrame and applied with a join.

    A byte's cost in a ``lang`` is the sum of the ``bits`` of its n-grams and contexts at every ``depth``. A
    context's term is its escape cost; an n-gram's term cancels that escape and the lower-order n-gram's cost.
    A ``node`` is either an n-gram or the bitwise complement of a context.
    """

    order: int
    terms: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, order: int) -> DistributedContextTrees:
        """Build the model from the ``probability`` of each ``gram`` per ``lang`` and ``depth``."""
        suffixes = nodes.selectExpr(
            "lang", "depth + 1 AS depth", "gram AS suffix", "probability AS shorter"
        )
        ordered_window = Window.partitionBy(
            "lang", "depth", F.shiftright("gram", 8)
        ).orderBy("gram")
        context_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining_mass = F.greatest(
            1 - F.sum("shorter").over(context_window), F.lit(float(np.finfo(float).eps))
        )
        costs = (
            nodes.withColumn("suffix", F.expr("gram % shiftleft(1L, 8 * depth)"))
            .join(suffixes, ["lang", "depth", "suffix"], "left")
            .fillna({"shorter": 1 / 256})
            .withColumn(
                "escape_bits",
                F.log2(remaining_mass)
                - F.log2(1 - F.sum("probability").over(context_window)),
            )
        )
        ngrams = costs.selectExpr(
            "lang",
            "depth",
            "gram AS node",
            "log2(shorter / probability) - escape_bits AS bits",
        )
        contexts = costs.selectExpr(
            "lang", "depth", "~shiftright(gram, 8)", "escape_bits + if(depth = 0, 8, 0)"
        )
        return cls(order, checkpoint_to_storage(ngrams.union(contexts.distinct())))

    def code_lengths(self, texts: DataFrame) -> DataFrame:
        """Return the code length (``bits``) of each non-empty ``text`` per ``lang``. ``key`` must be unique."""
        order = self.order

        def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ngrams, offsets in _iter_byte_ngrams(
                    batch["text"].fill_null(""), order, CODING_CELLS
                ):
                    rows = np.tile(W.segment_ids(offsets), 2)
                    for depth in range(order + 1):
                        suffixes = ngrams % 256 ** (depth + 1)
                        nodes = pa.table(
                            {
                                "row": rows,
                                "node": np.concatenate([suffixes, ~(suffixes >> 8)]),
                            }
                        )
                        for chunk in (
                            nodes.group_by(["row", "node"])
                            .aggregate([([], "count_all")])
                            .to_batches()
                        ):
                            labels = {
                                "key": batch["key"].take(chunk["row"]),
                                "depth": np.full(len(chunk), depth, "i4"),
                            }
                            yield pa.record_batch(
                                {
                                    **labels,
                                    "node": chunk["node"],
                                    "count": chunk["count_all"],
                                }
                            )

        schema = f"key {texts.schema['key'].dataType.simpleString()}, depth int, node long, count long"
        # Sum as decimals so the result is independent of row order and ties between languages are exact.
        return (
            lookup_join(
                texts.mapInArrow(count_nodes, schema),
                self.terms,
                ["depth", "node"],
                "inner",
            )
            .groupBy("key", "lang")
            .agg(F.expr("double(sum(CAST(count * bits AS decimal(28, 12)))) AS bits"))
        )


def fit_context_trees(
    labelled_docs: DataFrame,
    order: int = 3,
    min_share: float = 0.0,
    max_cells: int | None = None,
) -> ContextTrees | DistributedContextTrees:
    """Fit a PPM model on the full ``text`` of every row with a ``lang``, using contexts of up to ``order`` bytes.

    All n-grams are kept by default. Models larger than ``BROADCAST_CELLS`` stay in a DataFrame and produce
    the same code lengths.

    For a smaller model, set ``min_share`` to prune n-grams below that fraction of their language's bytes;
    pruned counts are assigned to the context's escape. If ``max_cells`` is set, raises ``ValueError`` when
    the model size (distinct n-grams x languages) exceeds it.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in W.group_by_label(batch["lang"], batch["text"]):
                for ngrams, _ in _iter_byte_ngrams(texts, order, COUNT_SLICE_BYTES):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    ngram_counts = checkpoint_to_storage(
        labelled_docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy("lang", "depth", F.expr("gram % shiftleft(256L, 8 * depth) AS gram"))
        .agg(F.sum("count").alias("count"))
    )
    bytes_per_lang = (
        ngram_counts.where("depth = 0")
        .groupBy("lang")
        .agg(F.sum("count").alias("bytes"))
    )
    # In method C, the escape count is the number of distinct bytes seen in the context (at most 256).
    nodes = checkpoint_to_storage(
        ngram_counts.groupBy("lang", "depth", F.shiftright("gram", 8))
        .agg(
            F.expr("collect_list(struct(gram, count)) AS children"),
            F.expr("sum(count) + count(*) AS total"),
        )
        .join(bytes_per_lang, "lang")
        .select("lang", "depth", "total", "bytes", F.inline("children"))
        .where(F.col("count") >= F.col("bytes") * min_share)
        .selectExpr("lang", "depth", "gram", "count / total AS probability")
    )
    cells = nodes.selectExpr(
        "count(DISTINCT depth, gram) * count(DISTINCT lang)"
    ).first()[0]
    if max_cells is not None and cells > max_cells:
        raise ValueError(
            f"The trees need {cells} cells, more than {max_cells}: raise min_share or lower the order"
        )
    if cells > BROADCAST_CELLS:
        return DistributedContextTrees.of(nodes, order)

    nodes_pdf = nodes.toArrow().to_pandas().sort_values(["lang", "gram"])
    nodes_pdf["language"], languages = pd.factorize(nodes_pdf["lang"])
    levels = []
    for depth in range(order + 1):
        levels.append(
            _build_next_level(
                levels, nodes_pdf[nodes_pdf["depth"] == depth], len(languages)
            )
        )
    return ContextTrees(list(languages), levels)


def _identify_by_join(docs: DataFrame, trees: DistributedContextTrees) -> DataFrame:
    texts = (
        select_key_and_text(docs)
        .where(F.col("text").rlike(r"\p{L}"))
        .dropDuplicates(["key"])
    )
    rankings = (
        trees.code_lengths(texts)
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list((bits, lang))) AS codes"))
    )
    byte_counts = docs.select(
        row_key(docs).alias("key"),
        F.octet_length(F.make_valid_utf8("text")).alias("bytes"),
    )
    return lookup_join(byte_counts, checkpoint_to_storage(rankings), "key").selectExpr(
        "key.doc_id AS doc_id",
        f"coalesce(codes[0].lang, '{UNDETERMINED}') AS lang_pred",
        "coalesce(1 / aggregate(codes, 0D, (odds, code) -> odds + pow(2, codes[0].bits - code.bits)), 0) AS score",
        "codes[0].bits / greatest(bytes, 1) AS bits_per_byte",
    )


def identify_languages(
    docs: DataFrame, trees: ContextTrees | DistributedContextTrees
) -> DataFrame:
    """Predict each document's language from its text, returning ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the predicted language's posterior probability under a uniform prior. Ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with score 0 and null ``bits_per_byte``.
    Every row is scored in full, including duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if isinstance(trees, DistributedContextTrees):
        return _identify_by_join(docs, trees)
    labels = pa.array(trees.languages or [UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        bits = (
            trees.code_lengths(texts) if trees.languages else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(trees.languages)
        return W.record(
            lang_pred=pc.if_else(
                is_scorable, labels.take(bits.argmin(axis=1)), UNDETERMINED
            ),
            score=is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~is_scorable,
            ),
        )

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify_udf(texts: pa.Array) -> pa.Array:
        return W.map_slices(predict, texts)

    return select_document_result(docs, identify_udf(F.make_valid_utf8("text")))
