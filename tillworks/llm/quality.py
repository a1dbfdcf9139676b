"""Quality filters: reject documents that are too short, too repetitive or far from their language's distribution.

A language reference consists of two histograms fitted on the corpus: character classes and most frequent
words. Each document is compared with both using the Jensen-Shannon distance, which ranges from 0 to 1.
The first detects symbol noise and excessive capitals; the second detects keyword lists and gibberish.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.frames import checkpoint_to_storage
from tillworks.operators.joins import lookup_join

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other_letter",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)
BASE_SYMBOLS = "#*$%&|<>"
# Leading and trailing punctuation stripped when normalising words.
WORD_TRIM_CHARS = ".,;:!?\"'()[]«»“”„‘’¿¡…"
REPEAT_WINDOW = 8
NUM_COMMON_WORDS = 20
MIN_DOCUMENTS = 10
# Character class shares are quantised to this many steps to compute their medians.
SHARE_QUANTISATION_STEPS = 500
COUNT_SLICE_BYTES = 8 << 20
# Up to this many languages, all references are broadcast. Above it, only the established ones are.
MAX_BROADCAST_LANGUAGES = 200

ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    The histogram checks apply only to documents with at least ``min_chars_judged`` characters or
    ``min_words_judged`` words, respectively. Each threshold is relaxed by ``noise_allowance`` times the
    divergence expected from sampling noise. Characters within a word are not independent, so both
    checks use the word count as the sample size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.20
    min_chars_judged: int = 100
    min_words_judged: int = 50
    noise_allowance: float = 2.0

    def widened(self, threshold: float, n_bins: int, n_words: np.ndarray) -> np.ndarray:
        """Adjust a distance threshold for sampling noise, given the number of histogram bins and words."""
        expected_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
        return np.sqrt(threshold**2 + self.noise_allowance * expected_divergence)


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. The last entry of ``word_shares`` covers all other words."""

    lang: str
    established: bool
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def character_class(character: str) -> str:
    """Classify a character as one of ``CHARACTER_CLASSES``."""
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in "!?":
        return "exclamation"
    if character in BASE_SYMBOLS + "@\\/_{}":
        return "symbol"
    class_by_category = {
        "L": "other_letter",
        "M": "other_letter",
        "N": "digit",
        "P": "punctuation",
    }
    return {"Ll": "lower", "Lu": "upper"}.get(category) or class_by_category.get(
        category[0], "symbol"
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row's histogram from the reference; 1 for an all-zero row."""

    def entropy(shares: np.ndarray) -> np.ndarray:
        return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)

    totals = counts.sum(axis=1)
    shares = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def _histograms(bin_ids: np.ndarray, bounds: np.ndarray, n_bins: int) -> np.ndarray:
    n_rows = len(bounds) - 1
    return np.bincount(
        W.segment_ids(bounds) * n_bins + bin_ids, minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        str(W.utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), np.uint8)
    classes[counts > 0] = [
        CHARACTER_CLASSES.index(character_class(chr(code)))
        for code in np.flatnonzero(counts)
    ]
    return _histograms(
        classes.take(code_points),
        W.counts_to_bounds(pc.utf8_length(texts).to_numpy()),
        len(CHARACTER_CLASSES),
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, WORD_TRIM_CHARS))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts, and document counts for each character class and quantised share."""

    def make_batch(
        lang: str, feature: str, values: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        labels = {
            "lang": pa.repeat(lang, len(values)),
            "feature": pa.repeat(feature, len(values)),
        }
        return pa.record_batch(
            {
                **labels,
                "value": values.cast(pa.string()),
                "count": counts.astype(np.int64),
            }
        )

    for batch in batches:
        for lang, texts in W.group_by_label(batch["lang"], batch["text"]):
            for chunk in W.iter_slices(texts, COUNT_SLICE_BYTES):
                distinct_words, counts = pc.value_counts(
                    W.Words.of(texts[chunk]).values
                ).flatten()
                normalised = _normalise_words(distinct_words).dictionary_encode()
                counts = np.bincount(normalised.indices.to_numpy(), counts.to_numpy())
                is_word = pc.utf8_is_alpha(
                    pc.utf8_slice_codeunits(normalised.dictionary, 0, 1)
                )
                yield make_batch(lang, "word", normalised.dictionary, counts).filter(
                    is_word
                )
                yield make_batch(
                    lang, "all_words", pa.array([""]), counts.sum(keepdims=True)
                )
            class_counts = np.concatenate(
                [
                    _count_character_classes(texts[chunk])
                    for chunk in W.iter_slices(texts)
                ]
            )
            class_counts = class_counts[class_counts.any(axis=1)]
            quantised = np.rint(
                SHARE_QUANTISATION_STEPS
                * class_counts
                / class_counts.sum(axis=1, keepdims=True)
            ).astype(np.int64)
            for name, column in zip(CHARACTER_CLASSES, quantised.T, strict=True):
                values, counts = np.unique(column, return_counts=True)
                yield make_batch(lang, name, pa.array(values), counts)


def _build_reference(
    lang: str, established: bool, feature_counts: str
) -> LanguageReference:
    def weighted_median(counts: dict[str, int]) -> float:
        return np.quantile(
            [int(step) for step in counts],
            0.5,
            weights=list(counts.values()),
            method="inverted_cdf",
        )

    features = defaultdict(dict)
    for entry in json.loads(feature_counts):
        features[entry["feature"]][entry["value"]] = entry["count"]
    medians = np.array([weighted_median(features[name]) for name in CHARACTER_CLASSES])
    common_words = sorted(features["word"])
    counts = [features["word"][word] for word in common_words]
    total = features["all_words"][""]
    return LanguageReference(
        lang=lang,
        established=established,
        class_shares=medians / max(medians.sum(), 1),
        common_words=common_words,
        word_shares=np.array([*counts, total - sum(counts)]) / total,
    )


def _aggregate_language_features(
    docs: DataFrame, n_common_words: int, min_documents: int
) -> DataFrame:
    """Return ``words``, ``established`` and JSON ``feature_counts`` for each ``lang`` with at least one word."""
    counts = (
        docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(
            _count_features, "lang string, feature string, value string, count long"
        )
        .groupBy("lang", "feature", "value")
        .agg(F.sum("count").alias("count"))
    )
    # Only words are limited to the top N. Each task keeps its local top N before the shuffle by language.
    rank_window = Window.partitionBy(
        "lang", "feature", F.expr("IF(feature = 'word', '', value)")
    )
    rank = F.row_number().over(rank_window.orderBy(F.desc("count"), "value"))
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(
            F.expr("sum(count) FILTER (WHERE feature = 'all_words') AS words"),
            F.expr(
                f"sum(count) FILTER (WHERE feature = 'lower') >= {min_documents} AS established"
            ),
            F.expr(
                "to_json(collect_list(struct(feature, value, count))) AS feature_counts"
            ),
        )
        .filter("words > 0")
    )


def _collect_references(languages: DataFrame) -> list[LanguageReference]:
    rows = sorted(
        languages.collect(), key=lambda row: (not row.established, -row.words, row.lang)
    )
    return [
        _build_reference(row.lang, row.established, row.feature_counts) for row in rows
    ]


def fit_references(
    docs: DataFrame,
    n_common_words: int = NUM_COMMON_WORDS,
    min_documents: int = MIN_DOCUMENTS,
    max_languages: int | None = None,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` on all of its documents, in a single pass.

    Class shares are medians over documents, so they are robust to a minority of low-quality text. A
    language with at least ``min_documents`` is marked as established. Rows with no language or no words
    are ignored. If ``max_languages`` is set, only that many languages are returned, chosen by word count.
    """
    languages = _aggregate_language_features(docs, n_common_words, min_documents)
    if max_languages is not None:
        languages = languages.orderBy(F.desc("words"), "lang").limit(max_languages)
    return _collect_references(languages)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = W.window_starts(bounds, REPEAT_WINDOW)
    window_hashes = W.sliding_reduce(
        W.combine(W.segment_ids(bounds), word_ids), REPEAT_WINDOW
    )[starts]
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeat_starts = starts[
        pc.is_in(pa.array(window_hashes), duplicate_hashes).to_numpy(
            zero_copy_only=False
        )
    ]
    return W.segment_sums(
        W.intervals_to_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_ids)
        ),
        bounds,
    )


def _assess_batch(
    texts: pa.Array,
    langs: pa.Array,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> pa.Array:
    words = W.Words.of(texts)
    distinct_words, word_ids = words.distinct()
    n_repeated = _count_repeated_words(word_ids, words.bounds)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * words.counts
    )

    normalised = _normalise_words(distinct_words)
    class_counts = _count_character_classes(texts)
    has_min_chars = class_counts.sum(axis=1) >= rules.min_chars_judged
    has_min_words = words.counts >= rules.min_words_judged
    char_threshold = rules.widened(
        rules.max_char_distance, len(CHARACTER_CLASSES), words.counts
    )

    doc_langs = langs.to_numpy(zero_copy_only=False)
    best_lang = np.full(len(texts), None)
    best_ratio, best_char_dist, best_word_dist = np.full((3, len(texts)), np.inf)
    for reference in references:
        rows = (
            np.arange(len(texts))
            if reference.established
            else np.flatnonzero(doc_langs == reference.lang)
        )
        if len(rows) == 0:
            continue
        n_words = words.counts[rows]
        oov_bin = len(reference.common_words)
        ids = (
            word_ids
            if reference.established
            else word_ids[W.concat_ranges(words.bounds[rows], n_words)]
        )
        bins = (
            pc.index_in(normalised, pa.array(reference.common_words, normalised.type))
            .fill_null(oov_bin)
            .to_numpy()
        )
        char_dist = jensen_shannon_distance(class_counts[rows], reference.class_shares)
        word_dist = jensen_shannon_distance(
            _histograms(bins[ids], W.counts_to_bounds(n_words), oov_bin + 1),
            reference.word_shares,
        )
        word_threshold = rules.widened(rules.max_word_distance, oov_bin + 1, n_words)
        char_ratio = has_min_chars[rows] * char_dist / char_threshold[rows]
        ratio = np.maximum(char_ratio, has_min_words[rows] * word_dist / word_threshold)
        # Floor the ratio at 1 so that all passing references tie and the smallest word distance is reported.
        ratio = np.maximum(ratio, 1)
        is_better = (ratio < best_ratio[rows]) | (
            (ratio == best_ratio[rows]) & (word_dist < best_word_dist[rows])
        )
        rows = rows[is_better]
        best_lang[rows], best_ratio[rows] = reference.lang, ratio[is_better]
        best_char_dist[rows], best_word_dist[rows] = (
            char_dist[is_better],
            word_dist[is_better],
        )

    known_langs = pa.array(
        [None, *(reference.lang for reference in references)], langs.type
    )
    lacks_reference = ~pc.is_in(langs, known_langs).to_numpy(zero_copy_only=False)
    is_unscored = np.isinf(best_ratio) | (lacks_reference & (best_ratio > 1))
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return W.record(
        n_words=words.counts,
        word_chars=W.segment_sums(
            pc.utf8_length(distinct_words).to_numpy()[word_ids], words.bounds
        ),
        n_symbols=pa.array(
            [
                len(text) - len(text.translate(None, BASE_SYMBOLS.encode()))
                for text in text_bytes
            ],
            pa.int64(),
        ),
        n_dup_lines=pa.array(
            [_count_duplicate_lines(text) for text in text_bytes], pa.int64()
        ),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (is_unscored | (best_ratio <= 1)),
        reference_lang=pa.array(best_lang, pa.string(), mask=is_unscored),
        char_distance=pa.array(best_char_dist, mask=is_unscored),
        word_distance=pa.array(best_word_dist, mask=is_unscored),
    )


def _with_assessment(
    docs: DataFrame, references: Sequence[LanguageReference] | None, rules: QualityRules
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its quality assessment in ``verdict``.

    Every document is compared with every established language. Other references apply only to documents
    in their own language, so when there are too many to broadcast they are joined on ``lang`` instead.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("lang").cast("string"))
    feature_counts_col = F.lit(None).cast("string")
    if references is None:
        languages = checkpoint_to_storage(
            _aggregate_language_features(docs, NUM_COMMON_WORDS, MIN_DOCUMENTS)
        )
        if languages.count() > MAX_BROADCAST_LANGUAGES:
            rows = lookup_join(
                rows,
                languages.filter("NOT established").select("lang", "feature_counts"),
                "lang",
            )
            languages = languages.filter("established")
            feature_counts_col = F.col("feature_counts")
        references = _collect_references(languages)

    def assess_slice(texts: pa.Array, langs: pa.Array, counts: pa.Array) -> pa.Array:
        counts_by_lang = dict(
            zip(
                langs.filter(counts.is_valid()).to_pylist(),
                counts.drop_null().to_pylist(),
                strict=True,
            )
        )
        joined_references = [
            _build_reference(lang, False, feature_counts)
            for lang, feature_counts in counts_by_lang.items()
        ]
        return _assess_batch(texts, langs, [*references, *joined_references], rules)

    @F.arrow_udf(ASSESSMENT_SCHEMA)
    def assess_udf(texts: pa.Array, langs: pa.Array, counts: pa.Array) -> pa.Array:
        return W.map_slices(assess_slice, texts, langs, counts)

    return rows.select(
        "row",
        assess_udf(F.make_valid_utf8("row.text"), "lang", feature_counts_col).alias(
            "verdict"
        ),
    )


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a keep flag for each document (``doc_id``, ``text``, ``lang``).

    By default, a reference for every language is fitted on the corpus itself.

    The counts are ``n_words``, ``word_chars`` (characters in those words), ``n_symbols`` (characters in
    ``BASE_SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by an 8-gram that repeats within the text).

    ``base_failed`` flags too few words or too much repetition, so null and empty texts fail. Any other
    document is ``kept`` if both distances are within the thresholds for its own language or for any
    established language, so a null or incorrect ``lang`` is not penalised.

    ``reference_lang``, ``char_distance`` and ``word_distance`` describe the best match. They are null, and
    only the base rules apply, if there is no applicable reference, or if the document matches none and
    the supplied ``references`` do not include its ``lang``.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_assessment(
        docs.select("doc_id", "text", "lang"), references, rules
    ).select("row.doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``. Text is shuffled only if there are too many references to broadcast."""
    return (
        _with_assessment(docs, references, rules).filter("verdict.kept").select("row.*")
    )
