"""Normalise texts to templates by replacing numbers, names, units and gendered pronouns with typed slots.

"Ann walks her dog 5 km to York" and "Raj walks his dog forty two miles to New Delhi" have the same
template. Punctuation is ignored, and case is used only to detect names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import words as W

# Token kinds. A slot's kind id is also its placeholder value.
LITERAL, NUMBER, UNIT, PRONOUN, NAME = range(5)

# English number words, and common units of length, mass, volume, time, money and data.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre milligram
    gram kilogram ton tonne ounce pound milliliter liter millilitre litre pint quart gallon cup second minute hour day
    week month year dollar cent euro rupee degree byte""".split()
UNIT_SYMBOLS = """mm cm km inch inches foot feet ft mph mg kg oz lb lbs ml sec min hr hrs yen percent kb mb gb
    $ € £ ¥ %""".split()
UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]

# Gendered English pronouns, and common sentence-initial words that should not be classified as names.
PRONOUNS = "he him his himself she her hers herself".split()
SENTENCE_STARTERS = """a after all an and are as at because before both but by can did do does during each every for from given
    how if in is it its last next no now of on since so some that the their then there these they this those to today
    was we were what when where which while who why with yesterday you your""".split()

TOKEN_PATTERN = r"\pN+(?:[.,:/]\pN+)*|\pL[\pL\pM]*|[$€£¥%]"
CLAUSE_PUNCTUATION = ".!?:,;"


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _tokenize_words(words: pa.Array) -> W.Words:
    """Split each word into tokens. Most words are alphabetic once punctuation is trimmed, and skip the regex."""
    trimmed = pc.utf8_trim(words.cast(pa.string()), CLAUSE_PUNCTUATION)
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    tokenized = pc.replace_substring_regex(
        trimmed.filter(needs_regex), rf"({TOKEN_PATTERN})|[^\pL\pN$€£¥%]+", r"\1 "
    )
    return W.Words.of(pc.replace_with_mask(trimmed, needs_regex, tokenized))


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    """Classify each token independently of its context, so an item has the same slots wherever it is quoted."""

    def is_in(words: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(lowercased, pa.array(words)))

    is_number = _to_numpy_mask(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercased, 0, 1))
    ) | is_in(NUMBER_WORDS)
    is_name = (
        _to_numpy_mask(pc.utf8_is_title(tokens))
        & (pc.utf8_length(lowercased).to_numpy() > 1)
        & ~is_in(SENTENCE_STARTERS)
    )
    return np.select(
        [is_number, is_in(UNITS), is_in(PRONOUNS), is_name],
        [NUMBER, UNIT, PRONOUN, NAME],
    )


@dataclass(frozen=True)
class Templates:
    """Flattened tokens for a batch of texts, where text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``values`` holds the hash of each lowercased token, and ``kinds`` marks which tokens are slots. A slot
    may span several words, so token ``t`` maps to the original positions ``places[t]`` to ``places[t + 1]``.
    """

    bounds: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> tuple[Templates, Templates]:
        """Return the templates without slots, for case-insensitive verbatim matching, and the templates with slots."""
        words = W.Words.of(texts)
        distinct_words, word_ids = words.distinct()
        tokens = _tokenize_words(distinct_words)
        lowercased = pc.utf8_lower(tokens.values)
        counts = tokens.counts[word_ids]
        token_ids = W.concat_ranges(tokens.bounds[word_ids], counts)
        word_bounds = W.counts_to_bounds(counts)
        bounds = word_bounds[words.bounds]
        values = W.hash_strings(lowercased)[token_ids]
        kinds = _classify_tokens(tokens.values, lowercased).astype(np.uint8)[token_ids]
        verbatim = cls(
            bounds, values, np.zeros_like(kinds), np.arange(len(token_ids) + 1)
        )

        # Merge consecutive names or numbers into one slot, unless clause punctuation separates them.
        ends_clause = _to_numpy_mask(
            pc.not_equal(
                pc.utf8_rtrim(distinct_words, CLAUSE_PUNCTUATION), distinct_words
            )
        )
        is_start = np.ones(len(token_ids) + 1, bool)
        is_start[1:-1] = (kinds[1:] != kinds[:-1]) | (
            (kinds[1:] != NAME) & (kinds[1:] != NUMBER)
        )
        is_start[bounds] = is_start[word_bounds[1:][ends_clause[word_ids]]] = True
        offsets = np.flatnonzero(is_start)
        continuations = np.flatnonzero(~is_start)
        merged_values = values[offsets[:-1]]
        np.add.at(
            merged_values,
            np.searchsorted(offsets, continuations) - 1,
            W.mix64(values[continuations]),
        )
        return verbatim, cls(
            np.searchsorted(offsets, bounds),
            merged_values,
            kinds[offsets[:-1]],
            offsets,
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        """The ``values`` with each slot replaced by its placeholder."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)

    def windows(
        self, width: int, quoting: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every ``width``-token window in each text, using placeholders for slots.

        A window that is mostly slots would match unrelated texts. Its hashed span is therefore extended until
        it contains half a window of literals, or all the literals in the text, and the window is emitted once
        for each split between left and right context. Set ``quoting`` to also emit shorter contexts, for texts
        that may quote a text with fewer literals. A text with no literals produces no windows.
        """
        starts = W.window_starts(self.bounds, width)
        hashes = W.sliding_reduce(self.symbols, width)[starts]
        if not self.kinds.any():
            return starts, hashes
        target_literals = (width + 1) // 2
        literals_before = W.counts_to_bounds(self.kinds == LITERAL)
        is_sparse = (
            literals_before[width:] - literals_before[:-width] < target_literals
        )[starts]
        if not is_sparse.any():
            return starts, hashes

        results = [(starts[~is_sparse], hashes[~is_sparse])]
        starts = starts[is_sparse]
        text_idx = np.searchsorted(self.bounds, starts, side="right") - 1
        text_lo = literals_before[self.bounds[text_idx]]
        text_hi = literals_before[self.bounds[text_idx + 1]]
        max_literals = np.clip(text_hi - text_lo, 1, target_literals)
        min_literals = 1 if quoting else max_literals
        literal_positions = np.flatnonzero(self.kinds == LITERAL)
        hash_spans = W.make_span_hasher(self.symbols)
        for n_before in range(target_literals + 1):
            for n_after in range(target_literals + 1 - n_before):
                lo = literals_before[starts] - n_before
                hi = literals_before[starts + width] + n_after
                is_valid = (
                    (lo >= text_lo)
                    & (hi <= text_hi)
                    & (hi - lo >= min_literals)
                    & (hi - lo <= max_literals)
                )
                valid_starts = starts[is_valid]
                left = literal_positions[lo[is_valid]] if n_before else valid_starts
                right = (
                    literal_positions[hi[is_valid] - 1] + 1
                    if n_after
                    else valid_starts + width
                )
                results.append(
                    (
                        valid_starts,
                        W.combine(valid_starts - left, hash_spans(left, right)),
                    )
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def back_references(self) -> np.ndarray:
        """Return each slot's token distance to the previous slot with the same value in its text, or 0 (Baker, 1993).

        Pronouns are excluded, since one "her" may map to "him" and the next to "his".
        """
        slots = np.flatnonzero((self.kinds != LITERAL) & (self.kinds != PRONOUN))
        slot_keys = W.combine(
            np.searchsorted(self.bounds, slots, side="right"), self.values[slots]
        )
        order = np.argsort(slot_keys, kind="stable")
        slots, slot_keys = slots[order], slot_keys[order]
        distances = np.zeros(len(self.kinds), np.int32)
        distances[slots[1:]] = np.diff(slots) * (slot_keys[1:] == slot_keys[:-1])
        return distances
