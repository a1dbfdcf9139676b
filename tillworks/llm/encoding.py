"""Encode batches of text into token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillworks.llm import words as W

# Batch size for encoding uncached words. They are joined by a control character whose id marks word boundaries.
WORDS_PER_CALL = 256
SEPARATOR = "\x01"
# An encoder's word cache is cleared once it exceeds this many entries.
REMEMBERED_WORDS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``word_by_word`` only if the tokenizer drops whitespace and no token spans it. Each distinct
    word is then encoded once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        word_by_word: bool = False,
        directory: str | None = None,
    ) -> Vocabulary:
        """Load a file from ``directory`` (default ``$TOKENIZER_DIR``). Executors get its content, not its path."""
        return cls(
            (Path(directory or os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8"),
            end_id,
            word_by_word,
        )


class Encoder:
    """A tokenizer with a word cache. ``id_type`` is uint16 if every token id fits, otherwise uint32."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._divider = self._whole([SEPARATOR])[0]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the concatenated ids and per-text counts."""
        ids, counts = (
            self._by_words(texts)
            if self._vocabulary.word_by_word
            else self._whole(texts.to_pylist())
        )
        return np.insert(ids, np.cumsum(counts), self._vocabulary.end_id), counts + 1

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), self.id_type), np.fromiter(
            map(len, ids), np.int64
        )

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._whole([f" {SEPARATOR} ".join([*words, ""])])
        separator_positions = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else ()
        )
        if len(separator_positions) != len(words):
            return self._whole(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._counts = np.zeros(0, self.id_type), np.zeros(0, np.int64)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        words = W.Words.of(texts)
        word_to_slot = self._numbers
        unique_words, inverse_indices = words.distinct()
        unique_words = unique_words.to_numpy(zero_copy_only=False)
        cache_slots = np.fromiter(
            map(word_to_slot.get, unique_words, repeat(-1)), np.int64, len(unique_words)
        )
        uncached_words = unique_words[cache_slots < 0]
        cache_slots[cache_slots < 0] = new_slots = range(
            len(word_to_slot), len(word_to_slot) + len(uncached_words)
        )
        encoded_batches = [
            self._words(list(batch))
            for batch in batched(uncached_words, WORDS_PER_CALL)
        ]
        word_to_slot.update(zip(uncached_words, new_slots, strict=True))
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded_batches)])
        self._counts = np.concatenate(
            [self._counts, *(counts for _, counts in encoded_batches)]
        )

        word_slots = cache_slots[inverse_indices]
        counts = self._counts[word_slots]
        return self._ids[
            W.concat_ranges(W.counts_to_bounds(self._counts)[word_slots], counts)
        ], W.segment_sums(counts, words.bounds)
