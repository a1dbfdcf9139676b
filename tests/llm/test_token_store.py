"""Tests for token store round trips, lookups by document ID and interrupted writes."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparing import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    frame,
    make_edge_case_documents,
    prose,
)
from tillworks.llm import encoding
from tillworks.llm.encoding import Encoder, Vocabulary
from tillworks.llm.queries import token_output
from tillworks.llm.recipe import TOKENIZER_FILE, table
from tillworks.llm.token_store import TokenStore, read_token_store, write_token_store

VOCABULARY = Vocabulary.from_file(TOKENIZER_FILE, end_id=2, word_by_word=True)
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY)


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \t\nAΣs'1\x01\u0301\u00a0"), min_size=1))
def test_word_by_word_encoding_matches_reference_tokenizer(texts):
    token_ids, token_counts = ENCODER.encode(pa.array(texts))
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == list(map(ids_of, texts))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 150)
    for text in map(prose, range(5)):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_shards_store_raw_token_ids_in_order_and_support_random_access(spark, tmp_path):
    texts = {7 * i - 700: prose(i, i % 30) for i in range(400)}
    docs = frame(
        spark, [(doc_id, text, "en", "s") for doc_id, text in reversed(texts.items())]
    )
    write_token_store(docs, str(tmp_path), VOCABULARY, shard_tokens=1_000)

    shard_paths = sorted(tmp_path.glob("shards/*.ids"))
    assert len(shard_paths) > 5
    token_stream = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths])
    assert token_stream.tolist() == [
        token for text in texts.values() for token in ids_of(text)
    ]
    store = TokenStore(str(tmp_path))
    actual = {
        doc_id: token_ids.tolist()
        for doc_id in range(-800, 2_200)
        if (token_ids := store.get(doc_id)) is not None
    }
    assert actual == {doc_id: ids_of(text) for doc_id, text in texts.items()}


def test_edge_case_rows_round_trip_with_null_doc_ids_last(spark, tmp_path):
    folder = str(tmp_path / "a store 100%")
    write_token_store(make_edge_case_documents(spark), folder, VOCABULARY)
    rows = read_token_store(spark, folder).orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (row[0], *ids_of(row[1])) for row in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert TokenStore(folder).get(0).tolist() == [2]


def test_byte_level_vocabulary_round_trips_text_with_32_bit_ids(spark, tmp_path):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=70_000)
    text = "Two  blanks,\n\ta tab and 😀"
    write_token_store(make_documents(spark, [text]), str(tmp_path), vocabulary)
    *token_ids, end_id = TokenStore(str(tmp_path)).get(0).tolist()
    assert (Tokenizer.from_str(vocabulary.definition).decode(token_ids), end_id) == (
        text,
        70_000,
    )


def test_orphaned_shards_are_ignored_and_committed_store_is_not_overwritten(
    spark, tmp_path
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "000000-0000-lost.ids").write_bytes(b"half a fi")
    write_token_store(make_documents(spark, ["a b"]), str(tmp_path), VOCABULARY)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(make_documents(spark, ["c"]), str(tmp_path), VOCABULARY)
    assert [row.ids for row in read_token_store(spark, str(tmp_path)).collect()] == [
        ids_of("a b")
    ]


def test_empty_store_lookup_returns_none(spark, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), VOCABULARY)
    assert TokenStore(str(tmp_path)).get(1) is None


def test_token_output_returns_offset_and_checksum_per_document(spark, folders):
    expected, offset = Counter(), 0
    for doc in table(spark, folders["sf0.01"], "documents").orderBy("doc_id").collect():
        token_ids = np.array(ids_of(doc.text), "<u4")
        expected[doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)] += 1
        offset += len(token_ids)
    assert row_multiset(token_output(spark, folders["sf0.01"])) == expected
