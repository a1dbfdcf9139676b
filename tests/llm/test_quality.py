"""Tests for the document quality rules. All low-quality text is synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    make_documents,
    frame,
    make_edge_case_documents,
    prose,
    split_words,
)
from tillworks.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
)
from tillworks.llm.queries import quality_rules
from tillworks.llm.recipe import table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [1, 1], [0, 0]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), 1])


def test_base_metrics_match_reference_on_edge_case_rows(spark):
    actual = row_multiset(
        assess_quality(make_edge_case_documents(spark)), *BASE_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_histogram_checks_reject_low_quality_text_that_passes_base_rules(spark):
    words = prose(99, 300).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(i**3) for i in range(300)),
    ]
    rows = [
        (doc_id, text, "en", "s")
        for doc_id, text in enumerate([*low_quality_texts, *map(prose, range(30))])
    ]
    rows += [(100 + i, prose(i, lang="de"), "de", "s") for i in range(15)]
    rows += [(200, prose(200, lang="de"), "en", "s"), (201, prose(201), None, "s")]
    rows.append((202, prose(1, lang="fr"), "fr", "s"))
    results = index_by_doc_id(assess_quality(frame(spark, rows)))
    assert not any(row.base_failed for row in results.values())
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1, 2, 3}
    assert [results[doc_id].reference_lang for doc_id in (200, 201, 202)] == [
        "de",
        "en",
        "fr",
    ]


def test_histogram_check_is_skipped_below_minimum_count(spark):
    references = fit_references(make_documents(spark, list(map(prose, range(20)))))
    letters = " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    results = index_by_doc_id(
        assess_quality(
            make_documents(spark, [letters, letters.replace(" ", "XXXX ")]), references
        )
    )
    assert results[0].char_distance > 0.5 and results[0].kept and not results[1].kept


def test_rare_language_without_reference_falls_back_to_base_rules(spark):
    rows = [(doc_id, prose(doc_id), "en", "s") for doc_id in range(20)]
    rows += [
        (20, prose(20, 600, "fr"), "fr", "s"),
        (21, "trop court", "fr", "s"),
        (22, prose(22).upper(), None, "s"),
    ]
    docs = frame(spark, rows)
    results = index_by_doc_id(
        assess_quality(docs, fit_references(docs, max_languages=1))
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {21, 22}
    assert results[20].reference_lang is results[20].word_distance is None


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_rejects_low_quality_text_in_rarest_of_many_languages(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(1_000 + i, prose(i, 900), f"l{i}", "s") for i in range(205)]
    for start_id, n_clean_docs, lang in [(0, 4, "fr"), (100, 10, "de")]:
        # Add synthetic symbol noise.
        noisy_text = " ".join(f"{word}###" for word in prose(99, 30, lang).split())
        texts = [noisy_text, *(prose(seed, 60, lang) for seed in range(n_clean_docs))]
        rows += [(start_id + i, text, lang, "s") for i, text in enumerate(texts)]
    docs = frame(spark, [*rows, (200, prose(200, 150, "de"), None, "s")])
    results = index_by_doc_id(assess_quality(docs))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 100}
    assert [results[doc_id].reference_lang for doc_id in (1, 101, 200, 1_204)] == [
        "fr",
        "de",
        "de",
        "l204",
    ]
    assert results == index_by_doc_id(assess_quality(docs, fit_references(docs)))
    assert row_multiset(drop_low_quality(docs)) == row_multiset(
        docs.filter("doc_id NOT IN (0, 100)")
    )


def test_drop_low_quality_preserves_schema_and_row_values(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.schema == docs.schema and row_multiset(
        filtered_df
    ) <= row_multiset(docs)
    assert row_multiset(filtered_df, "doc_id") == row_multiset(
        assess_quality(docs).filter("kept"), "doc_id"
    )


def test_quality_rules_agree_with_held_out_labels(spark, folders):
    results = index_by_doc_id(quality_rules(spark, folders["sf0.01"]))
    for doc in table(spark, folders["sf0.01"], "documents").collect():
        assert results[doc.doc_id][1:7] == reference_base_metrics(doc.text)
    predictions_by_label = {0: [], 1: []}
    for label in table(spark, folders["sf0.01"], "labels").collect():
        if not results[label.doc_id].base_failed:
            predictions_by_label[label.quality].append(results[label.doc_id].kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.99
        and np.mean(predictions_by_label[0]) < 0.15
    )
