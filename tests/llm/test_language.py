"""Test language identification against a reference PPM coder and on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    index_by_doc_id,
    make_documents,
    frame,
    make_edge_case_documents,
    prose,
)
from tillworks.llm import language
from tillworks.llm.language import fit_context_trees, identify_languages
from tillworks.llm.queries import language_id
from tillworks.llm.recipe import table

TRAINING_ROWS = [
    (seed, prose(seed, lang=lang), lang, "s") for lang in LANGUAGES for seed in range(5)
]


def byte_transitions(text: str, order: int) -> list[tuple[bytes, int]]:
    data = b" " * order + text.lower().encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for context, byte in (
        transition
        for example in training_texts
        for transition in byte_transitions(example, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in byte_transitions(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order, monkeypatch):
    trees = fit_context_trees(frame(spark, TRAINING_ROWS), order)
    texts = [prose(50, 30, "fr"), "", "a", prose(51, 30, "de"), "unseen 😀 bytes"]
    expected = [
        [
            reference_code_length(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text, order
            )
            for lang in trees.languages
        ]
        for text in texts
    ]
    monkeypatch.setattr(language, "CODING_CELLS", 50)
    assert trees.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_singleton_ngram_in_large_corpus_is_not_pruned(spark):
    training_texts = ["the cat sat " * 45_000, "quiz"]
    trees = fit_context_trees(make_documents(spark, training_texts))
    assert trees.code_lengths(pa.array(["quiz"]))[0, 0] == pytest.approx(
        reference_code_length(training_texts, "quiz", 3), rel=1e-9
    )


def test_join_fallback_for_large_trees_matches_broadcast_predictions(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    relabelled_rows = [
        (seed, text, "zz", source)
        for seed, text, lang, source in TRAINING_ROWS
        if lang == "fr"
    ]
    training_df = frame(spark, [*TRAINING_ROWS, *relabelled_rows])
    docs = make_edge_case_documents(spark)

    def collect_predictions(trees) -> list[tuple]:
        rows = identify_languages(docs, trees).collect()
        return [
            tuple(row)
            for row in sorted(
                rows, key=lambda row: (str(row.doc_id), row.bits_per_byte or 0)
            )
        ]

    expected_rows = collect_predictions(fit_context_trees(training_df))
    monkeypatch.setattr(language, "BROADCAST_CELLS", 100)
    distributed_trees = fit_context_trees(training_df)
    assert isinstance(distributed_trees, language.DistributedContextTrees)
    for actual, expected in zip(
        collect_predictions(distributed_trees), expected_rows, strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2] == pytest.approx(
            expected[2], rel=1e-9
        )
        assert actual[3] == (expected[3] and pytest.approx(expected[3], rel=1e-9))


def test_pruned_trees_respect_size_limit_and_still_identify_languages(spark):
    trees = fit_context_trees(frame(spark, TRAINING_ROWS), min_share=0.005)
    assert all(len(level.grams) <= len(LANGUAGES) / 0.005 for level in trees.levels)
    predictions = index_by_doc_id(
        identify_languages(
            make_documents(
                spark, [prose(9, 12, lang) for lang in LANGUAGES], lang="xx"
            ),
            trees,
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == list(LANGUAGES)
    with pytest.raises(ValueError, match="raise min_share"):
        fit_context_trees(frame(spark, TRAINING_ROWS), max_cells=100)


def test_only_texts_without_letters_are_undetermined(spark):
    docs = make_edge_case_documents(spark)
    predictions = identify_languages(docs, fit_context_trees(docs)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        0,
        3,
        4,
    }


def test_ties_break_alphabetically_and_empty_training_set_yields_undetermined(spark):
    docs = make_documents(spark, ["same text"])
    tied_trees = fit_context_trees(
        frame(spark, [(1, "same text", lang, "s") for lang in ("zz", "aa")])
    )
    assert identify_languages(docs, tied_trees).first()[1:3] == ("aa", 0.5)
    assert identify_languages(docs, fit_context_trees(frame(spark, []))).first()[
        1:
    ] == ("und", 0, None)


def test_query_accuracy_on_held_out_documents(spark, folders):
    predictions = index_by_doc_id(language_id(spark, folders["sf0.01"]))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    docs = table(spark, folders["sf0.01"], "documents").collect()
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in docs
                if predictions[doc.doc_id].held_out
            ]
        )
        > 0.98
    )
