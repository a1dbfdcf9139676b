"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import index_by_doc_id, make_documents
from tillworks.llm.personal_data import (
    PREFILTER_PATTERN,
    PII_KINDS,
    find_all_spans,
    find_personal_data,
    redact_personal_data,
)
from tillworks.llm.queries import personal_data
from tillworks.llm.recipe import table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(at)example.org"),
    ("email", "jane dot doe at mail dot example dot com"),
    ("email", "JANE AT EXAMPLE DOT COM"),
    ("email", "j.doe at example.com"),
    ("email", "jane @ example . com"),
    ("email", "j\u0430ne@ex\u0430mple.c\u043em"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "ja\u200bne@\u200bexample.com"),
    ("email", "&#106;ane&#64;example&#x2E;co&#109;"),
    ("email", "jane&commat;example&period;com"),
    ("email", "jane%40example.com"),
    ("email", "j a n e @ e x a m p l e . c o m"),
    ("email", "jane  [at]  example  [dot]  com"),
    ("ip", "l92.O.2.I7"),
    ("card", "4111 11l1 1111 I111"),
    ("phone", "plus four four two oh seven nine four six oh nine five eight"),
    ("phone", "plus double four triple seven double oh triple nine"),
    ("phone", "+44 20 seven nine double four zero triple five"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four one one one " + "one " * 11 + "one"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("phone", "plus one five five five zero one zero 4 4 7 7"),
    ("phone", "+vier neun drei null eins zwei drei vier fünf"),
    ("phone", "＋𝟏 (𝟓𝟓𝟓) 𝟎𝟏𝟎–𝟒𝟒𝟕𝟕"),
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_.@+- ()é😀\u043e",
    "0",
    "25",
    "256",
    "1.2.3",
    "a@b.c",
    "4111 1111 1111 1111",
]
TEXT_FRAGMENTS += [
    " at ",
    " dot ",
    "[at]",
    "one",
    "com",
    "&commat;",
    "&#1;",
    "&#0;",
    "%40",
    "l",
    "O",
    "double ",
    "oh ",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_all_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert re.search(PREFILTER_PATTERN, text) or not spans


def test_obfuscated_pii_spans_use_original_text_offsets(spark):
    texts = [
        f"😀 Ｗrite,\u200b tw\u043e ways: {identifier}, thanks"
        for _, identifier in OBFUSCATED_CASES
    ]
    results = index_by_doc_id(
        find_personal_data(
            make_documents(
                spark, [*texts, *(identifier for _, identifier in OBFUSCATED_CASES)]
            )
        )
    )
    for i, (kind, identifier) in enumerate(OBFUSCATED_CASES):
        start = texts[i].index(identifier)
        assert (kind, start, start + len(identifier), True) in results[
            i
        ].spans, identifier
        assert (kind, 0, len(identifier), True) in results[
            len(texts) + i
        ].spans, identifier


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for more",
        "We met at noon. Then one or two left at that point in time",
        "He was at one point to be the first",
        "one two three four five, once I caught a fish alive",
        "Oh, oh, I sold 10l of oil at 40%2 in a double one way bet",
        "Take a b c d e f, or 3 @ 2 . 5 each",
        "Это обычный текст, без адреса.",
    ],
)
def test_no_false_positives_on_ordinary_prose(text):
    assert find_all_spans(text) == []


def test_plain_spans_exclude_adjacent_words():
    assert find_all_spans("+1 (555) 010-4477 un jour") == [("phone", 0, 17, False)]
    assert find_all_spans("reach us2 at jo.de@example.com") == [
        ("email", 13, 30, False)
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a.", "a dot ", "one ", "+1 ", "a at ", "\u200b", "a@", "a ", "l"],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_all_spans(unit * 100_000 + " @ ; x@example.com")[-1].kind == "email"


def test_redaction_replaces_each_identifier_once(spark):
    texts = ["to j\u0430ne@example.com or 192.0.2.1.", None, "", "nothing"]
    results = index_by_doc_id(
        make_documents(spark, texts).select(
            "doc_id", redact_personal_data("text").alias("text")
        )
    )
    assert [results[doc_id].text for doc_id in range(4)] == [
        "to <EMAIL> or <IP>.",
        None,
        "",
        "nothing",
    ]


def test_personal_data_query_counts_and_hashes_plain_spans(spark, folders):
    results = index_by_doc_id(personal_data(spark, folders["sf0.01"]))
    for doc in table(spark, folders["sf0.01"], "documents").collect():
        spans, row = reference_spans(doc.text), results[doc.doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
