"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

Each text is scanned as is and again after ``deobfuscation``. Matches from the second pass are mapped
back, so all span offsets are code point positions in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import deobfuscation as D
from tillworks.llm.words import map_slices

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the start of a run of local-part characters finds the same matches in linear time.
NEXT_EMAIL_PATTERN = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL_PATTERN.pattern}")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Texts matching none of these patterns contain no plain or obfuscated identifiers and are skipped.
PREFILTER_PATTERN = "|".join(
    (
        "[0-9@]",
        D.UNUSUAL_CHARACTER.pattern,
        D.ESCAPE.pattern,
        rf"(?i:(?:{D.DIGIT_NAME})(?:{D.OBFUSCATED_DOT}| dash |[ ().-]+){D.SPELLED_DIGIT})",
        rf"(?i:(?:{D.OBFUSCATED_AT}|{D.SPELLED_AT})[a-z0-9-]+(?:{D.OBFUSCATED_DOT}|\.)[a-z0-9-])",
    )
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each PII kind, skipping those that fail validation."""
    position = 0 if "@" in text else len(text)
    while match := EMAIL_PATTERN.match(text, position) or NEXT_EMAIL_PATTERN.search(
        text, position
    ):
        yield Span("email", *match.span())
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_all_spans(text: str) -> list[Span]:
    """Return plain and obfuscated PII spans, sorted by start, kind and end."""
    spans_by_key = {span[:3]: span for span in find_plain_spans(text)}
    rewrites = D.deobfuscate(text)
    for kind, start, end, _ in find_plain_spans(rewrites[-1].text) if rewrites else ():
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        spans_by_key.setdefault(
            (kind, start, end), Span(kind, start, end, disguised=True)
        )
    return sorted(
        spans_by_key.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_all_spans(text.as_py()) if matched else []
        for text, matched in zip(texts, prefilter_mask, strict=True)
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's PII ``spans``, with ``kind``, ``start``, exclusive ``end`` and a ``disguised`` flag.

    Plain spans are always kept, even when contained in an obfuscated span. Null or empty text has no spans.
    Every row is scanned in full, including duplicates. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: pa.array(_find_spans_batch(chunk), SPANS_TYPE), texts
        )

    return docs.select(
        "doc_id", find_spans_udf(F.make_valid_utf8("text")).alias("spans")
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])


def redact_personal_data(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlapping spans and preserving nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _find_spans_batch(texts)), pa.string()
        )

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pc.if_else(texts.is_valid(), map_slices(redact_batch, texts), None)

    return redact_udf(F.make_valid_utf8(text))
