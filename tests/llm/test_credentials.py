"""Test secret scanning. All keys and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpus import index_by_doc_id, make_documents, frame
from tillworks.llm.credentials import scan_secrets
from tillworks.llm.queries import secret_scan

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_spans_and_digest_match_regex_reference(spark, tmp_path):
    fragments = [
        *"=:\"' 😀\n",
        "token=",
        "Secret",
        "API_KEY = ",
        "to\u212aen=",
        "AKIA",
        "Q7ZT4MW2",
        "0f" * 8,
        "ab",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [None, 'token=secret="abcdefghij"', "token=1 " * 50_000 + "f" * 32]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for doc_id, row in index_by_doc_id(secret_scan(spark, str(tmp_path))).items():
        spans = reference_spans(texts[doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in RULES
        ] == serialized_spans


def test_classifies_secrets_by_owner_count_and_value(spark):
    rows = [
        (n, "token = 'q8Zr5TmW2v' key Zk3vQ9xT7mLp2Rw8Hn5Yc4Bd", "en", f"owner{n % 3}")
        for n in range(6)
    ]
    rows += [
        (n, "password: u7Kd93hXpa and Jm6tW1zX8qNb4Vc7Ls2Gy9Fe", "en", "owner0")
        for n in range(10, 20)
    ] * 2
    rows.append((20, "api_key=your_key_1 at db://me:s9Tq4xLm2@host", "en", None))
    rows.append((21, "Bearer q8Zr5TmW2v-q8Zr5T", "en", None))
    spans_by_doc = {
        row.doc_id: row.spans
        for row in scan_secrets(frame(spark, rows), "source", "doc_id").collect()
    }

    def summarize_spans(doc_id: int) -> list[tuple]:
        return [
            (span.kind, span.verdict, span.n_owners, span.n_repositories)
            for span in spans_by_doc[doc_id]
        ]

    assert summarize_spans(0) == [("assign", "example", 3, 6)]
    assert summarize_spans(10) == [("assign", "live", 1, 10), ("opaque", "live", 1, 10)]
    assert summarize_spans(20) == [
        ("assign", "placeholder", 1, 1),
        ("url", "live", 1, 1),
    ]
    assert summarize_spans(21) == [("bearer", "live", 1, 1)]
    assert (spans_by_doc[10][1].start, spans_by_doc[10][1].end) == (25, 49)


def test_skewed_secret_counts_are_exact_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [
        f"token=q8Zr5TmW2v{'' if doc_id % 4 else doc_id}" for doc_id in range(4_000)
    ]
    results = scan_secrets(make_documents(spark, texts), "source", "doc_id").collect()
    assert (
        sorted(row.spans[0].n_owners for row in results)
        == [1] * 1_000 + [3_000] * 3_000
    )
