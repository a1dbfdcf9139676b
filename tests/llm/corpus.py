"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.storage.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Language code -> (stop words, syllables used to generate all other words).
LANGUAGES = {
    "en": ("the of and to a in is that", "th er on an re ing ed st ly ou"),
    "de": ("der die und in den von zu das", "sch ein ung keit ge ver ä ü tz ach"),
    "fr": ("de la le et les des en un", "eau oi é è ment que ier aux ç elle"),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "first",
    "result",
    "kept",
    "spans",
    "rate",
    "draw",
    "posterior",
    "col",
    "node",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 150, lang: str = "en") -> str:
    """Generate seeded random sentences in which about a third of the words are stop words."""
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str = "en"
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return frame(
        spark, [(doc_id, text, lang, f"s{doc_id}") for doc_id, text in enumerate(texts)]
    )


EDGE_CASE_ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (1, prose(2), "en", "a"),
    (None, prose(3), None, None),
    (None, None, None, None),
    (-(2**63), prose(4, lang="de"), "de", None),
    (2**63 - 1, prose(5, 120_000), "en", "b"),
    (0, None, "en", "b"),
    (3, "", "en", "b"),
    (4, " \t\n\x0b\x0c\r", "", "b"),
    (5, "one", "xx", ""),
    (
        6,
        "no\u00a0break\u2003here\x1c \x00 \x01 İ ΣΑΣ 😀 e\u0301 \u0301 中文 <|endoftext|> it's",
        "en",
        "c",
    ),
    (7, "x" * 300_000, "en", "c"),
    (8, "la " * 5_000, "fr", "c"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with extra columns that collide with the operators' internal ones."""
    return frame(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES}
    )


def index_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
