"""Scan for secrets and use corpus-wide frequency to distinguish leaked credentials from examples.

A tutorial key appears under many owners, while a leaked key appears only under the owner who leaked it.
Each candidate value is therefore hashed, and distinct owners and repositories are counted per hash.
Only built-in Spark functions are used, and plaintext secrets are never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import digest, checkpoint_to_storage
from tillworks.operators.joins import lookup_join


@dataclass(frozen=True)
class Detector:
    """A Java regex whose ``value_group`` capture is a candidate secret if it has at least ``min_length`` characters.

    Candidates from a ``certain`` detector are always reported; others are reported only if classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 8
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16, certain=True),
    Detector("hex", r"[0-9a-f]{32,}", certain=True),
    Detector("url", r"://[^\s/:@]++:([^\s/@]++)@", value_group=1),
    Detector("bearer", r"Bearer ([A-Za-z0-9+/_.=~-]+)", value_group=1, min_length=16),
    # A long token with digits and mixed-case letters, typical of most API keys.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?[0-9])(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]++={0,2}",
    ),
)

# Common placeholders used instead of a real secret.
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|000000|123456|abcdef"
MIN_DISTINCT_CHARACTERS = 7


def is_plausible_secret(value: Column) -> Column:
    """Check that a value has enough distinct characters and is neither a plain word nor a placeholder."""
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike("[0-9]|[a-z][A-Z]")
        & ~value.rlike(PLACEHOLDER)
    )


def _find_matches(detector: Detector, detector_index: int) -> Column:
    """Return a detector's matches in ``text``. The cumulative sum of ``advance`` gives each match's end offset."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    full_matches = F.regexp_extract_all(text, pattern, 0)
    parts = F.arrays_zip(
        full_matches.alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
        F.split(text, detector.pattern).alias("gap"),
    )
    match_structs = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, match_index: F.struct(
            F.lit(detector_index).alias("detector"),
            match_index.alias("order"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("length"),
            F.when(
                F.length(part["value"]) >= detector.min_length, digest(part["value"])
            ).alias("secret"),
            is_plausible_secret(part["value"]).alias("looks_live"),
        ),
    )
    return F.when(text.rlike(detector.pattern), match_structs).otherwise(F.array())


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Return the distinct counts ``n_owners`` and ``n_repositories`` per ``secret``, counting null as a value.

    Each level is partially aggregated before its shuffle, so a very common secret does not cause skew.
    """
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return the secret ``spans`` in each document, sorted by start offset and then by detector order.

    A span covers the full match, in code points with an exclusive ``end``. It includes the detector's ``kind``
    and ``certain`` flag, the value's ``n_owners`` and ``n_repositories``, and a ``verdict``:

    * ``example``: found under at least ``min_example_owners`` owners and ``min_example_repositories`` repositories;
    * ``placeholder``: not an example, but fails ``is_plausible_secret``;
    * ``live``: anything else.

    ``owner`` and ``repository`` are column names in ``docs``. Duplicate rows do not inflate the counts,
    and null or empty text has no spans.
    Long text is not truncated, other columns are ignored, and empty input produces no rows.
    """
    scanned = checkpoint_to_storage(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            docs[owner].alias("owner"),
            docs[repository].alias("repository"),
            F.concat(
                *(
                    _find_matches(detector, index)
                    for index, detector in enumerate(detectors)
                )
            ).alias("matches"),
        )
    )
    matches = scanned.select("row_no", "owner", "repository", F.inline("matches"))
    is_candidate = F.col("secret").isNotNull()
    end_offset = F.sum("advance").over(
        Window.partitionBy("row_no", "detector").orderBy("order")
    )
    with_offsets = (
        matches.drop("owner", "repository")
        .withColumn("end", end_offset)
        .filter(is_candidate)
    )
    candidates = matches.filter(is_candidate)

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    span = F.struct(
        "kind", "start", "end", "certain", "verdict", "n_owners", "n_repositories"
    )
    spans_by_row = (
        lookup_join(
            with_offsets,
            count_owners_and_repositories(candidates),
            "secret",
            "inner",
            key_source=candidates,
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "kind": F.lit([detector.kind for detector in detectors])[
                    F.col("detector")
                ],
                "certain": F.lit([detector.certain for detector in detectors])[
                    F.col("detector")
                ],
                "verdict": F.when(is_example, "example")
                .when(F.col("looks_live"), "live")
                .otherwise("placeholder"),
            }
        )
        .filter("certain OR verdict = 'live'")
        .groupBy("row_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "detector", span.alias("span")))
            )["span"].alias("spans")
        )
    )
    return scanned.join(spans_by_row, "row_no", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
