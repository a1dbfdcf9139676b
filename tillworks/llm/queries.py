"""Queries that run each operator on a full table in a folder, summarising long texts and spans as digests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.credentials import DETECTORS, scan_secrets
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.jaccard import Similarity, find_similar_components
from tillworks.llm.language import fit_context_trees, identify_languages
from tillworks.llm.main_text import extract_main_text
from tillworks.llm.mixing import compute_mixing_rates
from tillworks.llm.personal_data import PII_KINDS, find_personal_data
from tillworks.llm.quality import assess_quality
from tillworks.llm.recipe import (
    TRAINING_MIX,
    export_tokens,
    table,
    fit_training_domains,
)
from tillworks.llm.substrings import remove_repeated_substrings


def _count_spans(condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("spans", condition)).cast("long")


def _span_summary_columns(
    kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> list[Column]:
    """Build columns for base span counts by kind, the SHA-256 of the serialised base spans, and all spans serialised."""

    def count_base_spans(kind: str) -> Column:
        return _count_spans(lambda span: is_base(span) & (span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *map(count_base_spans, kinds),
        F.sha2(serialise_spans(F.filter("spans", is_base)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    ]


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's domain posteriors, and its sampling rate and copy count for the training mix."""
    docs = table(spark, folder, "documents")
    return compute_mixing_rates(
        docs, fit_training_domains(docs, table(spark, folder, "labels")), TRAINING_MIX
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's secrets and count the live and example ones, treating it as a repository owned by its source."""
    findings = scan_secrets(
        table(spark, folder, "documents"), owner="source", repository="doc_id"
    )
    return findings.select(
        "doc_id",
        *_span_summary_columns(
            [detector.kind for detector in DETECTORS if detector.certain],
            lambda span: span.certain,
        ),
        _count_spans(lambda span: span.verdict == "live").alias("n_live"),
        _count_spans(lambda span: span.verdict == "example").alias("n_examples"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics, distances from the nearest language reference, and keep flag."""
    return assess_quality(table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_context_trees(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the PII in each document. Base spans are those that are not obfuscated."""
    findings = find_personal_data(table(spark, folder, "documents"))
    return findings.select(
        "doc_id", *_span_summary_columns(PII_KINDS, lambda span: ~span.disguised)
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the comma-separated item ids in ``items``."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return contamination.withColumn(
        "items", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    ).drop("item_ids")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word sequences, and return each document's word counts and a hash of its remaining text."""
    cleaned = remove_repeated_substrings(table(spark, folder, "documents"), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    return find_similar_components(
        table(spark, folder, "documents"), Similarity(shingle_words=3, percent=90)
    )


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read back each document's location and checksum."""
    return export_tokens(table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(table(spark, folder, "pages"))
