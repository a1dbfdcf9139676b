"""Multinomial naive Bayes domain classifier over hashed word features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.counters import count_slots

# Interpolation weight of the background distribution in each domain's word probabilities, regardless of domain size.
SMOOTHING = 0.1
# Cap on a text's effective word count. Words are not independent, so this avoids overconfidence on mixed texts.
EVIDENCE_WORDS = 10


def _hash_features(texts: pa.Array, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    words = W.Words.of(texts)
    return (W.hash_strings(words.values) % num_features).view(np.int64), words.bounds


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. ``log_shares`` has one row of feature log probabilities per domain with training data."""

    domains: list[str]
    log_shares: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and domain posteriors of each non-null text, assuming uniform priors."""
        features, bounds = _hash_features(texts, self.log_shares.shape[1])
        text_indices = W.segment_ids(bounds)
        word_counts = np.diff(bounds)
        log_likelihoods = np.zeros((len(texts), len(self.domains)))
        for domain_idx, log_probs in enumerate(self.log_shares):
            log_likelihoods[:, domain_idx] = np.bincount(
                text_indices, log_probs.take(features), len(texts)
            )
        log_likelihoods *= (EVIDENCE_WORDS / np.maximum(word_counts, EVIDENCE_WORDS))[
            :, None
        ]
        likelihoods = np.exp(
            log_likelihoods
            - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        )
        return word_counts, likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str], num_features: int = 1 << 17
) -> DomainClassifier:
    """Fit a classifier on every ``text`` whose ``domain`` is in ``domains``. Domains with no words are omitted.

    The model stores ``num_features`` values per domain, regardless of the number of training rows.
    """
    domains = list(domains)

    def iter_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for domain, texts in W.group_by_label(batch["domain"], batch["text"]):
            for row_slice in W.iter_slices(texts):
                yield domains.index(domain) * num_features + _hash_features(
                    texts[row_slice], num_features
                )[0]

    examples = labelled_docs.select(
        F.col("domain").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    examples = examples.filter(F.col("domain").isin(domains))
    counts = count_slots(examples, iter_slots, len(domains) * num_features).reshape(
        len(domains), num_features
    )
    seen_indices = np.flatnonzero(counts.any(axis=1))
    probs = counts[seen_indices] / counts[seen_indices].sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / num_features) / (len(seen_indices) + 1)
    log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING * background).astype(
        np.float32
    )
    return DomainClassifier([domains[i] for i in seen_indices], log_probs)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``lang`` and ``quality`` for a sample of the documents in ``labels``.

    Only the ``max_labels`` labels with the lowest ``doc_id`` hash are used, so they can be broadcast and
    no text is shuffled. If a document has conflicting labels, the lowest ``quality`` is used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return docs.select("doc_id", "text", "lang").join(
        F.broadcast(sampled_labels), "doc_id"
    )
