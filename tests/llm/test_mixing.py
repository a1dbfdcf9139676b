"""Tests for the domain classifier and the sampling rates fitted to its posteriors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import row_multiset
from tests.llm.corpus import LANGUAGES, frame, make_edge_case_documents, prose
from tillworks.llm.domains import fit_domain_classifier, sample_labelled_docs
from tillworks.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_documents,
    compute_mixing_rates,
)
from tillworks.llm.queries import source_mixing
from tillworks.llm.recipe import TRAINING_MIX, table
from tillworks.storage.tables import create_small_df

UNIFORM_MIXTURE = MixtureConfig(dict.fromkeys(LANGUAGES, 1))


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang, "s")
        for lang in LANGUAGES
        for seed in range(20)
    ]
    return fit_domain_classifier(
        frame(spark, rows).withColumnRenamed("lang", "domain"), [*LANGUAGES, "unseen"]
    )


def fit_rates_and_totals(
    spark, posteriors: np.ndarray, token_counts: np.ndarray, mixture: MixtureConfig
) -> tuple[np.ndarray, np.ndarray]:
    posteriors_df = create_small_df(
        spark,
        zip(token_counts.tolist(), posteriors.tolist()),
        "n_tokens long, posterior array<double>",
    )
    rates = fit_rates(posteriors_df.coalesce(2), list(LANGUAGES), mixture).replay(
        posteriors
    )[0]
    return rates, rates * token_counts @ posteriors


def test_classifier_assigns_mixed_text_to_both_domains(classifier):
    texts = [prose(90, lang="fr"), "the of and to der die und zu", ""]
    counts, posteriors = classifier.predict(pa.array(texts))
    assert classifier.domains == list(LANGUAGES) and counts.tolist() == [150, 8, 0]
    assert (
        posteriors[0, 2] > 0.99
        and posteriors[1, :2].min() > 0.1
        and posteriors[2] == pytest.approx(1 / 3)
    )


def test_fitted_rates_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 600)
    token_counts = rng.integers(0, 500, 600)
    rates, totals = fit_rates_and_totals(
        spark,
        posteriors,
        token_counts,
        MixtureConfig({"en": 2, "de": 2, "fr": 1}, size=0.5),
    )
    assert totals / token_counts.sum() == pytest.approx([0.2, 0.2, 0.1], abs=0.003)
    assert rates.min() >= 0 and rates.max() <= 4


def test_rare_domain_is_capped_at_max_rate_while_others_meet_targets(spark):
    posteriors = np.eye(3)[[0] * 80 + [1] * 19 + [2]]
    _, totals = fit_rates_and_totals(
        spark,
        posteriors,
        np.full(100, 3),
        MixtureConfig(UNIFORM_MIXTURE.weights, max_rate=2),
    )
    assert totals == pytest.approx([100, 100, 6], abs=0.01)


def test_fit_rates_does_not_overflow_on_large_token_counts(spark):
    posteriors_df = spark.range(8, numPartitions=8).selectExpr(
        "50000000000000 AS n_tokens", "array(1D) AS posterior"
    )
    rate_model = fit_rates(posteriors_df, ["en"], MixtureConfig({"en": 1}, size=0.5))
    assert rate_model.replay(np.ones((1, 1)))[0] == pytest.approx([0.5])


def test_sample_matches_target_proportions_regardless_of_partitioning(
    spark, classifier
):
    langs = ["en"] * 1_200 + ["de"] * 600 + ["fr"] * 200
    docs = frame(
        spark,
        [
            (seed, prose(seed, 20 + seed % 20, lang), lang, "s")
            for seed, lang in enumerate(langs)
        ],
    )
    sample = row_multiset(
        mix_documents(docs, classifier, UNIFORM_MIXTURE), "doc_id", "lang"
    )
    lang_counts = Counter(lang for _, lang in sample.elements())
    assert [lang_counts[lang] / len(langs) for lang in LANGUAGES] == pytest.approx(
        [1 / 3] * 3, abs=0.03
    )
    rates = compute_mixing_rates(
        docs.repartition(5), classifier, UNIFORM_MIXTURE
    ).collect()
    assert sample == Counter({(row.doc_id, row.domain): row.copies for row in rates})


def test_mixing_preserves_edge_case_row_values_and_is_noop_when_untrained(
    spark, classifier
):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_documents(docs, classifier, UNIFORM_MIXTURE)
    assert (
        mixed_df.dtypes == docs.dtypes
        and row_multiset(mixed_df).keys() <= row_multiset(docs).keys()
    )
    untrained_classifier = fit_domain_classifier(
        docs.withColumnRenamed("lang", "domain"), ["unseen"]
    )
    assert row_multiset(
        mix_documents(docs, untrained_classifier, UNIFORM_MIXTURE)
    ) == row_multiset(docs)


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {}}, {"weights": {"en": -1}}, {"weights": {"en": 1}, "max_rate": 0}],
)
def test_invalid_mixture_config_raises(wrong):
    with pytest.raises(ValueError, match="A mixture needs"):
        MixtureConfig(**wrong)


def test_labelled_sample_respects_max_labels(spark, folders):
    docs, labels = (
        table(spark, folders["sf0.01"], name) for name in ("documents", "labels")
    )
    assert sample_labelled_docs(docs, labels.union(labels), max_labels=30).count() == 30


def test_source_mixing_classifies_unlabelled_documents_and_matches_training_mix(
    spark, folders
):
    docs, labels = (
        table(spark, folders["sf0.01"], name) for name in ("documents", "labels")
    )
    rows = (
        source_mixing(spark, folders["sf0.01"])
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    held_out = [
        row for row in rows if row.quality is None and row.domain != "low_quality"
    ]
    assert np.mean([row.domain == row.lang for row in held_out]) > 0.95
    totals = sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)
    assert totals / totals.sum() == pytest.approx(
        list(TRAINING_MIX.weights.values()), abs=0.05
    )
