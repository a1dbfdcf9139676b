"""Resample a corpus to match target token weights per domain, using soft domain assignments.

A classifier gives document ``i`` a posterior ``p[i, k]`` for each domain ``k``. With token count ``t[i]``
and sampling rate ``r[i]``, the domain's expected token count is ``sum(r[i] * t[i] * p[i, k])``. The
rates are fitted to match these totals to their targets, by least squares with accelerated projected
gradient descent. Tokens are counted as words.

Each step updates a rate by the dot product of the document's posterior and a shared per-domain error
vector. Rates can be recomputed from those vectors, so they are never stored and each step needs only
one scan of the posteriors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.domains import DomainClassifier
from tillworks.llm.frames import checkpoint_to_storage

# Expected token counts are summed in fixed point at this scale so that totals are independent of row order.
TOKEN_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights`` for a sample with ``size`` times the corpus's token count.

    ``max_rate`` caps the expected number of copies of a document. Fitting stops when a step changes less
    than the fraction ``tolerance`` of the corpus's tokens, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=-1) < 0
            or self.size < 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "A mixture needs weights, none negative, a size of at least 0 and a positive max_rate"
            )


@dataclass(frozen=True)
class DescentPath:
    """Gradient descent history: the shared initial rate ``start`` and each step's relative error per domain."""

    start: float
    max_rate: float
    errors: tuple[np.ndarray, ...] = ()

    def replay(
        self, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sampling rates, their absolute change in the last step, and the next step's lookahead point."""
        rates = prev_rates = lookahead = np.full(
            len(posteriors), min(self.start, self.max_rate), float
        )
        for step, errors in enumerate(self.errors):
            prev_rates = rates
            rates = np.clip(
                lookahead - (posteriors * errors).sum(axis=1), 0, self.max_rate
            )
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, np.abs(rates - prev_rates), lookahead


def _posterior_matrix(posteriors: pa.Array, num_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), num_domains)


def _expected_tokens(
    memberships: DataFrame, descent: DescentPath, num_domains: int
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain at the lookahead point, and the last step's token-weighted rate change."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_domains + 1, np.int64)
        for batch in batches:
            posteriors = _posterior_matrix(batch["posterior"], num_domains)
            _, deltas, lookahead = descent.replay(posteriors)
            tokens = batch["n_tokens"].to_numpy()[:, None] * np.column_stack(
                [lookahead[:, None] * posteriors, deltas]
            )
            totals += (
                np.rint(tokens * TOKEN_FIXED_POINT_SCALE).astype(np.int64).sum(axis=0)
            )
        yield pa.record_batch({"totals": pa.array([totals])})

    partition_totals = memberships.select("n_tokens", "posterior").mapInArrow(
        sum_partition, "totals array<long>"
    )
    # Per-partition fixed-point totals fit in 64 bits, but the corpus-wide total may overflow.
    sum_exprs = [
        F.zeroifnull(F.sum(F.col("totals")[i].cast("decimal(38,0)")))
        for i in range(num_domains + 1)
    ]
    totals = (
        np.array(partition_totals.agg(*sum_exprs).first(), float)
        / TOKEN_FIXED_POINT_SCALE
    )
    return totals[:-1], totals[-1]


def fit_rates(
    memberships: DataFrame, domains: list[str], config: MixtureConfig
) -> DescentPath:
    """Fit sampling rates for rows with ``n_tokens`` and a ``posterior`` over ``domains``.

    The weights of these domains are normalized to sum to 1; if all are 0, the rates stay uniform. Each
    squared error is divided by its domain's available tokens, which makes a step size of 1 stable.
    Infeasible targets are approximated as closely as the rate bounds allow.
    """
    descent = DescentPath(config.size, config.max_rate)
    weights = np.array([config.weights.get(domain, 0) for domain in domains], float)
    if not weights.any():
        return descent
    available, _ = _expected_tokens(memberships, DescentPath(1, 1), len(domains))
    targets = weights / weights.sum() * config.size * available.sum()
    expected = available * min(config.size, config.max_rate)
    for _ in range(config.max_steps):
        descent = replace(
            descent,
            errors=(*descent.errors, (expected - targets) / np.maximum(available, 1)),
        )
        expected, token_delta = _expected_tokens(memberships, descent, len(domains))
        if token_delta <= config.tolerance * available.sum():
            break
    return descent


def _domain_membership(classifier: DomainClassifier) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = classifier.predict(texts)
        offsets = np.arange(len(texts) + 1) * len(classifier.domains)
        return W.record(
            n_tokens=token_counts,
            posterior=W.to_list_array(offsets, posteriors.ravel()),
        )

    @F.arrow_udf("n_tokens long, posterior array<double>")
    def membership_udf(texts: pa.Array) -> pa.Array:
        return W.map_slices(predict, texts)

    return membership_udf(F.make_valid_utf8("text"))


def _deterministic_uniform(config: MixtureConfig) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row's ID, its text and the seed."""
    return (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(config.seed)), 32)
        / 2**32
    )


def _classify_and_fit_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> tuple[DataFrame, DescentPath]:
    """Return the documents' checkpointed domain memberships and the descent path fitted to them."""
    memberships = docs.select(
        "doc_id",
        _deterministic_uniform(config).alias("draw"),
        _domain_membership(classifier).alias("member"),
    )
    memberships = checkpoint_to_storage(
        memberships.select("doc_id", "draw", "member.*")
    )
    return memberships, fit_rates(memberships, classifier.domains, config)


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Compute each document's ``n_tokens``, ``posterior``, most likely ``domain``, sampling ``rate`` and ``copies``.

    The posterior is ordered by ``classifier.domains``, and ties go to the first domain. ``copies`` is the
    rate stochastically rounded using a row hash, so it is consistent across reruns and duplicate rows.
    Null or empty text has zero tokens and a uniform posterior.
    """
    memberships, descent = _classify_and_fit_rates(docs, classifier, config)
    num_domains = len(classifier.domains)

    @F.arrow_udf("double")
    def rate_udf(posteriors: pa.Array) -> pa.Array:
        return pa.array(descent.replay(_posterior_matrix(posteriors, num_domains))[0])

    top_domain_idx = F.array_position("posterior", F.array_max("posterior")) - 1
    domain = F.get(
        F.lit(classifier.domains).cast("array<string>"), top_domain_idx.cast("int")
    )
    return memberships.withColumns(
        {"domain": domain, "rate": rate_udf("posterior")}
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "posterior",
        "domain",
        "rate",
        "floor(rate + draw) AS copies",
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row ``copies`` times (see ``compute_mixing_rates``). Texts are reclassified to avoid a shuffle."""
    _, descent = _classify_and_fit_rates(docs, classifier, config)

    @F.arrow_udf("double")
    def rate_udf(texts: pa.Array) -> pa.Array:
        return W.map_slices(
            lambda chunk: pa.array(descent.replay(classifier.predict(chunk)[1])[0]),
            texts,
        )

    copies = F.floor(
        rate_udf(F.make_valid_utf8("text")) + _deterministic_uniform(config)
    ).cast("int")
    rows = docs.select(F.struct("*").alias("row"), copies.alias("copies"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
