"""Resample a corpus to target domain weights when domain membership is probabilistic.

At sampling rate r, a document with t tokens and posteriors p adds an expected r * t * p tokens to the
domain totals. Per-document rates are fitted by projected gradient descent with momentum (Beck and
Teboulle, 2009) on the squared error of those totals. Each step is one Spark aggregation, and only the
totals are collected to the driver. A document's rate is recomputed by replaying the short step
history, so no per-document state is stored between steps.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.columns import let, uniform, unique_column_name
from meterledger.llm.domains import DomainClassifier, json_literal, split_words
from meterledger.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. Each entry in ``steps`` holds the per-domain gradient followed by the momentum.

    ``targets`` and ``expected`` are token totals in domain order. ``memberships`` is the
    materialized table of the rows that the rates were fitted on.
    """

    classifier: DomainClassifier
    memberships: DataFrame
    max_rate: float
    start: float
    steps: list[list[float]]
    targets: list[float]
    expected: list[float]

    def rate(self, posteriors: Column) -> Column:
        def apply_step(last_rates: Column, step: Column) -> Column:
            gradient = reduce(
                add, (posteriors[n] * step[n] for n in range(len(self.targets)))
            )
            next_rate = (
                last_rates[0]
                + step[len(self.targets)] * (last_rates[0] - last_rates[1])
                - gradient
            )
            return F.array(
                F.least(F.greatest(next_rate, F.lit(0.0)), F.lit(self.max_rate)),
                last_rates[0],
            )

        steps = json_literal(self.steps, "array<array<double>>")
        return F.aggregate(
            steps, json_literal([self.start] * 2, "array<double>"), apply_step
        )[0]

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (words), ``posteriors``, ``rate`` and sampled ``copies`` per fitted row.

        The source text is not re-read. A null or empty text has zero tokens and the posteriors of a
        text with no evidence. Rows with the same ID and text get the same number of copies.
        """
        rates_df = self.memberships.withColumn("rate", self.rate(F.col("posteriors")))
        return rates_df.withColumn(
            "copies", _sample_copy_count(F.col("rate"), F.col("digest"), seed)
        ).drop("digest")

    def resample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row repeated by its ``copies`` count (see ``rates``), keeping the input columns.

        Texts are reclassified instead of joined to their rates, which avoids a shuffle and also
        supports unseen documents.
        """
        rate = let(self.classifier.posteriors(split_words(F.col("text"))), self.rate)
        copy_col = unique_column_name(documents, "copy")
        repeats = F.array_repeat(
            F.lit(0), _sample_copy_count(rate, _document_digest(), seed)
        )
        return documents.withColumn(copy_col, F.explode(repeats)).drop(copy_col)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    max_steps: int | None = None,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit rates in [0, ``max_rate``] so the expected domain totals match ``total_tokens`` split by ``weights``.

    The default total uses the highest-weighted domain (the first, on ties) for exactly one epoch.
    Infeasible targets are approximated as closely as the bounds allow. Gradient descent stops when no
    domain total changes by more than ``tolerance`` times the overall total. A warning is logged if
    ``max_steps`` is reached before convergence.

    All rows count, without truncation: duplicates count separately, and null or empty texts have zero
    tokens. If the corpus has no tokens, every rate is ``min(1, max_rate)``. Other columns are ignored.
    """
    proportions = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    if (
        set(weights) - set(classifier.domains)
        or proportions.min() < 0
        or not proportions.sum() > 0
    ):
        raise ValueError(
            "weights must be of the classifier's domains, non-negative and not all zero"
        )
    proportions /= proportions.sum()
    memberships_df = materialize(
        _compute_memberships(documents, classifier), "memberships"
    )
    n_tokens = F.col("n_tokens")
    posteriors = [F.col("posteriors")[n] for n in range(len(proportions))]

    def collect_sums(df: DataFrame, exprs: list[Column]) -> np.ndarray:
        return np.array([value or 0.0 for value in df.agg(*map(F.sum, exprs)).first()])

    # Errors are weighted by the inverse of this matrix, which makes 1 the largest stable step size.
    gram_matrix = collect_sums(
        memberships_df, [n_tokens * a * b for a in posteriors for b in posteriors]
    ).reshape(len(proportions), -1)
    preconditioner = np.linalg.pinv(gram_matrix, 1e-9, hermitian=True)
    available_tokens = gram_matrix.sum(axis=1)
    token_budget = (
        available_tokens[proportions.argmax()] / proportions.max()
        if total_tokens is None
        else total_tokens
    )
    initial_rate = float(
        min(
            token_budget / available_tokens.sum() if available_tokens.any() else 1,
            max_rate,
        )
    )
    targets = token_budget * proportions
    expected = initial_rate * available_tokens
    mixture = Mixture(
        classifier,
        memberships_df,
        float(max_rate),
        initial_rate,
        [],
        targets.tolist(),
        expected.tolist(),
    )

    def compute_loss(totals: np.ndarray) -> float:
        return (totals - targets) @ preconditioner @ (totals - targets)

    prev_expected, steps_since_restart = expected, 0
    for iteration in count() if available_tokens.any() else ():
        if iteration == max_steps:
            log.warning("the rates had not converged after %d steps", iteration)
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = preconditioner @ (
            expected + momentum * (expected - prev_expected) - targets
        )
        mixture = replace(
            mixture, steps=[*mixture.steps, [*gradient.tolist(), momentum]]
        )
        weighted_df = memberships_df.withColumn(
            "drawn", n_tokens * mixture.rate(F.col("posteriors"))
        )
        prev_expected = expected
        expected = collect_sums(
            weighted_df, [F.col("drawn") * posterior for posterior in posteriors]
        )
        if np.abs(expected - prev_expected).max() <= tolerance * token_budget:
            break
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(expected) < compute_loss(prev_expected)
            else 0
        )
    return replace(mixture, expected=expected.tolist())


def _compute_memberships(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    words_df = documents.select(
        "doc_id",
        _document_digest().alias("digest"),
        split_words(F.col("text")).alias("words"),
    )
    return words_df.select(
        "doc_id",
        "digest",
        F.size("words").cast("long").alias("n_tokens"),
        classifier.posteriors(F.col("words")).alias("posteriors"),
    )


def _document_digest() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_copy_count(rate: Column, digest: Column, seed: int) -> Column:
    """Stochastically round ``rate`` so that the expected number of copies equals the rate."""
    return F.floor(rate + uniform(F.lit(seed), digest)).cast("int")
