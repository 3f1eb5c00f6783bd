import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger.llm.language_model import (
    CLASS_BITS,
    MixtureWeights,
    fit_model,
    fit_weights,
    score_documents,
)
from meterledger.llm.queries import language_model_scores
from tests.llm.corpus import (
    tokenize_lowercase,
    create_documents_df,
    records,
    read_stored_rows,
    with_conflicting_columns,
)

BEGIN, END = ("begin",), ("end",)


class ReferenceModel:
    """Counter-based reference implementation of the language model, using supplied mixture weights."""

    def __init__(self, texts):
        self.ngrams, self.contexts = Counter(), Counter()
        for text in texts:
            for ngram in self.trigrams(text):
                self.ngrams.update(ngram[n:] for n in range(3))
                self.contexts.update(ngram[n:2] for n in range(3))
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    @staticmethod
    def trigrams(text) -> list[tuple]:
        tokens = [BEGIN, BEGIN, *tokenize_lowercase(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, text) -> tuple:
        counts = [self.ngrams[ngram[2:]] for ngram in self.trigrams(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (self.vocabulary + 1)))
            for count in counts
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            total,
            pytest.approx(score, rel=1e-9),
        )

    def probability(self, ngram: tuple, weights: MixtureWeights) -> float:
        context_counts = [self.contexts[ngram[n:2]] for n in (2, 1, 0)]
        bucket = (
            1 << CLASS_BITS | context_counts[1].bit_length()
        ) << CLASS_BITS | context_counts[2].bit_length()
        estimates = [
            self.ngrams[ngram[n:]] / max(count, 1)
            for n, count in zip((2, 1, 0), context_counts)
        ]
        return weights.of(bucket) @ [1 / (self.vocabulary + 1), *estimates]


def chain(seed: int, length: int) -> str:
    """Generate text from a second-order Markov chain with mostly deterministic transitions."""
    rng, word_ids = random.Random(seed), [0, seed % 5]
    for _ in range(length):
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + 1) % 23
            if rng.random() < 0.8
            else rng.randrange(23)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def get_base_metrics(row: dict) -> tuple:
    return row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]


def test_scores_match_reference_model(spark, awkward_rows):
    rows = awkward_rows[:-1] + [(100 + n, chain(n, 80)) for n in range(200)]
    model = fit_model(
        with_conflicting_columns(create_documents_df(spark, rows)),
        F.col("doc_id") % 4 != 0,
    )
    reference = ReferenceModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    )
    scored = sorted(
        records(model.scores()), key=lambda row: (row["doc_id"] or 0, row["n_tokens"])
    )
    for row, (doc_id, text) in zip(
        scored,
        sorted(rows, key=lambda r: (r[0] or 0, len(tokenize_lowercase(r[1])))),
        strict=True,
    ):
        if doc_id in (0, None):
            continue
        assert (row["doc_id"], *get_base_metrics(row)) == (
            doc_id,
            *reference.base(text),
        )
        score = sum(
            math.log10(reference.probability(ngram, model.weights))
            for ngram in reference.trigrams(text)
        )
        assert row["score"] == pytest.approx(score, rel=1e-9)

    tokens = [ngram[0] for ngram in reference.ngrams if len(ngram) == 1] + ["unknown"]
    for context in [(BEGIN, BEGIN), ("w3", "w4"), ("one", "w4"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, token), model.weights) for token in tokens
        ) == pytest.approx(1)
    held_out = [
        row
        for row in scored
        if not row["learned"] and 100 <= (row["doc_id"] or 0) < 300
    ]
    assert sum(row["score"] for row in held_out) > 0.5 * sum(
        row["base_score"] for row in held_out
    )


def test_expectation_maximisation_recovers_true_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.1, 0.1, 0.1], [0, 0, 0.1, 0.9], [0, 0, 0, 0]]
    ).T
    true_weights = np.array([0.2, 0.5, 0.3, 0])
    assert fit_weights(
        1e7 * components @ true_weights, components, np.array([1.0, 1, 1, 0])
    ) == pytest.approx(true_weights, abs=2e-3)


def test_counts_all_tokens_in_text_longer_than_a_block(spark, awkward_rows):
    (row,) = records(
        score_documents(
            create_documents_df(spark, awkward_rows[-1:]), F.lit(True), order=1
        )
    )
    assert row["n_tokens"] == row["n_known"] == row["train_tokens"] == 520_001


def test_handles_empty_training_set(spark):
    scored = records(
        score_documents(
            create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(None), order=2
        )
    )
    assert sorted((*get_base_metrics(row), row["score"]) for row in scored) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]
    assert (
        records(score_documents(create_documents_df(spark, []), F.lit(True), order=1))
        == []
    )


def test_query_outperforms_baseline_on_held_out_documents(spark, small_dir):
    texts = dict(read_stored_rows(small_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    scored = records(language_model_scores(spark, small_dir))
    assert {row["doc_id"]: get_base_metrics(row) for row in scored} == {
        doc_id: reference.base(text) for doc_id, text in texts.items()
    }
    assert {row["doc_id"] for row in scored if row["held_out"]} == held_out
    assert (
        sum(row["score"] - row["base_score"] for row in scored if row["held_out"]) > 0
    )


def test_fit_weights_converges_for_nearly_equal_estimates():
    # Convergence is slow here: after 200 iterations the first weight is still below 0.7.
    estimates = np.array([[0.53, 0.47], [0.47, 0.53]])
    usable_mask = np.ones(2)
    histogram = 1e9 * estimates @ [0.9, 0.1]
    assert fit_weights(histogram, estimates, usable_mask) == pytest.approx(
        [0.9, 0.1], abs=0.01
    )
    with np.errstate(all="ignore"), pytest.raises(ValueError, match="above zero"):
        fit_weights(histogram, np.zeros((2, 2)), usable_mask)
