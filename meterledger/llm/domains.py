"""Document domain classifier that scores text using only built-in Spark functions.

Spark selects discriminative words from a bounded labelled sample, and a multinomial logistic regression is
fitted on binary word-presence features. Unlike naive Bayes, it does not double-count correlated words, such
as the function words of one language, so its posteriors can be used as domain proportions.
"""

import json
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.columns import select_id_and_text, let
from meterledger.llm.regression import fit_softmax
from meterledger.sources.scratch import ScratchTable

# The chi-square threshold is high enough to avoid selecting features by chance, even among a million words.
MIN_CHI_SQUARE, MIN_DOCUMENTS = 30.0, 3


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_vocabulary_indices(vocabulary: Sequence[str], words: Column) -> Column:
    """Return the distinct ``vocabulary`` indices of ``words``, skipping out-of-vocabulary words.

    Spark map lookups are linear scans, so the vocabulary is hashed into small maps, roughly one per word.
    This makes the lookup cost independent of the vocabulary size.
    """
    buckets = [{} for _ in range(len(vocabulary) + 1)]
    for index, word in enumerate(vocabulary):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = index
    hash_table = json_literal(buckets, "array<map<string, int>>")

    def lookup_index(word: Column) -> Column:
        return F.get(
            hash_table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        )[word]

    return F.array_compact(F.array_distinct(F.transform(words, lookup_index)))


@dataclass(frozen=True)
class DomainClassifier:
    """Linear model with one logit per domain: ``baseline`` holds the intercepts, ``evidence`` the word weights."""

    domains: tuple[str, ...]
    baseline: list[float]
    evidence: dict[str, list[float]]

    def posteriors(self, words: Column) -> Column:
        """Return the probability of each domain given which vocabulary words are present."""
        word_weights = json_literal(
            list(self.evidence.values()), "array<array<double>>"
        )
        logits = F.aggregate(
            lookup_vocabulary_indices(list(self.evidence), words),
            json_literal(self.baseline, "array<double>"),
            lambda acc, index: F.zip_with(acc, word_weights[index], lambda a, b: a + b),
        )

        def exponentiate(logits: Column) -> Column:
            return F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))

        def normalize(weights: Column) -> Column:
            total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
            return F.transform(weights, lambda weight: weight / total)

        return let(let(logits, exponentiate), normalize)


def fit_classifier(
    documents: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 10_000,
) -> DomainClassifier:
    """Fit a classifier on the documents that ``labelled`` (``doc_id``, ``domain``) assigns to one of ``domains``.

    At most ``max_labelled`` labels are sampled by hash, each with one text (the maximum, if its id has
    several). This bounds the data that is broadcast and collected; every discriminative word in the sample is
    kept. Duplicate labels count once, and labels with a null or an unknown domain are ignored. With no labels,
    all domains are equally likely. The corpus is scanned once, to extract the sampled documents' words.
    """
    labels = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "domain")
    labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("domain").isin(*domains)
    ).distinct()
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_labelled)
    grouped_docs = (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "domain")
    )
    examples = ScratchTable(
        grouped_docs.agg(F.array_distinct(split_words(F.max("text"))).alias("words")),
        "examples",
    )
    classifier = _fit_from_examples(examples.rows, domains)
    examples.discard()
    return classifier


def _fit_from_examples(examples: DataFrame, domains: Sequence[str]) -> DomainClassifier:
    """Fit on rows of ``domain`` and distinct ``words``. Rows with the same features are grouped into one pattern."""
    count_exprs = [
        F.count_if(F.col("domain") == name).alias(f"n_{n}")
        for n, name in enumerate(domains)
    ]
    domain_sizes = np.array(examples.agg(*count_exprs).first(), float)
    if np.count_nonzero(domain_sizes) < 2:
        return DomainClassifier(tuple(domains), np.log(domain_sizes + 0.5).tolist(), {})

    occurrences = examples.select("domain", F.explode("words").alias("word"))
    counts = [F.col(f"n_{n}") for n in range(len(domains))]
    rate = reduce(add, counts) / float(domain_sizes.sum())
    deviations = (
        F.pow(count - rate * size, 2) / size
        for count, size in zip(counts, domain_sizes.tolist())
        if size
    )
    chi_square = F.try_divide(reduce(add, deviations), rate * (1 - rate))
    selected_words = (
        occurrences.groupBy("word")
        .agg(*count_exprs)
        .where(chi_square >= MIN_CHI_SQUARE)
    )
    selected_words = selected_words.where(reduce(add, counts) >= MIN_DOCUMENTS)
    vocab = sorted(selected_words.select("word").toArrow()["word"].to_pylist())

    # The index after the last word is the intercept feature, which is present in every pattern.
    pattern = F.array_append(
        F.sort_array(lookup_vocabulary_indices(vocab, F.col("words"))), len(vocab)
    ).alias("pattern")
    patterns = (
        examples.groupBy(pattern)
        .agg(*count_exprs)
        .withColumn("order", F.xxhash64("pattern"))
        .toArrow()
    )
    features, *examples_per_domain, _ = (
        column.combine_chunks() for column in patterns.sort_by("order").columns
    )
    coefficients = fit_softmax(
        features.values.to_numpy(),
        features.offsets.to_numpy(),
        np.array(examples_per_domain),
    )
    *word_weights, intercepts = coefficients.T.tolist()
    return DomainClassifier(tuple(domains), intercepts, dict(zip(vocab, word_weights)))
