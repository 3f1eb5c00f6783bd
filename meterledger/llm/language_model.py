"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution (over the vocabulary plus one unknown
token) and the maximum-likelihood estimate of each order. The mixture weights depend on the token's
context counts. They are fitted by expectation-maximisation on a held-out ("deleted") split of the
training documents, using counts from the retained split. The final estimates use counts from both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.arrays import lengths_to_offsets, segment_sums
from meterledger.llm.blocks import Block, BlockStore
from meterledger.llm.columns import uniform
from meterledger.llm.words import HASH_BASES, Words, splitmix64

# Sentinel hashes for the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
BEGIN = np.uint64(0x0123456789ABCDEF)
END = np.uint64(0xFEDCBA9876543210)
# Indices of each n-gram's two count columns, and of the two corpus splits.
TRAINING, RETAINED = 0, 1
REST, DELETED = 0, 1
# A bucket ID packs one bit field per order: the bit length of the context count, or 0 for an unseen context.
CLASS_BITS, CELL_BITS = 6, 7
MAX_ORDER, TOLERANCE = 5, 1e-5
SCORES_SCHEMA = (
    "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class UnigramStats:
    """A count column's index and its distinct and total unigram counts, including BOS tokens."""

    column: int
    distinct: int
    total: int


class TokenEstimates:
    """The count, bucket and probability estimates to interpolate for each token in a block."""

    def __init__(self, block: Block, order: int, stats: UnigramStats):
        words = Words(block.rows["text"], fold_case=True)
        self.bounds = lengths_to_offsets(words.counts + 1)
        token_indices = np.delete(
            np.arange(len(words) + 2 * len(words.counts)), _bos_positions(words)
        )
        counts = [
            block.totals(n, keys)[:, stats.column]
            for n, keys in enumerate(_hash_ngrams(words, order))
        ]
        n_docs = int(counts[0][0])
        self.vocabulary = stats.distinct - (n_docs > 0)
        self.train_tokens = stats.total - n_docs
        self.counts = counts[0][token_indices]

        # Every n-gram is followed by a token, so its count equals its count as a context.
        context_counts = [counts[n][token_indices - 1] for n in range(order - 1)]
        self.values = np.empty((order + 1, len(token_indices)))
        self.values[0], self.values[1] = 1 / (self.vocabulary + 1), self.counts / max(
            self.train_tokens, 1
        )
        self.buckets = np.full(len(token_indices), int(n_docs > 0))
        for n, context_count in enumerate(context_counts, 2):
            self.values[n] = counts[n - 1][token_indices] / np.maximum(context_count, 1)
            self.buckets = self.buckets << CLASS_BITS | np.frexp(context_count)[1]


@dataclass(frozen=True)
class MixtureWeights:
    """Per-bucket interpolation weights for the uniform estimate and each n-gram order."""

    order: int
    learned: dict[int, list[float]]

    def of(self, bucket: int) -> np.ndarray:
        """Return the weights for a bucket.

        A bucket with no held-out tokens falls back to the nearest fitted bucket whose contexts were
        seen at the same orders, or to equal weights over the usable estimates if there is none.
        """
        if bucket in self.learned:
            return np.array(self.learned[bucket])
        fitted_buckets = np.array(sorted(self.learned), np.int64)
        classes = _unpack_bucket_classes(np.array(bucket), self.order)
        fitted_classes = _unpack_bucket_classes(fitted_buckets, self.order)
        compatible = ((fitted_classes > 0) == (classes > 0)).all(axis=-1)
        if compatible.any():
            return np.array(
                self.learned[
                    fitted_buckets[compatible][
                        np.abs(fitted_classes[compatible] - classes)
                        .sum(axis=-1)
                        .argmin()
                    ]
                ]
            )
        usable_mask = _usable_orders_mask(bucket, self.order)
        return usable_mask / usable_mask.sum()


@dataclass(frozen=True)
class FittedModel:
    """The corpus blocks, their distributed n-gram counts and the fitted mixture weights."""

    blocks: BlockStore
    counts: list[DataFrame]
    training: UnigramStats
    weights: MixtureWeights

    def scores(self) -> DataFrame:
        return self.blocks.map(
            partial(_score_block, self.training, self.weights),
            SCORES_SCHEMA,
            *self.counts,
        )


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score all rows.

    Tokens are the ASCII-lowercased words followed by one EOS token. Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under a unigram model with add-0.5 smoothing) and ``score`` (log10 probability under the full model).
    All training n-grams are counted by their 64-bit hash, without pruning.

    A null or empty text yields only the EOS token, and long texts are not truncated. Duplicate rows
    are counted and scored separately, null IDs pass through, and a null filter value is treated as false.
    Without training data all scores are 0. Empty input gives empty output, and other columns are ignored.
    """
    return fit_model(documents, train_filter, order, held_out_fraction).scores()


def fit_weights(
    histogram: np.ndarray, estimates: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit the mixture weights that maximise the likelihood of tokens with these ``estimates`` (one row each).

    Each usable estimate gets a pseudocount of one so that its weight never reaches zero. This also makes
    the likelihood strictly concave, so EM is guaranteed to converge and runs without an iteration limit.
    """
    weights = usable_mask / usable_mask.sum()
    while True:
        expected_counts = (
            weights * (histogram / (estimates @ weights) @ estimates) + usable_mask
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if not np.isfinite(weights).all():
            raise ValueError("every token needs a usable estimate above zero")
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            return weights


def fit_model(
    documents: DataFrame,
    train_filter: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
) -> FittedModel:
    """Count n-grams one order at a time, then fit each bucket's weights independently on the executors."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    columns = (
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(train_filter, F.lit(False)),
    )
    corpus_df = documents.select(*columns).toDF("doc_id", "text", "learned")
    is_held_out = F.col("learned") & (
        uniform(F.lit("deleted"), F.col("doc_id")) < held_out_fraction
    )
    blocks = BlockStore(corpus_df.where(~is_held_out), corpus_df.where(is_held_out))
    counts = [
        blocks.count(partial(_extract_ngram_keys, n)) for n in range(1, order + 1)
    ]
    count_indices = (TRAINING, RETAINED)
    totals = (
        counts[0]
        .agg(
            *(
                F.sum(F.col(name)[n])
                for n in count_indices
                for name in ("distinct", "total")
            )
        )
        .first()
    )
    training_stats, retained_stats = (
        UnigramStats(n, totals[2 * n] or 0, totals[2 * n + 1] or 0)
        for n in count_indices
    )

    sum_columns = ["n", *(f"sum_{n}" for n in range(order + 1))]
    schema = "bucket long, cell long, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    cells_df = blocks.map(
        partial(_build_histogram, order, retained_stats), schema, *counts, part=DELETED
    )
    cells_df = cells_df.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
        histogram, *sums = (cells[name].to_numpy() for name in sum_columns)
        weights = fit_weights(
            histogram,
            np.column_stack(sums) / histogram[:, None],
            _usable_orders_mask(bucket, order),
        )
        return pa.table({"bucket": [bucket], "weights": [weights.tolist()]})

    weights_df = cells_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    return FittedModel(
        blocks,
        counts,
        training_stats,
        MixtureWeights(order, dict(weights_df.collect())),
    )


def _bos_positions(words: Words) -> np.ndarray:
    return lengths_to_offsets(words.counts + 2)[:-1]


def _hash_ngrams(words: Words, order: int) -> Iterator[np.ndarray]:
    """For each order, yield the hashes of the n-grams ending at every BOS, word and EOS token."""
    sentinel_positions = np.column_stack([words.bounds[:-1], words.bounds[1:]]).ravel()
    keys = token_hashes = np.insert(
        words.hashes, sentinel_positions, np.tile([BEGIN, END], len(words.counts))
    )
    yield keys
    for _ in range(order - 1):
        context_hashes = np.roll(keys, 1)
        context_hashes[_bos_positions(words)] = END
        keys = splitmix64(context_hashes * np.uint64(HASH_BASES[0]) + token_hashes)
        yield keys


def _extract_ngram_keys(
    order: int, block: Block
) -> tuple[np.ndarray, list[np.ndarray]]:
    words = Words(block.rows["text"], fold_case=True)
    *_, keys = _hash_ngrams(words, order)
    train_mask = np.repeat(
        block.rows["learned"].to_numpy(zero_copy_only=False), words.counts + 2
    )
    return keys, [train_mask, train_mask & (block.part == REST)]


def _unpack_bucket_classes(buckets: np.ndarray, order: int) -> np.ndarray:
    return (
        buckets[..., None] >> CLASS_BITS * np.arange(order)[::-1]
        & (1 << CLASS_BITS) - 1
    )


def _usable_orders_mask(bucket: int, order: int) -> np.ndarray:
    """Mask out orders with an unseen context, which have no estimate and must get zero weight."""
    return np.append(1.0, _unpack_bucket_classes(np.array(bucket), order) > 0)


def _build_histogram(
    order: int, retained_stats: UnigramStats, block: Block
) -> pa.Table:
    """Bin tokens into cells by their estimates, in steps of 0.5 in log2 space, to bound the rows per bucket."""
    estimates = TokenEstimates(block, order, retained_stats)
    cell_ids = estimates.buckets
    for values in estimates.values[1:]:
        log_bins = -2 * np.log2(np.maximum(values, 2.0 ** (0.5 - (1 << CELL_BITS) / 2)))
        cell_ids = cell_ids << CELL_BITS | log_bins.astype(np.int64)
    cells, inverse = np.unique(cell_ids, return_inverse=True)
    sums = {
        f"sum_{n}": np.bincount(inverse, values)
        for n, values in enumerate(estimates.values)
    }
    counts = np.bincount(inverse).astype(float)
    return pa.table(
        {"bucket": cells >> CELL_BITS * order, "cell": cells, "n": counts} | sums
    )


def _score_block(
    training_stats: UnigramStats, weights: MixtureWeights, block: Block
) -> pa.Table:
    estimates = TokenEstimates(block, weights.order, training_stats)
    buckets = np.unique(estimates.buckets)
    weight_matrix = np.array([weights.of(bucket) for bucket in buckets.tolist()]).T
    interpolated_probs = (
        weight_matrix[:, np.searchsorted(buckets, estimates.buckets)] * estimates.values
    ).sum(axis=0)
    unigram_probs = (estimates.counts + 0.5) / (
        estimates.train_tokens + 0.5 * (estimates.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "learned": block.rows["learned"],
            "n_tokens": np.diff(estimates.bounds),
            "n_known": segment_sums(estimates.counts > 0, estimates.bounds),
            "train_tokens": np.full(block.rows.num_rows, estimates.train_tokens),
            "base_score": segment_sums(
                np.log10(unigram_probs), estimates.bounds, np.float64
            ),
            "score": segment_sums(
                np.log10(interpolated_probs), estimates.bounds, np.float64
            ),
        }
    )
