"""Repetition-based document quality filters.

The metrics follow the repetition filters of Rae et al. (2021). This implementation also counts the
first occurrence of an n-gram, so its thresholds are about twice those in the paper.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    span_coverage_mask,
    to_list_array,
    parent_indices,
    segment_sums,
)
from meterledger.llm.columns import with_struct_fields
from meterledger.llm.words import RollingHash, Words, splitmix64, apply_in_slices

# Characters that are common in markup and code but rare in prose.
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)
METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    + ", dup_ngram_chars array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Shares are fractions of a document's word characters; a value at the limit passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_share: dict[int, float] = field(
        default_factory=lambda: {
            2: 0.8,
            3: 0.6,
            4: 0.5,
            5: 0.4,
            6: 0.35,
            8: 0.3,
            10: 0.25,
        }
    )
    max_line_share: float = 0.2
    max_symbol_share: float = 0.25


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, in a single pass with no shuffle.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``dup_line_chars`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` (words in windows that occur more than
    once), ``dup_ngram_chars`` (characters in duplicate n-grams, by ascending n), ``base_failed`` (too
    short, or too many repeated words), ``reason`` (the first failed rule, or null) and ``kept``.

    Null or empty text has all-zero metrics and fails as too short. Long texts are never truncated.
    Rows are evaluated independently, so duplicate rows and null ids pass through, and empty input
    yields empty output. Other columns are preserved unless an output column has the same name.
    """
    metrics = F.arrow_udf(
        apply_in_slices(_compute_metrics, rules=rules), METRICS_SCHEMA
    )(F.col("text").cast("string"))
    metrics_df = with_struct_fields(documents, metrics)
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )

    def exceeds_share(char_count: Column, max_share: float) -> Column:
        return char_count > max_share * F.col("word_chars")

    reason = F.when(too_short, "too_short").when(too_repetitive, "repeated_words")
    reason = reason.when(
        exceeds_share(F.col("dup_line_chars"), rules.max_line_share), "repeated_lines"
    )
    for index, (size, max_share) in enumerate(sorted(rules.max_ngram_share.items())):
        reason = reason.when(
            exceeds_share(F.col("dup_ngram_chars")[index], max_share),
            f"repeated_{size}_grams",
        )
    reason = reason.when(
        exceeds_share(F.col("n_symbols"), rules.max_symbol_share), "symbols"
    )
    result_columns = {
        "base_failed": too_short | too_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics_df.withColumns(result_columns)


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns only."""
    nested_df = documents.select(F.struct("*").alias("row"), "text")
    return evaluate_quality(nested_df, rules).where("kept").select("row.*")


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words(texts)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_lengths = words.ends - words.starts
    word_lengths -= np.bincount(
        np.searchsorted(words.starts, continuation_bytes, "right") - 1,
        minlength=len(words),
    )
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    sizes = sorted(rules.max_ngram_share)
    duplicate_masks = _mark_duplicate_ngrams(words, {*sizes, rules.repeat_window})
    ngram_chars = np.array(
        [
            segment_sums(word_lengths * duplicate_masks[size], words.bounds)
            for size in sizes
        ],
        np.int64,
    )
    n_dup_lines, dup_line_chars = _count_duplicate_lines(words, word_lengths)
    columns = [
        words.counts,
        segment_sums(word_lengths, words.bounds),
        np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[words.data]), words.byte_bounds)
        ),
        n_dup_lines,
        segment_sums(duplicate_masks[rules.repeat_window], words.bounds),
        dup_line_chars,
        to_list_array(ngram_chars.T.ravel(), np.arange(len(texts) + 1) * len(sizes)),
    ]
    return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "dup_ngram_chars"])


def _mark_duplicate_ngrams(words: Words, sizes: set[int]) -> dict[int, np.ndarray]:
    """Return, for each size, a mask of the words covered by an n-gram that repeats within the same text.

    An n-gram can only repeat if its prefix does, so each size only checks the start positions that
    were duplicates at the previous size.
    """
    text_indices = parent_indices(words.bounds)
    rolling_hash = RollingHash(words.hashes)
    salts = splitmix64(np.arange(len(words.counts), dtype=np.uint64))
    starts, masks = np.arange(len(words)), {}
    for size in sorted(sizes):
        starts = starts[starts + size <= words.bounds[1:][text_indices[starts]]]
        hashes = rolling_hash(starts, starts + size) ^ salts[text_indices[starts]]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        starts = starts[counts[inverse] > 1]
        masks[size] = span_coverage_mask(starts, starts + size, len(words))
    return masks


def _count_duplicate_lines(
    words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters in them."""
    in_line = words.data != ord("\n")
    newlines = np.flatnonzero(~in_line)
    line_offsets = np.union1d(words.byte_bounds, newlines + 1)
    lines = to_binary_array(
        words.data[in_line], line_offsets - np.searchsorted(newlines, line_offsets)
    )
    line_bounds = np.searchsorted(line_offsets, words.byte_bounds)
    line_chars = np.diff(
        lengths_to_offsets(word_lengths)[np.searchsorted(words.starts, line_offsets)]
    )
    keys = (
        parent_indices(line_bounds) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = line_chars > 0
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return segment_sums(is_duplicate, line_bounds), segment_sums(
        line_chars * is_duplicate, line_bounds
    )
