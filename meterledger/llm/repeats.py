"""Passage-level deduplication: remove long passages that occur more than once in the corpus, using recompression.

Recompression (Jeż, 2015) rewrites a text in rounds: it first merges each run of one symbol into a new
symbol, then each pair of a left and a right symbol. Whether a symbol forms depends only on its local
context, so identical passages get identical symbols in their interior. A symbol's name is a hash of its
parts and also determines the left/right split, so all tasks agree without a shared dictionary.

The first Spark pass counts the high-level symbols in the corpus. A symbol that occurs once proves that
every window containing its context is unique. The second pass counts the remaining windows by 128-bit hash.
Windows that contain no symbol, as in periodic text, also go to the second pass, so no duplicate is missed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    span_coverage_mask,
    to_list_array,
    segment_sums,
)
from meterledger.llm.blocks import Block, BlockStore
from meterledger.llm.columns import select_id_and_text
from meterledger.llm.words import HASH_BASES, RollingHash, Words, splitmix64

ROUNDS = 8
# Shorter symbols repeat by chance too often to be useful for pruning.
HIGH_LEVEL_WORDS = 4
CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


class Symbols(NamedTuple):
    """Symbols over word positions. Any text with the same context (words ``low`` to ``high``) yields the same symbol."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, keep_spacing: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the
    original input. Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word offsets,
    and the remaining ``text``. With ``keep_spacing`` each word keeps its trailing whitespace; otherwise
    words are joined by a single space.

    A null text or one with no words yields an empty string. Texts are never truncated. Duplicate rows
    count as repeats of each other, null ids pass through, empty input gives empty output, and other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")

    def symbol_keys(block: Block):
        return high_level_symbols(Words(block.rows["text"]).hashes, window).name, [None]

    def window_keys(block: Block):
        return _find_candidate_windows(block, Words(block.rows["text"]), window)[1], [
            None
        ]

    blocks = BlockStore(select_id_and_text(documents))
    symbol_counts = blocks.count(symbol_keys)
    window_counts = blocks.count(window_keys, symbol_counts)
    return blocks.map(
        partial(_clean_block, window, keep_spacing),
        CLEANED_SCHEMA,
        symbol_counts,
        window_counts,
    )


def high_level_symbols(word_hashes: np.ndarray, window: int) -> Symbols:
    """Return the symbols that first become high-level in some round and whose context fits in a window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    results = [symbols.take(positions[:0])]
    for round_index in range(ROUNDS if len(word_hashes) else 0):
        symbols, promoted = _merge_pairs(_merge_runs(symbols, word_hashes), round_index)
        results.append(
            promoted.take(np.flatnonzero(promoted.high - promoted.low <= window))
        )
    return Symbols(*map(np.concatenate, zip(*results)))


def _merge_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Merge each run of identical symbols into one symbol.

    A run must end if the next word differs from its first word; otherwise it also depends on the neighbour's context.
    """
    name, start, end, low, high = symbols
    prev_low, next_high = _neighbour_extents(symbols)
    may_extend_left = word_hashes.take(start - 1, mode="clip") == word_hashes[end - 1]
    may_extend_right = word_hashes.take(end, mode="clip") == word_hashes[start]
    low = np.minimum(low, np.where(may_extend_left, prev_low, start - 1))
    high = np.maximum(high, np.where(may_extend_right, next_high, end + 1))

    run_starts = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    lengths = np.diff(run_starts, append=len(name))
    runs = np.flatnonzero(lengths > 1)
    name = name[run_starts]
    name[runs] = splitmix64(
        name[runs] + lengths[runs].astype(np.uint64) * np.uint64(HASH_BASES[1])
    )
    low = np.minimum.reduceat(low, run_starts)
    high = np.maximum.reduceat(high, run_starts)
    return Symbols(name, start[run_starts], end[run_starts + lengths - 1], low, high)


def _merge_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, Symbols]:
    """Merge left/right pairs. Return the next level and the pairs that are high-level although neither part was."""
    name, start, end, low, high = symbols
    is_left = name >> np.uint64(round_index) & np.uint64(1) == 0
    prev_low, next_high = _neighbour_extents(symbols)
    # A left symbol can only pair with the next one, and a right symbol with the previous one.
    low = np.where(is_left, low, np.minimum(low, prev_low))
    high = np.where(is_left, np.maximum(high, next_high), high)

    left = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    right = left + 1
    max_part_length = np.maximum(end[left] - start[left], end[right] - start[right])
    promoted = left[
        (max_part_length < HIGH_LEVEL_WORDS)
        & (end[right] - start[left] >= HIGH_LEVEL_WORDS)
    ]
    name, end = name.copy(), end.copy()
    name[left] = splitmix64(name[left] * np.uint64(HASH_BASES[0]) + name[right])
    end[left], low[left] = end[right], low[right]
    keep_mask = np.ones(len(name), bool)
    keep_mask[right] = False
    merged = Symbols(name, start, end, low, high)
    return merged.take(np.flatnonzero(keep_mask)), merged.take(promoted)


def _neighbour_extents(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's ``low`` and the next symbol's ``high``, using out-of-range sentinels at both ends."""
    return np.insert(symbols.low[:-1], 0, -1), np.append(
        symbols.high[1:], symbols.end[-1] + 1
    )


def _find_candidate_windows(
    block: Block, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the windows that contain no symbol unique in the corpus."""
    symbols = high_level_symbols(words.hashes, window)
    unique = symbols.take(block.totals(0, symbols.name)[:, 0] == 1)
    pruned = span_coverage_mask(
        np.maximum(unique.high - window, 0), unique.low + 1, len(words) + 1
    )
    starts = words.window_starts(window)
    starts = starts[~pruned[starts]]
    hash_halves = [
        RollingHash(words.hashes, base)(starts, starts + window) for base in HASH_BASES
    ]
    return starts, np.column_stack(hash_halves)


def _clean_block(window: int, keep_spacing: bool, block: Block) -> pa.Table:
    words = Words(block.rows["text"])
    starts, hashes = _find_candidate_windows(block, words, window)
    starts = starts[block.totals(1, hashes)[:, 0] > 1]
    removed = span_coverage_mask(starts, starts + window, len(words))
    n_removed = segment_sums(removed, words.bounds)

    parts = _words_with_spacing(words) if keep_spacing else words.spellings
    remaining_words = to_list_array(
        parts.filter(~removed), lengths_to_offsets(words.counts - n_removed)
    )
    text = pc.binary_join(
        remaining_words, pa.scalar(b"" if keep_spacing else b" ", pa.large_binary())
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": _mask_to_spans(removed, words.bounds),
            "text": text.cast(pa.binary()).view(pa.string()),
        }
    )


def _words_with_spacing(words: Words) -> pa.Array:
    """Return each word with its trailing whitespace. The first word of a text also keeps its leading whitespace."""
    has_words = words.counts > 0
    offsets = np.union1d(
        np.delete(words.starts, words.bounds[:-1][has_words]), words.byte_bounds
    )
    return to_binary_array(words.data, offsets).take(
        np.searchsorted(offsets, words.starts, "right") - 1
    )


def _mask_to_spans(mask: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[doc_offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    ends = np.flatnonzero(mask & is_boundary[1:]) + 1
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(spans, span_offsets)
