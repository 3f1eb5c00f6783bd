"""Build training-ready token matrices with best-fit-decreasing packing (Ding et al., 2024)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    segment_sums,
)
from meterledger.llm.columns import select_id_and_text
from meterledger.llm.tokens import Vocabulary, pieces

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"
)
# ID values rarely repeat, so dictionary encoding only adds overhead. Small row groups keep reader memory low.
PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
}


class CapacityTree:
    """Segment tree indexed by free space. Each node stores the largest value in its range that some bin has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if present else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )

    def least_room(self, required_space: int) -> int | None:
        if self._greatest[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < required_space)
        return node - self._leaves


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items are placed longest first, with ties in input order."""
    bins: list[list[int]] = []
    tree = CapacityTree(capacity)
    bins_by_free_space = {}
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free_space = tree.least_room(lengths[index])
        if free_space is None:
            target_bin, free_space = [], capacity
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                tree.mark(free_space, False)
        target_bin.append(index)
        if free_space := free_space - lengths[index]:
            bins_by_free_space.setdefault(free_space, []).append(target_bin)
            tree.mark(free_space, True)
    return bins


def pack_matrices(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into one row per sequence, holding one row each of the ID and position matrices.

    ``input_ids`` and ``position_ids`` hold ``capacity`` integers of the NumPy ``dtype``. Positions restart
    at 0 for each segment. Past ``n_tokens``, positions are padded with 0 and IDs with the EOS ID.
    ``cu_seqlens`` holds the cumulative segment lengths starting at 0, and ``doc_ids`` and ``pieces``
    identify the source of each segment.

    Each task packs about ``pool_tokens`` tokens at a time to bound memory, and carries the least-filled
    sequence over to the next pool. Pieces of equal length are placed in input order, and ties between
    equally full sequences go to the most recently used one. No shuffle is required.

    A null or empty text yields only the EOS ID. A document longer than ``capacity`` is split into numbered
    pieces without dropping tokens. Duplicate rows and null document IDs are packed like any other row,
    empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool, bins in _pack_pools(
            pieces(batches, vocabulary, capacity), capacity, pool_tokens
        ):
            batch_size = max(1, (1 << 20) // capacity)
            for start in range(0, len(bins), batch_size):
                yield _build_sequence_batch(
                    pool,
                    bins[start : start + batch_size],
                    next_id + start,
                    vocabulary,
                    capacity,
                )
            next_id += len(bins)

    return select_id_and_text(documents).mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences to a new Parquet directory and return a DataFrame that reads them back."""
    sequences.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


class TokenMatrices(NamedTuple):
    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def to_matrices(sequences: pa.Table | pa.RecordBatch) -> TokenMatrices:
    """Convert one or more stored rows, as read by a training loop with PyArrow, to NumPy matrices."""
    dtype = sequences["dtype"][0].as_py()
    input_ids, position_ids = (
        flatten_bytes(sequences[name])[0].view(dtype).reshape(sequences.num_rows, -1)
        for name in ("input_ids", "position_ids")
    )
    return TokenMatrices(input_ids, position_ids, sequences["cu_seqlens"].to_pylist())


def _pack_pools(
    batches: Iterator[pa.RecordBatch], capacity: int, pool_tokens: int
) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    buffered_batches, buffered_tokens = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_tokens += batch["length"].to_numpy().sum()
        if buffered_tokens >= pool_tokens:
            pool = pa.concat_batches(buffered_batches)
            lengths = pool["length"].to_pylist()
            bins = best_fit_decreasing(lengths, capacity)
            bins.sort(key=lambda indices: -sum(lengths[i] for i in indices))
            buffered_batches = [pool.take(bins.pop())]
            buffered_tokens = 0
            yield pool, bins
    if buffered_batches:
        pool = pa.concat_batches(buffered_batches)
        yield pool, best_fit_decreasing(pool["length"].to_pylist(), capacity)


def _build_sequence_batch(
    pool: pa.RecordBatch,
    bins: list[list[int]],
    first_id: int,
    vocabulary: Vocabulary,
    capacity: int,
) -> pa.RecordBatch:
    dtype = np.dtype("<u2" if max(vocabulary.size, capacity) <= 1 << 16 else "<u4")
    segments = pool.take(np.concatenate(bins))
    bin_offsets = lengths_to_offsets(np.array([len(indices) for indices in bins]))
    lengths = segments["length"].to_numpy()
    n_tokens = segment_sums(lengths, bin_offsets)
    token_mask = np.arange(capacity) < n_tokens[:, None]

    input_ids = np.full(token_mask.shape, vocabulary.end_id, dtype)
    position_ids = np.zeros(token_mask.shape, dtype)
    input_ids[token_mask] = flatten_bytes(segments["ids"])[0].view("<u4")
    position_range = np.arange(capacity, dtype=dtype)
    position_ids[token_mask] = np.concatenate(
        [position_range[:length] for length in lengths.tolist()]
    )
    segment_ends = np.cumsum(lengths) - np.repeat(
        lengths_to_offsets(n_tokens)[:-1], np.diff(bin_offsets)
    )
    row_indices = np.arange(len(bins) + 1)
    return pa.record_batch(
        {
            "sequence_id": first_id + row_indices[:-1],
            "n_tokens": n_tokens,
            "dtype": [dtype.str] * len(bins),
            "input_ids": to_binary_array(
                input_ids.ravel(), row_indices * capacity
            ).cast(pa.binary()),
            "position_ids": to_binary_array(
                position_ids.ravel(), row_indices * capacity
            ).cast(pa.binary()),
            "cu_seqlens": to_list_array(
                np.insert(segment_ends, bin_offsets[:-1], 0).astype(np.int32),
                bin_offsets + row_indices,
            ),
            "doc_ids": to_list_array(segments["doc_id"], bin_offsets),
            "pieces": to_list_array(segments["piece"], bin_offsets),
        }
    )
