"""Pack a stream of documents into sequences using bounded-space best-fit bin packing.

Csirik and Johnson (2001) showed that closing the fullest bin instead of the oldest preserves the
worst-case guarantee of unbounded best fit with only a few open bins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterledger.llm.columns import select_id_and_text
from meterledger.llm.tokens import Vocabulary, pieces

PLACEMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """Track up to ``limit`` non-full bins. Bit ``n`` of a bitset is set if some bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.opened = 0
        self._open = 0
        self._bits = 0
        self._with_room: dict[int, list[int]] = {}

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin ID and the item's offset."""
        free_space = self._least_room(length)
        if free_space is not None:
            bin_id = self._take(free_space)
        else:
            if length < self.capacity and self._open == self.limit:
                self._take(self._least_room(1))
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            self._with_room.setdefault(free_space - length, []).append(bin_id)
            self._bits |= 1 << free_space - length
            self._open += 1
        return bin_id, self.capacity - free_space

    def _least_room(self, required_space: int) -> int | None:
        candidate_bits = self._bits >> required_space
        return (
            required_space + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else None
        )

    def _take(self, free_space: int) -> int:
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._bits ^= 1 << free_space
        self._open -= 1
        return bin_id


def pack_online(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    open_bins: int = 512,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``.

    Each partition is tokenized and packed in a single pass with its own ``open_bins``. No shuffle is
    required, and a failed task can simply be retried. Pieces tokenized in the same batch are
    placed longest first, with ties in row order. ``sequence_id`` is unique but not consecutive, and
    the pieces in a sequence are contiguous from offset 0.

    A null or empty text yields only the EOS ID. Only documents longer than ``capacity`` are split, into
    full-length pieces and a remainder. Duplicate rows and null document IDs are packed like any other
    row, empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first_id = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, vocabulary, capacity):
            lengths = batch["length"].to_numpy()
            sort_order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(sort_order), 2), np.int64)
            placements[sort_order] = [
                bins.place(length) for length in lengths[sort_order].tolist()
            ]
            packed_batch = batch.append_column(
                "sequence_id", pa.array(placements[:, 0] + first_id)
            )
            yield packed_batch.append_column("offset", pa.array(placements[:, 1]))

    return select_id_and_text(documents).mapInArrow(pack_partition, PLACEMENT_SCHEMA)
