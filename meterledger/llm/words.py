"""Vectorized word tokenization and n-gram hashing that is deterministic across executors."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Bytes of text that a worker processes at a time. Intermediate arrays take about 40 times as much memory.
SLICE_BYTES = 2 << 20
# Added to each row's text size, so that a slice of empty texts is bounded as well.
ROW_OVERHEAD_BYTES = 64
# Odd multipliers, one for each 64-bit half of a sequence's hash.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes every input bit into all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """A text column tokenized on whitespace. ``bounds`` holds each text's word offsets; nulls have no words."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.byte_bounds = flatten_bytes(
            pc.ascii_lower(texts) if fold_case else texts
        )
        in_word = ~is_space(self.data)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.spellings = to_binary_array(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = self.spellings.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self.hashes = hashes[encoded.indices.to_numpy()]

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``size`` words, and each text's offsets into them.

        A shorter text yields a single shingle of all its words; a text without words yields none.
        """
        widths = np.minimum(self.counts, size)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return RollingHash(self.hashes)(
            starts, starts + np.repeat(widths, counts)
        ), lengths_to_offsets(counts)


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASES[0]):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), base, np.uint64)),
            out=self._prefixes[1:],
        )
        self._shifts = np.cumprod(
            np.full(len(values), pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into batches with about ``limit`` bytes of ``text`` each. A text is never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = consumed_bytes = 0
        while start < len(end_offsets):
            stop = min(
                int(
                    np.searchsorted(
                        end_offsets, consumed_bytes + limit - buffered_bytes
                    )
                )
                + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def apply_in_slices(
    func: Callable[..., pa.Array], **kwargs
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` so that it processes a text column one slice at a time."""
    bound_func = partial(func, **kwargs)

    def wrapper(texts: pa.Array) -> pa.Array:
        results = [
            bound_func(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays(results) if results else bound_func(texts)

    return wrapper
