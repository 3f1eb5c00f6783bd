"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash
in each bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few low
bits of each bin are stored (Li and Koenig, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.arrays import to_list_array, parent_indices
from meterledger.llm.words import HASH_BASES, Words, splitmix64, apply_in_slices

EMPTY_SENTINEL = np.uint64(2**64 - 1)
PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Fingerprinter:
    """b-bit MinHash fingerprinter. The defaults use 128 bytes per text, with an estimation error of about 0.03."""

    shingle: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle < 1 or self.bins < 1:
            raise ValueError("shingle and bins must be positive")
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be a power of two up to 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the full text's bit-packed bins as an array of longs, ignoring ASCII case and spacing.

        A text shorter than the shingle size is treated as one shingle. Null, empty and blank texts all
        have the same fingerprint.
        """
        return F.arrow_udf(apply_in_slices(self.of_texts), "array<long>")(
            text.cast("string")
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints, correcting for chance collisions."""
        unsigned_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        signed_mask = unsigned_mask - (unsigned_mask >> 63 << 64)

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(signed_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(first, second, count_mismatches),
            F.lit(0),
            lambda acc, n: acc + n,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = Words(texts, fold_case=True).shingles(self.shingle)
        min_hashes = np.full(len(texts) * self.bins, EMPTY_SENTINEL)
        np.minimum.at(
            min_hashes,
            parent_indices(offsets) * self.bins + self._bin_of(hashes),
            hashes,
        )
        min_hashes = self._densified(min_hashes.reshape(-1, self.bins))
        # Rehash with the bin index so that values copied by densification do not produce correlated collisions.
        low_bits = splitmix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64)
        ) & np.uint64((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = (low_bits.reshape(-1, len(shifts)) << shifts).sum(
            axis=1, dtype=np.uint64
        )
        return to_list_array(
            packed.view(np.int64),
            np.arange(len(texts) + 1) * (self.bins // len(shifts)),
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.int32)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share."""
        is_filled = min_hashes != EMPTY_SENTINEL
        # Skip probing if only one bin is filled (every sequence ends there) or none is (nothing to copy).
        is_trivial = is_filled.sum(axis=1) <= 1
        min_hashes[is_trivial] = min_hashes[is_trivial].min(
            axis=1, keepdims=True, initial=EMPTY_SENTINEL
        )
        text_idx, bin_idx = np.nonzero(~is_filled & ~is_trivial[:, None])
        probe_seeds = np.arange(self.bins, dtype=np.uint64)[:, None] * np.uint64(
            HASH_BASES[0]
        )
        attempts = 0
        while len(text_idx):
            num_probes = max(1, min(attempts + 2, PROBE_BATCH_SIZE // len(text_idx)))
            steps = np.arange(attempts + 1, attempts + 1 + num_probes, dtype=np.uint64)
            probes = self._bin_of(splitmix64(probe_seeds + steps))[bin_idx]
            hits = is_filled[text_idx[:, None], probes]
            found = hits.any(axis=1)
            source_bins = probes[found, hits[found].argmax(axis=1)]
            min_hashes[text_idx[found], bin_idx[found]] = min_hashes[
                text_idx[found], source_bins
            ]
            text_idx = text_idx[~found]
            bin_idx = bin_idx[~found]
            attempts = attempts + num_probes
        return min_hashes


def add_fingerprints(
    documents: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full text, in one pass without a shuffle.

    Null text is treated as empty. Identical texts and duplicate rows get identical fingerprints, null ids
    pass through, and empty input gives empty output. Other columns are preserved; an existing
    ``fingerprint`` column is replaced.
    """
    return documents.withColumn("fingerprint", fingerprinter.fingerprint(F.col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
