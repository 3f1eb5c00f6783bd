"""Hilbert curve sort keys for vectors, so that vectors close in sort order are also close in space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS, MOST_AXES, MOST_BITS = 63, 31, 20
# The curve bisects every axis in turn, so including a low-variance axis would only hurt locality.
MIN_SPREAD = 0.25
# The grid spans this many standard deviations on each side of the mean; outliers are clipped to the edge cells.
CLIP_STDDEVS = 3.0


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve on a uniform grid over the selected ``axes``, centred on ``centres``."""

    axes: list[int]
    centres: list[float]
    radius: float

    @classmethod
    def through(cls, means: np.ndarray, stddevs: np.ndarray) -> "Curve":
        """Build a curve over the highest-variance dimensions."""
        top_axes = np.argsort(-stddevs, kind="stable")[:MOST_AXES]
        axes = top_axes[stddevs[top_axes] >= MIN_SPREAD * stddevs.max()]
        return cls(
            axes.tolist(),
            means[axes].tolist(),
            CLIP_STDDEVS * float(stddevs.max()) or 1.0,
        )

    def position(self, vector: Column) -> Column:
        """Return the Hilbert index of a vector. Missing components are treated as 0."""
        bits = min(KEY_BITS // len(self.axes), MOST_BITS)

        def compute_index(components: pa.Array) -> pa.Array:
            offsets = (
                components.flatten().to_numpy().reshape(-1, len(self.axes))
                - self.centres
            )
            cells = np.clip(
                (offsets / self.radius + 1) * (1 << bits - 1), 0, (1 << bits) - 1
            )
            return pa.array(hilbert_index(cells.astype(np.int64), bits))

        components = F.array(
            *(F.coalesce(F.get(vector, axis), F.lit(0)) for axis in self.axes)
        )
        return F.arrow_udf(compute_index, "long")(components)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates using Skilling's (2004) transpose algorithm."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits

    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = index << 1 | (index ^ axis >> level) & 1
    return index
