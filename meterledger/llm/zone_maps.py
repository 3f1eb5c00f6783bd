"""Per-task search for ``vector_blocks``: zone map pruning and top-k selection for each score window.

A block's zone map holds the minimum and maximum of each dimension and of the label. By interval
arithmetic, an inner product with any vector in the block is bounded below by the sum of the smallest
possible product in each dimension, and above by the sum of the largest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Doubles represent every integer up to this limit, so fast floating-point matrix products are exact.
FLOAT64_EXACT_LIMIT = 2**53


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None, filler: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, padded or truncated to ``width`` (default: the longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full(
        (len(lengths), lengths.max(initial=1) if width is None else width),
        filler,
        np.int64,
    )
    col_idx = concat_ranges(np.zeros_like(lengths), lengths)
    in_bounds = col_idx < matrix.shape[1]
    matrix[
        parent_indices(lengths_to_offsets(lengths))[in_bounds], col_idx[in_bounds]
    ] = pc.list_flatten(lists).to_numpy()[in_bounds]
    return matrix


@dataclass(frozen=True)
class TopKSpec:
    """Selects the top ``count`` rows per window, among rows whose label matches or differs from the anchor's."""

    count: int
    same_label: bool


class ZoneMapBounds:
    """Score and label bounds derived from zone maps. Matrices are anchors by blocks or anchors by windows."""

    def __init__(self, zone_maps: pa.Table, anchors: pa.RecordBatch, spec: TopKSpec):
        lows, highs = (
            _to_matrix(zone_maps[name]).astype(float) for name in ("low", "high")
        )
        self.vectors = to_padded_matrix(anchors["vector"], lows.shape[1]).astype(float)
        if (
            np.abs(self.vectors) @ np.maximum(-lows, highs).max(axis=0)
        ).max() >= FLOAT64_EXACT_LIMIT:
            raise ValueError(
                "scores could exceed 2**53 and would not be exact; use a smaller scale"
            )
        positive = np.maximum(self.vectors, 0)
        negative = np.minimum(self.vectors, 0)
        self.lower = positive @ lows.T + negative @ highs.T
        self.upper = positive @ highs.T + negative @ lows.T

        self.ids = anchors["anchor_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        min_labels = zone_maps["least_label"].to_numpy()
        max_labels = zone_maps["greatest_label"].to_numpy()
        some_same = (min_labels <= self.labels[:, None]) & (
            self.labels[:, None] <= max_labels
        )
        all_same = some_same & (min_labels == max_labels)
        self._some_fit, all_eligible = (
            (some_same, all_same) if spec.same_label else (~all_same, ~some_same)
        )

        self.floors = to_padded_matrix(anchors["floors"], filler=FLOAT64_EXACT_LIMIT)
        self.ceilings = to_padded_matrix(anchors["ceilings"])
        # A block that can fill a window's top k on its own raises the window's floor before any block is read.
        fills_top_k = all_eligible & (zone_maps["n_ids"].to_numpy() > spec.count)
        for floors, ceilings in zip(self.floors.T, self.ceilings.T):
            guaranteed_scores = np.where(
                fills_top_k & (self.upper <= ceilings[:, None]),
                self.lower,
                -FLOAT64_EXACT_LIMIT,
            ).max(axis=1)
            np.maximum(floors, guaranteed_scores.astype(np.int64), out=floors)

    def must_read(self, blocks: slice = slice(None)) -> np.ndarray:
        """Return a mask of the blocks that may hold a row for any of an anchor's windows, given the current floors."""
        overlaps = np.zeros_like(self._some_fit[:, blocks])
        for floors, ceilings in zip(
            self.floors.T[:, :, None], self.ceilings.T[:, :, None]
        ):
            overlaps |= np.maximum(self.lower[:, blocks], floors) <= np.minimum(
                self.upper[:, blocks], ceilings
            )
        return overlaps & self._some_fit[:, blocks]


def top_k_rows(
    blocks: pa.Table, anchors: pa.RecordBatch, spec: TopKSpec
) -> tuple[np.ndarray, ...]:
    """Return the anchor index, window index, id and score of the top-k rows, by descending score and then id.

    Blocks with the highest mean upper bound are scanned first. Once a window has k rows its floor is
    raised, which prunes further blocks.
    """
    bounds = ZoneMapBounds(blocks, anchors, spec)
    shape = (*bounds.floors.shape, spec.count)
    best_scores = np.full(shape, -FLOAT64_EXACT_LIMIT)
    best_ids = np.zeros(shape, np.int64)
    for block_idx in np.argsort(-bounds.upper.mean(axis=0)):
        active_anchors = np.flatnonzero(
            bounds.must_read(slice(block_idx, block_idx + 1))
        )
        if not len(active_anchors):
            continue
        ids, labels = (
            blocks[name][block_idx].values.to_numpy() for name in ("ids", "labels")
        )
        data = blocks["vectors"][block_idx].as_buffer()
        vectors = np.frombuffer(
            data, f"<i{len(data) // (len(ids) * bounds.vectors.shape[1])}"
        )
        products = bounds.vectors[active_anchors] @ vectors.reshape(
            len(ids), -1
        ).T.astype(float)

        is_eligible = (bounds.labels[active_anchors, None] == labels) == spec.same_label
        active_idx, row_idx = np.nonzero(
            is_eligible
            & (products >= bounds.floors[active_anchors].min(axis=1, keepdims=True))
        )
        anchor_idx = active_anchors[active_idx]
        scores = products[active_idx, row_idx, None].astype(np.int64)
        candidate_ids = ids[row_idx, None]
        is_better = (scores > best_scores[anchor_idx, :, -1]) | (
            candidate_ids < best_ids[anchor_idx, :, -1]
        )
        in_window = (bounds.floors[anchor_idx] <= scores) & (
            scores <= bounds.ceilings[anchor_idx]
        )
        hit_idx, window_idx = np.nonzero(
            in_window & is_better & (candidate_ids != bounds.ids[anchor_idx, None])
        )
        _merge_top_k(
            best_scores,
            best_ids,
            anchor_idx[hit_idx] * shape[1] + window_idx,
            scores[hit_idx, 0],
            candidate_ids[hit_idx, 0],
        )
        np.maximum(bounds.floors, best_scores[:, :, -1], out=bounds.floors)
    is_filled = best_scores > -FLOAT64_EXACT_LIMIT
    return *np.nonzero(is_filled)[:2], best_ids[is_filled], best_scores[is_filled]


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    slots: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge candidates into the top-k arrays in place. ``slots`` holds their flattened (anchor, window) indices."""
    k = best_scores.shape[-1]
    unique_slots = np.unique(slots)
    slot_scores = best_scores.reshape(-1, k)
    slot_ids = best_ids.reshape(-1, k)
    slots = np.append(np.repeat(unique_slots, k), slots)
    scores = np.append(slot_scores[unique_slots], scores)
    ids = np.append(slot_ids[unique_slots], ids)
    order = np.lexsort((ids, -scores, slots))
    top_k_idx = order[
        np.searchsorted(slots[order], unique_slots)[:, None] + np.arange(k)
    ]
    slot_scores[unique_slots], slot_ids[unique_slots] = (
        scores[top_k_idx],
        ids[top_k_idx],
    )


def _to_matrix(equal_length_lists: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(equal_length_lists)
        .to_numpy()
        .reshape(len(equal_length_lists), -1)
    )
