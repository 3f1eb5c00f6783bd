"""Task-local search for the Jaccard join, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted in a global order, rarest first. ``slack`` is the number of shingles a set can lose
and still be similar to another. Two similar sets share at least ``k`` of their first ``slack + k`` shingles.

The same search runs on full sets and on *sketches*, which consist of an extended prefix and a parity
bitmap (Sandes, Teodoro and Melo, 2020). Sketches are much smaller and prune nearly all pairs, with no
false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from meterledger.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# Fixed overhead of one prefix extension step, measured in posting reads.
STEP_COST = 200
INITIAL_VERIFY_COUNT = 8
# Minimum bitmap bits per shingle. The width is rounded up to a power-of-two number of 64-bit words.
BITS_PER_SHINGLE = 2
# Number of bitmap words that can be compared for the cost of reading one posting.
WORDS_PER_ENTRY = 3


def compute_slack(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    return np.int64(1) << np.frexp(BITS_PER_SHINGLE * sizes // 64)[1]


def build_parity_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set by flipping one bit for each shingle.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    set_ids = parent_indices(offsets)
    word_offsets = lengths_to_offsets(word_counts)
    bit_indices = shingles.view(np.int64) & (64 * word_counts - 1)[set_ids]
    bitmaps = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps, word_offsets[set_ids] + (bit_indices >> 6), 1 << (bit_indices & 63)
    )
    return bitmaps


def choose_sketch_lengths(
    frequencies: np.ndarray,
    offsets: np.ndarray,
    base_lengths: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return each sorted set's prefix length, at least ``base_lengths``, with the lowest estimated search cost.

    Probing a prefix reads one posting per occurrence of its shingles in other sets. Requiring ``k`` matches
    leaves at most ``1/k`` as many candidates, each of which costs one bitmap comparison.
    """
    set_ids = parent_indices(offsets)
    cumulative_postings = lengths_to_offsets(frequencies - 1)
    lengths = np.arange(1, len(set_ids) + 1) - offsets[set_ids]
    required_matches = lengths - base_lengths[set_ids] + 1
    costs = (cumulative_postings[1:] - cumulative_postings[offsets[set_ids]]) * (
        1 + word_counts[set_ids] / WORDS_PER_ENTRY / np.maximum(required_matches, 1)
    )
    costs[required_matches < 1] = np.inf
    min_costs = np.full(len(base_lengths), np.inf)
    best_lengths = np.zeros_like(base_lengths)
    np.minimum.at(min_costs, set_ids, costs)
    np.maximum.at(best_lengths, set_ids, lengths * (costs == min_costs[set_ids]))
    return best_lengths


class PrefixIndex:
    """An inverted index over the prefixes of shingle sets with the given ``sizes``.

    ``shared_counts`` is the number of shingles in each set that also occur in other sets, and ``shingles``
    holds a prefix of them (all of them by default). A shingle has level 0 in the base prefix and level k at
    the k-th position after it. Posting lists are sorted by level, so a longer prefix resumes reading where
    the shorter one stopped.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        shared_counts: np.ndarray | None = None,
    ):
        distinct_shingles, self._shingles = np.unique(shingles, return_inverse=True)
        self._bounds = offsets
        self._sizes = sizes
        self._threshold = threshold
        self._listed = self._verifying_costs = np.diff(offsets)
        self._shared = self._listed if shared_counts is None else shared_counts
        self._basic = compute_slack(sizes, threshold) + 1 - (sizes - self._shared)
        self._most_matches = self._listed - self._basic + 1
        self._marks = np.zeros(len(distinct_shingles), bool)

        set_ids = parent_indices(offsets)
        levels = np.maximum(
            np.arange(len(set_ids)) - offsets[set_ids] - self._basic[set_ids] + 1, 0
        )
        self._levels = self._most_matches.max()
        keys = self._shingles * self._levels + levels
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = set_ids[order]

    def candidates(self, probe: int, eligible: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the ``eligible`` sets that pass the prefix filter, most matches first, and the required match count.

        The required count doubles as long as verifying the candidates it could prune would cost more than
        reading the extra postings. For a set with a shorter sketch, it is capped at what that sketch supports.
        """
        probe_keys = self._shingles_of(probe) * self._levels
        base_length, required = self._basic[probe], 1
        starts = np.searchsorted(self._keys, probe_keys)
        ends = np.searchsorted(self._keys, probe_keys[:base_length] + required)
        match_counts = self._matches(starts[:base_length], ends)
        candidate_ids = np.flatnonzero(eligible & (match_counts > 0))
        candidate_ids = candidate_ids[
            self._similar(
                probe,
                candidate_ids,
                np.minimum(self._shared[candidate_ids], self._shared[probe]),
            )
        ]
        while required < self._most_matches[probe]:
            next_required = min(2 * required, self._most_matches[probe])
            min_matches = np.minimum(self._most_matches[candidate_ids], next_required)
            max_savings = self._verifying_costs[
                candidate_ids[match_counts[candidate_ids] < min_matches]
            ].sum()
            if max_savings <= STEP_COST:
                break
            starts[: len(ends)] = ends
            ends = np.searchsorted(
                self._keys,
                probe_keys[: base_length + next_required - 1] + next_required,
            )
            if max_savings <= STEP_COST + (ends - starts[: len(ends)]).sum():
                break
            match_counts += self._matches(starts[: len(ends)], ends)
            candidate_ids = candidate_ids[match_counts[candidate_ids] >= min_matches]
            required = next_required
        return candidate_ids[np.argsort(-match_counts[candidate_ids])], required

    def verified(
        self, probe: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold and the size of their overlap with the probe."""
        overlaps = self._common(probe, candidate_ids)
        is_similar = self._similar(probe, candidate_ids, overlaps)
        return candidate_ids[is_similar], overlaps[is_similar]

    def _common(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles_of(probe)
        lengths = self._listed[candidate_ids]
        self._marks[probe_shingles] = True
        overlaps = segment_sums(
            self._marks[
                self._shingles[concat_ranges(self._bounds[candidate_ids], lengths)]
            ],
            lengths_to_offsets(lengths),
        )
        self._marks[probe_shingles] = False
        return overlaps

    def _shingles_of(self, set_id: int) -> np.ndarray:
        return self._shingles[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _similar(
        self, probe: int, candidate_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidate_ids] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _matches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._entries[concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )


class SketchIndex(PrefixIndex):
    """A prefix index over sketches. Verification uses an upper bound on overlap, so false positives are possible."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        data, offsets = flatten_bytes(sets["sketch"])
        sizes = sets["n_shingles"].to_numpy()
        shared_counts = sets["n_shared"].to_numpy()
        super().__init__(
            data.view(np.uint32), offsets // 4, sizes, threshold, shared_counts
        )

        # XOR-folding a bitmap to a smaller width is equivalent to building it at that width.
        data, offsets = flatten_bytes(sets["bitmap"])
        width = np.diff(offsets).min()
        self._bitmaps = np.bitwise_xor.reduceat(
            data.reshape(-1, width), offsets[:-1] // width
        ).view(np.uint64)
        self._verifying_costs = np.full(
            len(sizes), self._bitmaps.shape[1] / WORDS_PER_ENTRY
        )

    def _common(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidate_ids] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return (
            self._shared[probe] + self._shared[candidate_ids] - hamming_distances
        ) // 2


def exact_index(sets: pa.Table, threshold: Fraction) -> PrefixIndex:
    data, offsets = flatten_bytes(sets["shingles"])
    return PrefixIndex(
        data.view(np.uint64), offsets // 8, sets["n_shingles"].to_numpy(), threshold
    )


IndexFactory = Callable[[pa.Table], PrefixIndex]


def find_local_components(index_factory: IndexFactory, sets: pa.Table) -> pa.Table:
    """Label each ``node`` in one ``cell`` with the ``root`` of its local connected component.

    The root is the leader (the node whose id equals the cell id) if the component contains it, and
    otherwise the smallest node. Rows with the same node start out connected. Only rows flagged in
    ``probes`` probe the index, and only against unprobed sets in other components. Once the leader has
    probed, the rest of its component is skipped, since other sets find their edges to it when they probe.
    """
    leader = sets["cell"][0].as_py()
    nodes = sets["node"].to_numpy()
    sets = sets.take(np.lexsort((nodes, nodes != leader)))
    nodes = sets["node"].to_numpy()
    index = index_factory(sets)
    _, first_rows, inverse = np.unique(nodes, return_index=True, return_inverse=True)
    roots = first_rows[inverse]
    unprobed = np.ones(len(nodes), bool)
    for probe in np.flatnonzero(sets["probes"].to_numpy()):
        if nodes[roots[probe]] == leader and nodes[probe] != leader:
            continue
        unprobed[probe] = False
        candidates, _ = index.candidates(probe, unprobed & (roots != roots[probe]))
        for batch in (
            candidates[:INITIAL_VERIFY_COUNT],
            candidates[INITIAL_VERIFY_COUNT:],
        ):
            batch = batch[roots[batch] != roots[probe]]
            if len(batch) and len(neighbors := index.verified(probe, batch)[0]):
                roots_to_merge = np.append(roots[neighbors], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"cell": sets["cell"], "node": nodes, "root": nodes[roots]})


def find_similar_pairs(threshold: Fraction, sets: pa.Table) -> pa.Table:
    """Return one row per ``node``, listing the similar nodes with a greater id and their Jaccard ``similarity``.

    If the sets come from two stripes, only cross-stripe pairs are considered.
    """
    sets = sets.sort_by("node")
    nodes, sizes, stripes = (
        sets[name].to_numpy() for name in ("node", "n_shingles", "stripe")
    )
    index = exact_index(sets, threshold)
    is_single_stripe = stripes.min() == stripes.max()
    partners, similarities = [], []
    for probe in range(len(nodes)):
        eligible = (nodes > nodes[probe]) & (
            is_single_stripe | (stripes != stripes[probe])
        )
        neighbors, overlaps = index.verified(
            probe, index.candidates(probe, eligible)[0]
        )
        partners.append(nodes[neighbors])
        similarities.append(overlaps / (sizes[probe] + sizes[neighbors] - overlaps))
    links = pa.StructArray.from_arrays(
        [np.concatenate(partners), np.concatenate(similarities)],
        ["partner", "similarity"],
    )
    return pa.table(
        {
            "node": nodes,
            "links": to_list_array(
                links, lengths_to_offsets(np.array([*map(len, partners)]))
            ),
        }
    )
