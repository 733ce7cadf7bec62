"""Pivot-based Voronoi partitioning and an exact similarity join for a region that fits in one task.

Each set is a sorted, non-empty array of shingle hashes. Jaccard distance (one minus the similarity)
is a metric, so if ``x`` is nearest to pivot ``p`` and within ``radius`` of ``y``, then ``y`` is at most
``2 * radius`` further from ``p`` than from its own nearest pivot. This bound defines the window of ``p``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.batches import sizes_to_offsets, concat_ranges

NUM_PIVOTS = 8

# Stop splitting a cell when its window contains more than this fraction of the region's candidates.
MAX_CANDIDATE_FRACTION = 0.75

# Allows for floating-point error in distances, always erring towards extra comparisons.
DISTANCE_TOLERANCE = 1e-9

_LEAF_SIZE = 16


def consensus_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def pivot_distances(
    sets: Sequence[np.ndarray], sample: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Jaccard distance from each pivot to each set.

    The first pivot is the sample's consensus, which for near-duplicates approximates their source text.
    The remaining pivots are the sampled sets.
    """
    shingles = pa.array(np.concatenate(sets))
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    distances = []
    for pivot in [consensus_shingles(sample), *sample]:
        in_pivot = pc.is_in(shingles, value_set=pa.array(pivot)).to_numpy(
            zero_copy_only=False
        )
        intersection_sizes = np.add.reduceat(
            in_pivot, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        distances.append(
            1 - intersection_sizes / (sizes + len(pivot) - intersection_sizes)
        )
    return np.array(distances)


def windows(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask per pivot of the sets that may be within ``radius`` of a set in its cell."""
    return distances <= distances.min(axis=0) + 2 * radius + DISTANCE_TOLERANCE


def _partition_into_cells(
    sets: Sequence[np.ndarray],
    queries: np.ndarray,
    candidates: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively partition queries into cells, yielding each with the candidates that may be within ``radius``."""
    if not len(queries) or not len(candidates):
        return
    is_unassigned = np.ones(len(queries), bool)
    if len(queries) > _LEAF_SIZE:
        members = np.union1d(queries, candidates)
        sample = [
            sets[index] for index in queries[:: len(queries) // NUM_PIVOTS][:NUM_PIVOTS]
        ]
        distances = pivot_distances([sets[index] for index in members], sample)
        query_distances, candidate_distances = (
            distances[:, np.searchsorted(members, indices)]
            for indices in (queries, candidates)
        )
        nearest_pivots = query_distances.argmin(axis=0)
        in_window = windows(candidate_distances, radius)
        for pivot in np.unique(nearest_pivots):
            in_cell = nearest_pivots == pivot
            in_range = in_window[pivot] & (
                candidate_distances[pivot]
                <= query_distances[pivot, in_cell].max() + radius + DISTANCE_TOLERANCE
            )
            if in_range.mean() <= MAX_CANDIDATE_FRACTION:
                is_unassigned &= ~in_cell
                yield from _partition_into_cells(
                    sets, queries[in_cell], candidates[in_range], radius
                )
    if is_unassigned.any():
        yield queries[is_unassigned], candidates


def _find_similar_candidates(
    sets: Sequence[np.ndarray],
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with the candidates whose exact Jaccard similarity is at least ``threshold_percent``.

    Each set is represented as a delta: its symmetric difference from the consensus. Two sets differ
    on the shingles found in exactly one of their deltas. Near-duplicates have small deltas, so an
    inverted index over the deltas has short posting lists.
    """
    consensus = consensus_shingles([sets[index] for index in candidates])
    deltas = {
        index: np.setxor1d(sets[index], consensus, assume_unique=True)
        for index in {*queries, *candidates}
    }
    sizes, delta_sizes = np.array(
        [(len(sets[index]), len(deltas[index])) for index in candidates]
    ).T
    shingles = np.concatenate([deltas[index] for index in candidates])
    postings = np.arange(len(candidates), dtype=np.int32).repeat(delta_sizes)[
        shingles.argsort()
    ]
    shingles.sort()
    for query in queries:
        starts, ends = (
            shingles.searchsorted(deltas[query], side) for side in ("left", "right")
        )
        delta_overlaps = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(candidates)
        )
        diff_sizes = len(deltas[query]) + delta_sizes - 2 * delta_overlaps
        total_sizes = len(sets[query]) + sizes
        yield query, candidates[
            100 * (total_sizes - diff_sizes)
            >= threshold_percent * (total_sizes + diff_sizes)
        ]


def join_region(
    sets: Sequence[np.ndarray],
    copy_counts: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Join queries to similar candidates, both given as indices into ``sets``, without materializing the pairs.

    Returns the index of each set's connected component representative and, for each query, the sum
    of ``copy_counts`` over its matching candidates.
    """
    component_ids = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    for cell_queries, cell_candidates in _partition_into_cells(
        sets, queries, candidates, 1 - threshold_percent / 100
    ):
        for query, matches in _find_similar_candidates(
            sets, cell_queries, cell_candidates, threshold_percent
        ):
            match_counts[query] = copy_counts[matches].sum()
            if (component_ids[matches] != component_ids[query]).any():
                should_merge = np.zeros(len(sets), bool)
                should_merge[component_ids[matches]] = True
                component_ids[should_merge[component_ids]] = component_ids[query]
    return component_ids, match_counts
