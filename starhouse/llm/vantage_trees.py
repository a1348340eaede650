"""Vantage-point trees over 64-bit fingerprints.

Each node splits its points by Hamming distance from a vantage point. By the triangle inequality, if two points
are within a given radius of each other, their distances to the vantage point differ by at most that radius.
A search can therefore prune every branch whose distances are further than that from the query's.

Pruning is weak over all 64 bits, because unrelated fingerprints are all about 32 bits apart. A node may instead
measure distance over a subset of bit blocks, where a much smaller radius applies. A forest has one tree per subset,
with enough subsets that no pair is missed. Every forest finds the same pairs, but a larger one prunes more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
NUM_VANTAGE_CANDIDATES = 3
LEAF_SIZE = 128
VISIT_BUDGET = 200  # leaf visits per query; above this, additional trees justify their shuffle cost


class HammingBound(NamedTuple):
    """A constraint that matching pairs differ in at most ``radius`` of the bits in ``mask``."""

    mask: int
    radius: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & np.uint64(self.mask)).view(np.int8)

    def expected_visits(self, num_points: int) -> float:
        """Estimate how many leaves a query visits in a tree of ``num_points`` unrelated fingerprints.

        At each level, queries near the median follow both branches. Points inside the query's Hamming ball
        can never be pruned, which gives a lower bound.
        """
        num_bits = self.mask.bit_count()
        num_leaves = max(num_points / LEAF_SIZE, 1)
        prob_near_median = min(
            2 * self.radius * math.comb(num_bits, num_bits // 2) / 2**num_bits, 1
        )
        prob_in_ball = (
            sum(math.comb(num_bits, distance) for distance in range(self.radius + 1))
            / 2**num_bits
        )
        return max(
            num_leaves ** math.log2(1 + prob_near_median), num_leaves * prob_in_ball
        )


def _block_masks(num_blocks: int) -> list[int]:
    return [
        2**high - 2**low
        for low, high in pairwise(
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        )
    ]


def _generate_covering_bounds(max_distance: int) -> Iterator[list[HammingBound]]:
    """Yield increasingly long lists of bounds. Any pair within ``max_distance`` satisfies a bound in each list.

    The first list allows one differing bit per block (possibly none in the last block), so a pair that violates every
    bound exceeds ``max_distance``. Later lists enumerate every way to exclude ``max_distance`` blocks and require an
    exact match on the rest.
    """
    radii = [
        min(1, max_distance - used_distance)
        for used_distance in range(0, max_distance + 1, 2)
    ]
    yield list(map(HammingBound, _block_masks(len(radii)), radii))
    for num_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        if math.comb(num_blocks, max_distance) > VISIT_BUDGET:
            return
        yield [
            HammingBound(sum(masks), 0)
            for masks in combinations(
                _block_masks(num_blocks), num_blocks - max_distance
            )
        ]


def forest_bounds(
    max_distance: int, num_points: int = 0
) -> list[tuple[HammingBound, HammingBound]]:
    """Return two bounds for each tree in the forest: one on the tree's bit blocks and one on all bits.

    Selects the smallest forest that can search ``num_points`` fingerprints within ``VISIT_BUDGET``, or the
    fastest forest if none can.
    """

    def estimate_cost(bounds: list[HammingBound]) -> float:
        return max(
            sum(bound.expected_visits(num_points) for bound in bounds), VISIT_BUDGET
        )

    return [
        (bound, HammingBound(2**FINGERPRINT_BITS - 1, max_distance))
        for bound in min(_generate_covering_bounds(max_distance), key=estimate_cost)
    ]


class _Split(NamedTuple):
    comparisons: int  # comparisons remaining after the split; must be the first field so the best split sorts lowest
    bound: HammingBound
    vantage: np.uint64
    threshold: int  # maximum distance in the inner branch


class _Node(NamedTuple):
    split: _Split
    inner: _Node | int
    outer: _Node | int


def _median_split(
    points: np.ndarray, vantage: np.uint64, bound: HammingBound
) -> _Split | None:
    """Return the most balanced split around a vantage point, or None if all points are at distance zero from it."""
    cum_counts = np.cumsum(np.bincount(bound.distances(points, vantage)))
    if len(cum_counts) == 1:
        return None
    threshold = int(np.abs(2 * cum_counts[:-1] - len(points)).argmin())
    num_inner = cum_counts[threshold]
    num_outer = len(points) - cum_counts[threshold]
    inner_visits = cum_counts[min(threshold + bound.radius, len(cum_counts) - 1)]
    outer_visits = len(points) - (
        cum_counts[threshold - bound.radius] if threshold >= bound.radius else 0
    )
    return _Split(
        int(
            num_inner * (num_inner + inner_visits)
            + num_outer * (num_outer + outer_visits)
        ),
        bound,
        vantage,
        threshold,
    )


class VantageTree:
    """Partitions distinct ``points`` into ``leaves``, each an array of at most ``leaf_size`` point indices."""

    def __init__(
        self, points: np.ndarray, bounds: Sequence[HammingBound], leaf_size: int
    ):
        self.leaves: list[np.ndarray] = []

        def build_subtree(indices: np.ndarray) -> _Node | int:
            if len(indices) <= leaf_size:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            node_points = points[indices]
            candidates = node_points[:: len(node_points) // NUM_VANTAGE_CANDIDATES + 1]
            split = min(
                filter(
                    None,
                    (
                        _median_split(node_points, vantage, bound)
                        for vantage in candidates
                        for bound in bounds
                    ),
                )
            )
            is_inner = (
                split.bound.distances(node_points, split.vantage) <= split.threshold
            )
            return _Node(
                split,
                build_subtree(indices[is_inner]),
                build_subtree(indices[~is_inner]),
            )

        self._root = build_subtree(np.arange(len(points), dtype=np.int32))

    def visits(
        self, queries: np.ndarray, overlap: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each visited leaf with the indices of the queries that may have a match in it.

        If ``overlap`` is false, each query visits only the leaf whose region contains it.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            split = node.split
            radius = split.bound.radius if overlap else 0
            distances = split.bound.distances(queries[query_indices], split.vantage)
            stack.append(
                (node.outer, query_indices[distances > split.threshold - radius])
            )
            stack.append(
                (node.inner, query_indices[distances <= split.threshold + radius])
            )


class HammingIndex:
    """An exact search index over distinct ``points`` that finds the pairs satisfying all ``bounds``."""

    QUERIES_AT_ONCE = 4096

    def __init__(self, points: np.ndarray, bounds: Sequence[HammingBound]):
        self._points, self._bounds = points, bounds
        self._tree = VantageTree(points, bounds, LEAF_SIZE)

    def pairs(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and point indices of matching pairs, in batches of bounded size."""
        for leaf_index, query_indices in self._tree.visits(queries):
            point_indices = self._tree.leaves[leaf_index]
            for start in range(0, len(query_indices), self.QUERIES_AT_ONCE):
                batch_indices = query_indices[start : start + self.QUERIES_AT_ONCE]
                left, right = queries[batch_indices, None], self._points[point_indices]
                is_match = np.logical_and.reduce(
                    [
                        bound.distances(left, right) <= bound.radius
                        for bound in self._bounds
                    ]
                )
                rows, columns = np.nonzero(is_match)
                yield batch_indices[rows], point_indices[columns]
