"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and that child's entire subtree lies at that distance from
the node. Trees are concatenated in flat arrays, each with its root first, and are processed level by level.
"""

from __future__ import annotations

import numpy as np

from feedfold.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per segment of ``sizes``. Return each node's parent index within its tree, or -1 for a root."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    parents = np.full(len(roots), -1, np.int32)
    ancestors = roots[pending]
    while len(pending):
        _, first_idx, edge_idx = np.unique(
            _edges(fingerprints, ancestors, pending),
            return_index=True,
            return_inverse=True,
        )
        children = pending[first_idx]
        parents[children] = ancestors[first_idx] - roots[children]
        pending = np.delete(pending, first_idx)
        ancestors = np.delete(children[edge_idx], first_idx)
    return parents


class BKForest:
    """A searchable set of prebuilt BK-trees, with edges sorted by parent and distance."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._fingerprints = fingerprints
        self._roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        edges = _edges(
            fingerprints, (np.repeat(self._roots, sizes) + parents)[children], children
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with every fingerprint within ``radius`` bits in its tree, excluding exact matches.

        By the triangle inequality, only edges within the radius of the query's distance to a node are followed.
        """
        nodes = self._roots[tree_ids]
        matches = [(queries[:0], queries[:0])]
        while len(nodes):
            candidates = self._fingerprints[nodes]
            distance = _hamming_distance(queries, candidates)
            is_match = (distance > 0) & (distance <= radius)
            matches.append((queries[is_match], candidates[is_match]))
            low = np.searchsorted(
                self._edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self._edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            queries = np.repeat(queries, high - low)
            nodes = self._children[concat_ranges(low, high - low)]
        return tuple(map(np.concatenate, zip(*matches)))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edges(
    fingerprints: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    return parents * _NUM_DISTANCES + _hamming_distance(
        fingerprints[parents], fingerprints[children]
    )
