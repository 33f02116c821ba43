"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is rotated pseudo-randomly, by three rounds of sign flips and fast Hadamard transforms, and hashed to the
nearest signed axis. Several such hashes form a bucket ID. Besides its home bucket, a vector *probes* the next
closest buckets (multi-probe LSH), which achieves the same recall with far fewer tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_DIMENSIONS = 32
_TRIAL_PAIRS = 1000
_TRIAL_TABLES = 4


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """A family of multi-probe locality-sensitive hash tables."""

    axes: tuple[int, ...]
    """The number of axes used by each hash function in a table."""
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def fit(
        cls,
        buckets: int,
        dimensions: int,
        min_cosine: float,
        recall: float,
        probes: int,
    ) -> CrossPolytopeLSH:
        """Choose about ``buckets`` buckets per table, and enough tables to reach ``recall`` at ``min_cosine``.

        Under random rotations the per-table collision probability depends only on the angle, so it is estimated
        from random pairs.
        """
        bits = max(buckets, 4 * probes).bit_length()
        bits_per_hash = _padded_dimensions(dimensions).bit_length()
        axes = tuple(
            1 << min(bits_per_hash, bits - used_bits) - 1
            for used_bits in range(0, bits, bits_per_hash)
        )
        trial_lsh = cls(axes, _TRIAL_TABLES, probes)

        bases, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(_TRIAL_PAIRS, max(2, dimensions), 2))
        )
        left = bases[:, :, 0]
        right = bases @ [min_cosine, math.sqrt(1 - min_cosine**2)]
        collision_prob = np.clip(
            is_candidate_pair(trial_lsh.buckets(left), trial_lsh.buckets(right)).mean(),
            1e-3,
            1 - 1e-3,
        )
        return replace(
            trial_lsh,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, indexed by vector, table and rank. Rank 0 is the vector's home bucket."""
        columns = np.zeros(
            (_padded_dimensions(max(vectors.shape[1], *self.axes)), len(vectors)),
            np.float32,
        )
        columns[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(columns, table_idx) for table_idx in range(self.tables)],
            axis=1,
        )

    def _probe(self, columns: np.ndarray, table_idx: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_idx])
        num_vectors = columns.shape[1]
        buckets = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for num_axes in self.axes:
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, len(columns), 1)):
                rotated = hadamard_transform(rotated * signs)
            scores = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T.copy()
            vertices, gaps = _pop_top_k(scores, min(self.probes, 2 * num_axes))
            buckets = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_idx, 1)
            costs = np.take_along_axis(costs, best_idx, 1)
        return buckets


def probes_home_bucket(
    query_probes: np.ndarray, target_probes: np.ndarray
) -> np.ndarray:
    """Check whether the query probes the target's home bucket. Probes are listed along the last axis."""
    return (query_probes == target_probes[..., :1]).any(axis=-1)


def is_candidate_pair(left_probes: np.ndarray, right_probes: np.ndarray) -> np.ndarray:
    """Check whether either vector probes the other's home bucket."""
    return probes_home_bucket(left_probes, right_probes) | probes_home_bucket(
        right_probes, left_probes
    )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. The column length must be a power of two."""
    dimensions, num_vectors = columns.shape
    for level in range(dimensions.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimensions, num_vectors) / math.sqrt(dimensions)


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Mask out the top ``k`` scores of each row in place. Return their indices and their gaps to the row maximum."""
    rows = np.arange(len(scores))
    indices = []
    values = []
    for _ in range(k):
        indices.append(scores.argmax(axis=1))
        values.append(scores[rows, indices[-1]])
        scores[rows, indices[-1]] = -np.inf
    return np.column_stack(indices), values[0][:, None] - np.column_stack(values)


def _padded_dimensions(dimensions: int) -> int:
    return 1 << (max(dimensions, _MIN_DIMENSIONS) - 1).bit_length()
