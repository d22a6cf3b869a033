"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A unit vector is randomly rotated and hashed to the index of the nearest signed axis. The rotation is approximated in
O(d log d) by three rounds of random sign flips and a Hadamard transform. Each hash table combines several hashes
into a bucket id, and multi-probe queries also check the buckets of the next nearest axes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True, eq=False)
class CrossPolytopeHash:
    """``signs`` has shape (tables, polytopes, rounds, dimensions); ``axes`` holds the axis count per polytope."""

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, tables: int, least_buckets: float, seed: int = 0
    ) -> CrossPolytopeHash:
        """Sample random hash functions with at least one full polytope per table.

        If more polytopes are required, the last uses only as many axes as needed to reach ``least_buckets``.
        """
        padded_dim = 1 << (len(centre) - 1).bit_length()
        axes = [padded_dim]
        while (
            remaining_factor := least_buckets
            / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(
                min(padded_dim, 1 << math.ceil(math.log2(remaining_factor)) - 1)
            )
        signs = np.random.RandomState(seed).choice(
            [-1.0, 1.0], (tables, len(axes), _ROTATION_ROUNDS, padded_dim)
        )
        return cls(centre, signs, tuple(axes))

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` buckets to probe, indexed by (vector, table, rank). Each vector's own ranks first."""
        batch_size = max(_MAX_SCORES_PER_BATCH // (k * 2 * self.axes[0]), 1)
        return np.concatenate(
            [
                self._probes(vectors[i : i + batch_size], k)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _probes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        unit_vecs = np.pad(
            vectors - self.centre,
            ((0, 0), (0, self.signs.shape[-1] - len(self.centre))),
        )
        unit_vecs /= np.maximum(
            np.linalg.norm(unit_vecs, axis=1, keepdims=True), np.finfo(float).tiny
        )
        table_probes = []
        for table, polytopes in enumerate(self.signs):
            buckets = np.full((len(unit_vecs), 1), table)
            scores = np.zeros((len(unit_vecs), 1))
            for signs, axes in zip(polytopes, self.axes):
                rotated = rotate(unit_vecs, signs)[:, :axes]
                candidate_scores = (
                    scores[:, :, None] + np.hstack([rotated, -rotated])[:, None, :]
                ).reshape(len(unit_vecs), -1)
                top_idx = _top_k_indices(candidate_scores, k)
                scores = np.take_along_axis(candidate_scores, top_idx, axis=1)
                buckets = np.take_along_axis(
                    buckets, top_idx // (2 * axes), axis=1
                ) * 2 * axes + top_idx % (2 * axes)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for round_signs in signs:
        vectors = hadamard_transform(vectors * round_signs)
    return vectors


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each row. Row length must be a power of two."""
    num_vectors, dim = vectors.shape
    columns = np.ascontiguousarray(vectors.T)
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_vectors).T / math.sqrt(dim)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]
