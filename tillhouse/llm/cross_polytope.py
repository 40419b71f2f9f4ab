"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A vector's direction is rotated by three rounds of random sign flips and the fast Hadamard transform, then hashed to the
nearest signed axis. A table's bucket id concatenates as many of these hashes as fit in its bits, with the last using
fewer axes. A query also probes the buckets whose axes are nearly as close to it.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import normalize_rows

_ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each row in O(n log n). The row length must be a power of two."""
    width = matrix.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = matrix[:, ::2], matrix[:, 1::2]
        matrix = np.hstack([even + odd, even - odd])
    return matrix / width**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes a vector's direction from ``centre`` into ``tables`` independent tables of ``2 ** bits`` buckets each."""

    centre: np.ndarray
    tables: int
    bits: int
    seed: int

    def probes(
        self, vectors: np.ndarray, table_index: int, num_probes: int
    ) -> np.ndarray:
        """Return up to ``num_probes`` buckets per vector in one table, nearest first, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for scores in self._closeness_to_axes(vectors, table_index):
            if num_probes == 1:
                buckets = buckets * scores.shape[1] + scores.argmax(
                    axis=1, keepdims=True
                )
                continue
            axes = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            axis_costs = np.square(
                scores.max(axis=1, keepdims=True)
                - np.take_along_axis(scores, axes, axis=1)
            )
            # Both lists are sorted by ascending cost, so the rank pair (i, j) is preceded by i * j - 1 cheaper pairs.
            bucket_idx, axis_idx = np.nonzero(
                np.outer(
                    np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
                )
                <= num_probes
            )
            buckets = buckets[:, bucket_idx] * scores.shape[1] + axes[:, axis_idx]
            costs = costs[:, bucket_idx] + axis_costs[:, axis_idx]
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(buckets, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return buckets

    def _closeness_to_axes(
        self, vectors: np.ndarray, table_index: int
    ) -> list[np.ndarray]:
        """Return the inner product of every rotated direction with every signed axis, for each hash in a table."""
        axis_bits = (len(self.centre) - 1).bit_length()
        padding = (1 << axis_bits) - len(self.centre)
        directions = np.pad(
            normalize_rows(vectors - self.centre).astype(np.float32),
            ((0, 0), (0, padding)),
        )
        rng = np.random.default_rng([self.seed, table_index])
        scores_per_hash = []
        for remaining_bits in range(self.bits, 0, -axis_bits - 1):
            rotated = directions
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, 1 << axis_bits)
            ):
                rotated = hadamard_transform(rotated * signs)
            truncated = rotated[:, : 1 << min(axis_bits, remaining_bits - 1)]
            scores_per_hash.append(np.hstack([truncated, -truncated]))
        return scores_per_hash
