"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A random rotation is approximated by three rounds of random sign flips and a fast Hadamard transform. A unit vector
hashes to the nearest signed axis after rotation. Each table concatenates several hashes if one has too few buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Cross-polytope LSH tables, with bucket IDs that are unique across tables.

    ``signs`` is indexed by hash, round, table and coordinate. ``axes`` holds the number of axes used by each hash.
    """

    signs: np.ndarray
    axes: Sequence[int]

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, min_buckets: int, seed: int
    ) -> CrossPolytopeTables:
        width = 1 << max(dimension - 1, 1).bit_length()
        axes = [width]
        while (
            remaining_factor := -(-min_buckets // prod(2 * n_axes for n_axes in axes))
        ) > 1:
            axes.append(min(width, -(-remaining_factor // 2)))
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (len(axes), _ROTATION_ROUNDS, n_tables, width)
            ),
            axes,
        )

    @property
    def n_tables(self) -> int:
        return self.signs.shape[2]

    @property
    def width(self) -> int:
        """The padded vector dimension, always a power of two."""
        return self.signs.shape[3]

    @property
    def n_buckets(self) -> int:
        """The number of buckets per table."""
        return prod(2 * n_axes for n_axes in self.axes)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets per vector and table, starting with the one the vector hashes to."""
        scores = np.zeros((len(vectors), self.n_tables, 1))
        buckets = np.broadcast_to(np.arange(self.n_tables)[:, None], scores.shape)
        for projections in self._along_signed_axes(vectors):
            n_vertices = projections.shape[2]
            combined = (scores[..., None] + projections[:, :, None]).reshape(
                len(vectors), self.n_tables, -1
            )
            top_idx = (
                combined.argmax(axis=2, keepdims=True)
                if n_probes == 1
                else np.argsort(-combined, stable=True)[..., :n_probes]
            )
            scores = np.take_along_axis(combined, top_idx, axis=2)
            buckets = (
                np.take_along_axis(buckets, top_idx // n_vertices, axis=2) * n_vertices
                + top_idx % n_vertices
            )
        return buckets

    def _along_signed_axes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        for signs_by_round, n_axes in zip(self.signs, self.axes, strict=True):
            rotated = unit_vectors[:, None, :]
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate(
                [rotated[..., :n_axes], -rotated[..., :n_axes]], axis=2
            )


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the last axis, whose size must be a power of two."""
    width = vectors.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[..., ::2], vectors[..., 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=-1)
    return vectors / np.sqrt(width)
