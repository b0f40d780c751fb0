"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

import math
from dataclasses import dataclass

import numpy as np

from staycast.llm.vectors import normalise_rows

_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> None:
    """Apply the unnormalised fast Walsh-Hadamard transform to each column in place."""
    for step in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(1 << step, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Locality-sensitive hash tables for vectors of dimension ``width``, a power of two.

    Each polytope rotates a vector and hashes it to the nearest signed axis. A table combines the
    hashes of its polytopes into a bucket id. ``axes`` gives the number of coordinates per polytope.
    """

    width: int
    axes: tuple[int, ...]
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, dimensions: int, buckets: float, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create a hash with one full polytope per table, plus enough axes to reach ``buckets``."""
        width = 1 << (dimensions - 1).bit_length()
        axes = [width]
        while (
            remaining_factor := buckets / math.prod(2 * count for count in axes)
        ) > 1:
            axes.append(min(width, math.ceil(remaining_factor / 2)))
        return cls(width, tuple(axes), tables, seed)

    @property
    def buckets(self) -> int:
        """The number of buckets in one table."""
        return math.prod(2 * count for count in self.axes)

    def rotate(self, unit_vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        """Apply a pseudo-random rotation: three rounds of sign flips and Hadamard transforms."""
        rng = np.random.default_rng([self.seed, table, polytope])
        columns = unit_vectors.T.copy()
        for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, self.width, 1)):
            columns *= signs / math.sqrt(self.width)
            hadamard_transform(columns)
        return columns.T

    def _best_buckets(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        codes, scores = np.full((len(unit_vectors), 1), table), np.zeros(
            (len(unit_vectors), 1)
        )
        for polytope, axes in enumerate(self.axes):
            rotated = self.rotate(unit_vectors, table, polytope)[:, :axes]
            projections = np.hstack([rotated, -rotated])
            if num_probes == 1:
                codes = codes * 2 * axes + projections.argmax(axis=1, keepdims=True)
                continue
            # Prune by rank: at least i * j - 1 combinations beat the i-th prefix and j-th axis.
            prefix_ranks = np.arange(1, scores.shape[1] + 1)
            axis_ranks = np.arange(1, 2 * axes + 1)
            prefix_idx, axis_idx = np.nonzero(
                np.outer(prefix_ranks, axis_ranks) <= num_probes
            )
            vertices = np.argsort(-projections, axis=1, kind="stable")[:, axis_idx]
            scores = scores[:, prefix_idx] + np.take_along_axis(
                projections, vertices, axis=1
            )
            codes = codes[:, prefix_idx] * 2 * axes + vertices
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            codes, scores = (
                np.take_along_axis(array, top_k, axis=1) for array in (codes, scores)
            )
        return codes

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets for each vector and table.

        The bucket that the vector hashes to comes first. Bucket ids are unique across tables.
        """
        unit_vectors = normalise_rows(vectors)
        return np.stack(
            [
                self._best_buckets(unit_vectors, t, num_probes)
                for t in range(self.tables)
            ],
            axis=1,
        )
