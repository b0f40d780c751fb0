"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs."""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staycast.llm.arrays import split_by_size, concat_ranges, find_runs
from staycast.llm.vectors import normalise_rows

# Safety margin applied to distance bounds, well above floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 16_384
_MIN_PAIRS_FOR_MATMUL = 512


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``. Centres are points over ``radius`` apart."""
    centres = np.full(len(points), -1)
    min_cosine = 1 - radius**2 / 2
    while len(unassigned := np.flatnonzero(centres < 0)[:_CENTRE_BATCH_SIZE]):
        for point, in_radius in zip(
            unassigned, points[unassigned] @ points.T >= min_cosine
        ):
            if centres[point] < 0:
                centres[in_radius & (centres < 0)] = centres[point] = point
    return centres


class CoverTree(NamedTuple):
    """An array-backed cover tree whose power-of-two covering radii at least halve per level.

    A node spans ``size`` consecutive points from ``start``. The first is the centre of both the
    node and its first child. ``radius`` is the distance from the centre to the farthest point. A
    leaf holds one point and is its own child. ``points`` are the L2-normalised ``vectors``, and
    ``ids`` and ``weights`` are aligned with them.
    """

    points: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the tree without ``points``, storing ``vectors`` as float32 if lossless."""
        with np.errstate(over="ignore"):
            downcast = self.vectors.astype(np.float32)
        stream = io.BytesIO()
        for array in (
            downcast if (downcast == self.vectors).all() else self.vectors,
            *self[2:],
        ):
            np.save(stream, array)
        return stream.getvalue()


def load_tree(data: bytes) -> CoverTree:
    """Deserialise a tree written by ``CoverTree.to_bytes``."""
    stream = io.BytesIO(data)
    vectors = np.load(stream).astype(np.float64)
    return CoverTree(
        normalise_rows(vectors),
        vectors,
        *(np.load(stream) for _ in CoverTree._fields[2:]),
    )


def build_tree(vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> CoverTree:
    """Build a cover tree top-down, skipping levels where a node would have a single child."""
    points = normalise_rows(vectors)
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for node_index, (start, size) in enumerate(spans):
        if size == 1:
            nodes.append((start, size, 0.0, node_index, 1))
            continue
        members = order[start : start + size]
        radius = chord_distance((points[members] @ points[members[0]]).min())
        centres = np.arange(size)
        if radius > DISTANCE_TOLERANCE:
            # Stay safely below the radius so rounding cannot put every point in one child.
            centres = _assign_centres(
                points[members], 2.0 ** math.floor(math.log2(0.99 * radius))
            )
        by_centre = np.argsort(centres, kind="stable")
        members[:] = members[by_centre]
        starts, sizes = find_runs(centres[by_centre])
        nodes.append((start, size, radius, len(spans), len(starts)))
        spans.extend(zip((start + starts).tolist(), sizes.tolist()))
    point_arrays = (array[order] for array in (points, vectors, ids, weights))
    return CoverTree(*point_arrays, *map(np.array, zip(*nodes)))


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of child pairs of nodes ``(a, b)`` with their centres' cosine similarities."""
    counts = left.children[a] * right.children[b]
    use_matmul = counts >= _MIN_PAIRS_FOR_MATMUL
    for a_idx, b_idx in zip(a[use_matmul], b[use_matmul]):
        rows = left.first_child[a_idx] + np.arange(left.children[a_idx])
        columns = right.first_child[b_idx] + np.arange(right.children[b_idx])
        centres = right.points[right.start[columns]].T
        for batch in split_by_size(
            np.full(len(rows), len(columns)), 8 * _PAIR_BATCH_SIZE
        ):
            yield rows[batch, None], columns, left.points[
                left.start[rows[batch]]
            ] @ centres

    a = a[~use_matmul]
    b = b[~use_matmul]
    counts = counts[~use_matmul]
    for batch in split_by_size(counts, _PAIR_BATCH_SIZE):
        a_idx = np.repeat(a[batch], counts[batch])
        b_idx = np.repeat(b[batch], counts[batch])
        row, column = np.divmod(concat_ranges(0, counts[batch]), right.children[b_idx])
        a_idx = left.first_child[a_idx] + row
        b_idx = right.first_child[b_idx] + column
        yield a_idx, b_idx, np.vecdot(
            left.points[left.start[a_idx]], right.points[right.start[b_idx]]
        )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover every point pair with ``cosine >= threshold`` exactly once.

    Uses a dual-tree traversal. A node pair is pruned if its covering radii rule out any match, and
    yielded without further descent if they guarantee that all of its point pairs match.
    """
    max_distance = chord_distance(threshold)
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        for a, b, cosine in _child_pairs(left, right, *stack.pop()):
            prune_distance = (
                left.radius[a] + max_distance + DISTANCE_TOLERANCE
            ) + right.radius[b]
            candidates = np.nonzero(cosine >= 1 - prune_distance**2 / 2)
            a, b, cosine = (
                array[candidates] for array in np.broadcast_arrays(a, b, cosine)
            )

            both_leaves = (left.size[a] == 1) & (right.size[b] == 1)
            covered = (
                chord_distance(cosine) + left.radius[a] + right.radius[b]
                <= max_distance - DISTANCE_TOLERANCE
            )
            matched = np.where(both_leaves, cosine >= threshold, covered)
            if matched.any():
                yield a[matched], b[matched]
            if (undecided := ~both_leaves & ~matched).any():
                stack.append((a[undecided], b[undecided]))
