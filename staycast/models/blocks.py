"""Executor-side routines for tree models, operating on blocks of rows stored as NumPy arrays.

A block is ``(bins, signs, margins)``: bin indices by feature and row, the labels as -1 or 1, and
the cumulative tree output, which is ``None`` before the first tree. Node ``k`` of a tree has the
children ``2k`` and ``2k + 1``, and a split is a feature index with the bins that go to ``2k``.
"""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, chain, groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "bins binary, signs binary"
BLOCK_ROWS = 65_536
# Up to this many nodes or cuts, a vectorised comparison for each is cheaper than a per-row lookup.
MAX_TESTED_NODES = 32
_MAX_TESTED_CUTS = 128
# Up to this many bins, the joint histogram of two features is cheaper than one for each.
_MAX_PAIRED_BINS = 64
# Importing NumPy and Arrow alone creates more Python objects than this.
_GC_FREEZE_THRESHOLD = 10_000

Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]
Splits = Mapping[int, tuple[int, Sequence[int]]]
# Lookup tables for one level of a forest's tree: each node's split feature, and its next-level node
# for each bin. A level's nodes are numbered from 1; 0 marks rows that have already reached a leaf.
Step = tuple[np.ndarray, np.ndarray]
# Routing to a tree's active nodes: its upper splits, the nodes below those, and the deeper levels.
Route = tuple[Splits, Sequence[int], Sequence[Step]]
# A fitted tree: its splits, and the values that each leaf adds to its rows' outputs.
FittedTree = tuple[Splits, Mapping[int, Sequence[float]]]


def _freeze_libraries() -> None:
    """Exclude loaded libraries from the garbage collection that a worker runs after each task.

    Scanning their objects can take longer than the task itself. Freezes only once per process.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _bin_dtype(cuts: Sequence[Sequence[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)))


def _bin_values(cuts: Sequence[Sequence[float]], values: np.ndarray) -> np.ndarray:
    """Convert values of shape ``(rows, features)`` to bin indices of shape ``(features, rows)``."""
    bins = np.empty(values.shape[::-1], _bin_dtype(cuts))
    for edges, column, out in zip(
        cuts, map(np.ascontiguousarray, values.T), bins, strict=True
    ):
        if len(edges) > _MAX_TESTED_CUTS:
            out[:] = np.searchsorted(edges, column)
            continue
        out[:] = len(edges)
        for edge in edges:
            out -= (column <= edge).view(np.uint8)
    return bins


def _iter_block_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of ``BLOCK_ROWS`` rows; the last may be shorter."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, BLOCK_ROWS)
            buffer = table.slice(BLOCK_ROWS).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def pack(
    cuts: Sequence[Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialise batches of ``(label, values)`` as one ``PACKED_SCHEMA`` row per block."""
    for table in _iter_block_tables(batches):
        labels = table["label"].to_numpy()
        values = (
            table["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(cuts))
        )
        if not (np.isin(labels, (0, 1)).all() and np.isfinite(values).all()):
            raise ValueError("labels must be 0 or 1, and features must be finite")
        bins = _bin_values(cuts, values)
        signs = (2 * labels - 1).astype(np.int8)
        yield pa.record_batch({"bins": [bins.tobytes()], "signs": [signs.tobytes()]})


def unpack(cuts: Sequence[Sequence[float]], packed: Sequence[bytes]) -> Block:
    """Deserialise a row produced by ``pack`` into a block."""
    bins, signs = packed
    bins_by_feature = np.frombuffer(bins, _bin_dtype(cuts)).reshape(len(cuts), -1)
    return bins_by_feature, np.frombuffer(signs, np.int8), None


def _leaf_indices(splits: Splits, nodes: Iterable[int], bins: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each row's leaf in ``nodes``, or 0 if it is not listed."""
    index_map = {node: i for i, node in enumerate(nodes, 1)}
    dtype = np.min_scalar_type(len(index_map)).type
    return np.broadcast_to(
        _subtree_leaf_indices(1, splits, index_map, dtype, bins), bins.shape[1]
    )


def _subtree_leaf_indices(
    node: int,
    splits: Splits,
    index_map: Mapping[int, int],
    dtype: type,
    bins: np.ndarray,
) -> np.ndarray:
    if node not in splits:
        return dtype(index_map.get(node, 0))
    left, right = (
        _subtree_leaf_indices(2 * node + side, splits, index_map, dtype, bins)
        for side in (0, 1)
    )
    feature, left_bins = splits[node]
    if max(left_bins) < len(left_bins):
        is_left = bins[feature] <= max(left_bins)
    else:
        is_left = np.isin(bins[feature], np.array(left_bins, bins.dtype), kind="sort")
    # Branchless equivalent of np.where(is_left, left, right).
    return right ^ (is_left.view(np.uint8) * (left ^ right))


def _boosting_targets(block: Block, rows: np.ndarray | slice) -> np.ndarray:
    """Return the signed labels for the first tree, or the negative log loss gradient after that."""
    _, signs, margins = block
    row_signs = signs[rows]
    if margins is None:
        return row_signs.astype(float)
    odds = margins[rows] * (2 * row_signs)
    np.exp(odds, out=odds)
    odds += 1
    return np.divide(4 * row_signs, odds, out=odds)


def histograms(
    splits: Splits, leaves: Sequence[int], width: int, block: Block
) -> np.ndarray:
    """Compute the count and sum of the targets by leaf, feature and bin."""
    bins = block[0]
    rows = slice(None)
    offsets = np.zeros(1, int)
    if splits:
        leaf_indices = _leaf_indices(splits, leaves, bins)
        rows = np.flatnonzero(leaf_indices > 0)
        offsets = leaf_indices - 1
    group_size = 2 if width <= _MAX_PAIRED_BINS else 1
    offsets = offsets.astype(np.min_scalar_type(len(leaves) * width**group_size))
    targets = _boosting_targets(block, rows)
    hist = np.empty((len(leaves), len(bins), width, 2))
    for features in batched(range(len(bins)), group_size):
        indices = offsets
        for feature in features:
            indices = indices * width + bins[feature]
        indices = (indices.take(rows) if splits else indices).astype(np.intp)
        size = len(leaves) * width ** len(features)
        for moment, weights in enumerate((None, targets)):
            joint = np.bincount(indices, weights, size).reshape(len(leaves), width, -1)
            for feature, subscripts in zip(
                features, ("lab->la", "lab->lb"), strict=False
            ):
                hist[:, feature, :, moment] = np.einsum(subscripts, joint)
    return hist


def summed(
    of_block: Callable[[Block], np.ndarray], partition: Iterable[Block]
) -> list[np.ndarray]:
    """Sum ``of_block`` over a partition. Returns a one-item list, or ``[]`` if it has no blocks."""
    _freeze_libraries()
    results = map(of_block, partition)
    return [reduce(np.add, results, first) for first in results]


def add_tree(splits: Splits, outputs: Mapping[int, float], block: Block) -> Block:
    """Return the block with each row's leaf output added to its margin."""
    bins, signs, margins = block
    deltas = np.array([0.0, *outputs.values()]).take(
        _leaf_indices(splits, outputs, bins)
    )
    return bins, signs, deltas if margins is None else margins + deltas


def leaf_squares(
    trees: Iterable[tuple[Splits, Mapping[int, float]]], block: Block
) -> np.ndarray:
    """Sum the squared targets by tree and leaf, with one entry per node in each tree's outputs."""
    (bins, signs, _), margins, sums = block, None, []
    for splits, outputs in trees:
        leaf_indices = _leaf_indices(splits, outputs, bins).astype(np.intp)
        squares = _boosting_targets((bins, signs, margins), slice(None)) ** 2
        sums.append(np.bincount(leaf_indices, squares, len(outputs) + 1)[1:])
        deltas = np.array([0.0, *outputs.values()]).take(leaf_indices)
        margins = deltas if margins is None else margins + deltas
    return np.concatenate(sums)


def make_leaf_sum_fn(
    cuts: Sequence[Sequence[float]], trees: Sequence[FittedTree]
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps feature arrays to their leaf values summed over all trees."""
    tables = [np.pad(list(leaves.values()), ((1, 0), (0, 0))) for _, leaves in trees]

    def sum_leaf_values(values: pa.Array) -> pa.Array:
        bins = _bin_values(cuts, values.flatten().to_numpy().reshape(-1, len(cuts)))
        sums = np.zeros((len(values), tables[0].shape[1]))
        for (splits, leaves), table in zip(trees, tables, strict=True):
            sums += table.take(_leaf_indices(splits, leaves, bins), axis=0)
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    return sum_leaf_values


def count_draws(trees: int, drawn: Iterable[int]) -> Iterator[np.ndarray]:
    """Convert ascending draws, each ``row * trees + tree``, to per-block counts by tree and row."""
    block_size, drawn = BLOCK_ROWS * trees, iter(drawn)

    def iter_runs() -> Iterator[np.ndarray]:
        while len(chunk := np.fromiter(islice(drawn, BLOCK_ROWS), np.int64)):
            yield from np.split(chunk, np.flatnonzero(np.diff(chunk // block_size)) + 1)

    for block_idx, runs in groupby(iter_runs(), key=lambda run: run[0] // block_size):
        counts = np.zeros(block_size, np.uint8)
        for run in runs:
            hist = np.bincount(run - run[0]).astype(np.uint8)
            start = run[0] - block_idx * block_size
            counts[start : start + len(hist)] += hist
        yield counts.reshape(-1, trees).T.copy()


def padded(length: int, partition: Iterable[Block]) -> Iterator[Block | None]:
    """Pad a partition with ``None`` to ``length``, as ``RDD.zip`` needs equal partition sizes."""
    return islice(chain(partition, repeat(None)), length)


def has_rows(bagged: tuple[Block | None, np.ndarray]) -> bool:
    """Check whether the bootstrap counts are paired with a block rather than padding."""
    return bagged[0] is not None


def _histogram_indices(
    bins: np.ndarray, width: int, candidates: np.ndarray, nodes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``node * width + bin`` for every row, once per column of ``candidates``.

    ``bins`` is indexed by feature and row. ``candidates`` lists the features of each node from 1.
    """
    offsets = nodes.astype(np.min_scalar_type((len(candidates) + 1) * width)) * width
    if len(candidates) > MAX_TESTED_NODES:
        nodes, rows = nodes.astype(np.intp), np.arange(len(nodes))
        for features in candidates.T.astype(np.intp):
            yield offsets + bins.take(
                np.append(0, features * len(rows)).take(nodes) + rows
            )
        return
    masks = [(nodes == i + 1).view(np.uint8) for i in range(len(candidates))]
    for features in candidates.T:
        row_bins = np.zeros_like(bins[0])
        for mask, feature in zip(masks, features, strict=True):
            row_bins |= mask * bins[feature]
        yield offsets + row_bins


def class_counts(
    trees: Mapping[int, tuple[Route, np.ndarray]],
    width: int,
    bagged: tuple[Block, np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's bootstrap row counts by active node, candidate feature, bin and class.

    ``trees`` maps each tree index to the route to its active nodes and their candidate features.
    """
    (bins, signs, _), draws = bagged
    bin_and_class = 2 * bins.astype(np.min_scalar_type(2 * width)) + (signs > 0)
    for tree, ((splits, upper, steps), candidates) in trees.items():
        nodes = _leaf_indices(splits, upper, bins)
        for split_features, next_nodes in steps:
            (indices,) = _histogram_indices(
                bins, width, split_features[1:, None], nodes
            )
            nodes = next_nodes.astype(np.min_scalar_type(next_nodes.max())).take(
                indices
            )
        weights = draws[tree, : len(signs)].astype(float)
        hist = np.empty((*candidates.shape, width, 2))
        for i, indices in enumerate(
            _histogram_indices(bin_and_class, 2 * width, candidates, nodes)
        ):
            counts = np.bincount(indices, weights, (len(candidates) + 1) * 2 * width)
            hist[:, i] = counts.reshape(-1, width, 2)[1:]
        yield tree, hist
