"""Gradient-boosted trees for large tables.

Spark ML caches several objects per row and scans them all for every level of every tree. Here a
row is cached as one byte per feature, plus its label and margin. Each level is one Spark job that
aggregates histograms over all rows, and only the histograms reach the driver. The result matches
the Spark ML model that the estimator itself would fit, up to floating-point rounding in sums.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from staycast.models import blocks, forests
from staycast.models.batch_trees import BatchBoosting
from staycast.models.binned import SharedBlocks, in_blocks
from staycast.models.bins import Bins
from staycast.models.stored_trees import build_ensemble_model

# Below this row count, job startup dominates training time, and Spark ML's jobs start faster.
FEWEST_ROWS = 250_000

_SUPPORTED_PARAMS = {"maxIter", "maxDepth", "stepSize", "lossType", "maxBins", "seed"}
_HISTOGRAMS_PER_MERGE = 64
# Relative gain differences within this tolerance, and gains below the minimum, are rounding error.
_GAIN_TOLERANCE = 1e-10
_MIN_GAIN = 1e-18


def _sum_over_blocks(
    rows: RDD, block_fn: Callable[[blocks.Block], np.ndarray]
) -> np.ndarray:
    reduce_depth = max(
        math.ceil(math.log(rows.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1
    )
    return rows.mapPartitions(partial(blocks.summed, block_fn)).treeReduce(
        np.add, reduce_depth
    )


@dataclass
class _Tree:
    """A regression tree that tracks the count, sum and sum of squares of each node's targets."""

    bins: Bins
    weight: float
    totals: dict[int, np.ndarray] = field(default_factory=dict)
    squares: dict[int, float] = field(default_factory=dict)
    splits: dict[int, tuple[int, list[int]]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def grow(self, rows: RDD, depth: int) -> None:
        """Grow one level per pass, using histogram subtraction for the larger of two siblings."""
        (root,) = self._histograms(rows, [1])
        self.totals[1], level = root[0].sum(axis=0), {1: root}
        for remaining_levels in reversed(range(depth)):
            parents = [
                node
                for node, histogram in level.items()
                if self._split(node, histogram)
            ]
            if not (remaining_levels and parents):
                break
            smaller = [
                min(2 * k, 2 * k + 1, key=lambda n: self.totals[n][0]) for k in parents
            ]
            hists = dict(zip(smaller, self._histograms(rows, smaller), strict=True))
            level = hists | {
                node ^ 1: level[node // 2] - hist for node, hist in hists.items()
            }

    def outputs(self) -> dict[int, float]:
        """Return each node's weighted prediction, which is its contribution to the margin."""
        return {
            node: self.weight * (total / n) for node, (n, total) in self.totals.items()
        }

    def stored_nodes(self) -> Iterator[tuple]:
        """Yield each node in the ``nodeData`` format of a saved Spark ML model."""
        ids = {node: node_id for node_id, node in enumerate(sorted(self.totals))}
        for node, node_id in ids.items():
            count, total, sum_squares = stats = [
                *self.totals[node].tolist(),
                self.squares[node],
            ]
            variance = max(sum_squares - total * total / count, 0.0) / count
            common_fields = node_id, total / count, variance, stats, int(count)
            if node not in self.splits:
                yield *common_fields, -1.0, -1, -1, forests.LEAF_DEFAULTS["split"]
                continue
            split = self.bins.stored_split(*self.splits[node])
            yield *common_fields, self.gains[node], ids[2 * node], ids[
                2 * node + 1
            ], split

    def _histograms(self, rows: RDD, leaves: Sequence[int]) -> np.ndarray:
        return _sum_over_blocks(
            rows, partial(blocks.histograms, self.splits, leaves, self.bins.most)
        )

    def _split(self, node: int, histogram: np.ndarray) -> bool:
        """Apply the split with the largest variance reduction, if any. Ties go to the first."""
        order = np.tile(np.arange(self.bins.most), (len(histogram), 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            for feature in self.bins.categories:
                counts, sums = histogram[feature].T
                order[feature] = np.argsort(
                    np.where(counts, sums / counts, np.inf), kind="stable"
                )
            left = np.take_along_axis(histogram, order[..., None], axis=1).cumsum(
                axis=1
            )
            right = left[:, -1:] - left
            weights = left[..., 0] * right[..., 0] / self.totals[node][0] ** 2
            mean_diffs = left[..., 1] / left[..., 0] - right[..., 1] / right[..., 0]
            gains = np.where(weights, weights * mean_diffs**2, 0.0)
        if gains.max() < _MIN_GAIN:
            return False
        feature, split_idx = np.argwhere(gains >= gains.max() * (1 - _GAIN_TOLERANCE))[
            0
        ].tolist()
        self.splits[node] = feature, order[feature, : split_idx + 1].tolist()
        self.gains[node] = float(gains[feature, split_idx])
        self.totals |= {
            2 * node: left[feature, split_idx],
            2 * node + 1: right[feature, split_idx],
        }
        return True


def _add_squared_target_sums(trees: Sequence[_Tree], rows: RDD) -> None:
    """Sum the squared targets for all trees in one final pass, as splits do not depend on them."""
    fitted = [(tree.splits, tree.outputs()) for tree in trees]
    sums = iter(_sum_over_blocks(rows, partial(blocks.leaf_squares, fitted)).tolist())
    for tree in trees:
        tree.squares = {node: next(sums) for node in tree.totals}
        for node in sorted(tree.splits, reverse=True):
            tree.squares[node] = tree.squares[2 * node] + tree.squares[2 * node + 1]


@dataclass(frozen=True)
class BlockBoosting:
    """Block-based trainer for ``estimator``. ``rows`` is the training table's row count."""

    estimator: GBTClassifier
    rows: int
    shared: SharedBlocks | None = None

    @staticmethod
    def suits(estimator: object, rows: int) -> bool:
        """Check for a large table and a GBT classifier with supported params (no subsampling)."""
        return (
            isinstance(estimator, GBTClassifier)
            and rows >= FEWEST_ROWS
            and {param.name for param in estimator.params if estimator.isSet(param)}
            <= _SUPPORTED_PARAMS
        )

    def fit(self, examples: DataFrame) -> GBTClassificationModel:
        """Bin the rows once, then fit the trees sequentially. Lost blocks are recomputed."""
        estimator = self.estimator
        trees = []
        persisted_rdds = []
        to_blocks = self.shared.in_blocks if self.shared else in_blocks
        bins, rows = to_blocks(
            examples, self.rows, estimator.getMaxBins(), estimator.getSeed()
        )
        try:
            for _ in range(estimator.getMaxIter()):
                persisted_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                tree = _Tree(bins, estimator.getStepSize() if trees else 1.0)
                tree.grow(rows, estimator.getMaxDepth())
                if trees:
                    persisted_rdds.pop(0).unpersist()
                trees.append(tree)
                rows = rows.map(partial(blocks.add_tree, tree.splits, tree.outputs()))
            _add_squared_target_sums(trees, persisted_rdds[-1])
        finally:
            for rdd in persisted_rdds:
                rdd.unpersist()
        stored = [(tree.weight, tree.stored_nodes()) for tree in trees]
        model = build_ensemble_model(
            examples.sparkSession, estimator, stored, len(bins.cuts)
        )
        fitted = [
            (t.splits, {node: [value] for node, value in t.outputs().items()})
            for t in trees
        ]
        BatchBoosting(bins, fitted).stand_for(model)
        return model
