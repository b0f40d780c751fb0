"""Random forests for large tables.

Spark ML redraws the bootstrap samples for every fit, caches about 240 bytes per row, and traverses
each tree one row at a time. Here a row is cached as one byte per feature and per tree, and each
level of the forest is one Spark job that aggregates class counts by node, feature and bin. Sampling
uses Spark's own samplers, so the result matches the model that the estimator itself would fit.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from staycast.models import blocks, forests
from staycast.models.batch_trees import BatchForest
from staycast.models.binned import SharedBlocks
from staycast.models.bins import Bins
from staycast.models.stored_trees import build_ensemble_model
from staycast.operators.features import get_feature_names

# Below this row count, job startup dominates training time, and Spark ML's jobs start faster.
FEWEST_ROWS = 250_000

_TUNABLE_PARAMS = {"numTrees", "maxDepth", "maxBins", "seed"}
_FIXED_PARAMS = {"impurity": "gini", "bootstrap": True, "featureSubsetStrategy": "sqrt"}


def _features_per_split(features: int) -> int:
    return math.ceil(math.sqrt(features))


def _sample_feature_subsets(
    spark: SparkSession, features: int, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate feature indices for each successive node."""
    jvm = spark._jvm
    subset_size = _features_per_split(features)
    rng = jvm.java.util.Random(seed)
    to_string = jvm.java.util.Arrays.toString
    indices = jvm.PythonUtils.toSeq(list(range(features)))
    sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    tag = jvm.scala.reflect.ClassTag.Int()
    while True:
        yield json.loads(
            to_string(sample(indices.iterator(), subset_size, rng.nextLong(), tag)._1())
        )


def _scala_map_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return tree indices in Scala map iteration order, which Spark ML uses to queue nodes."""
    tree_ids = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    ).keysIterator()
    return json.loads(tree_ids.mkString("[", ",", "]"))


def _gini(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return 1 - proportions[..., 0] ** 2 - proportions[..., 1] ** 2


def _make_leaf(counts: np.ndarray) -> dict:
    return forests.LEAF_DEFAULTS | {
        "prediction": float(counts.argmax()),
        "impurity": float(_gini(counts)),
        "impurityStats": counts.tolist(),
        "rawCount": int(counts.sum()),
    }


def _extract_splits_and_votes(nodes: Sequence[dict], bins: Bins) -> blocks.FittedTree:
    """Extract the splits and per-leaf class probabilities from a tree's stored ``nodes``."""
    splits, votes, pending = {}, {}, {1: nodes[0]}
    while pending:
        index, node = pending.popitem()
        if node["leftChild"] < 0:
            votes[index] = [
                count / max(node["rawCount"], 1) for count in node["impurityStats"]
            ]
            continue
        splits[index] = bins.split_of(node["split"])
        pending |= {
            2 * index: nodes[node["leftChild"]],
            2 * index + 1: nodes[node["rightChild"]],
        }
    return splits, votes


@dataclass
class _Tree:
    """A classification tree split on Gini impurity. ``growing`` lists the active nodes."""

    bins: Bins
    nodes: dict[int, dict] = field(default_factory=dict)
    growing: list[int] = field(default_factory=lambda: [1])
    splits: dict[int, tuple[int, list[int]]] = field(default_factory=dict)
    upper: list[int] = field(default_factory=lambda: [1])
    steps: list[blocks.Step] = field(default_factory=list)

    @property
    def route(self) -> blocks.Route:
        """Routing to the active nodes: splits for narrow upper levels, lookup tables below."""
        return self.splits, self.upper, self.steps

    def add_level(self, candidates: np.ndarray, counts: np.ndarray) -> None:
        """Split the active nodes, given their ``counts`` by candidate feature, bin and class."""
        positive_counts = np.where(counts.any(axis=3), counts[..., 1], np.inf)
        is_categorical = np.isin(candidates, list(self.bins.categories))[..., None]
        order = np.argsort(
            np.where(is_categorical, positive_counts, 0), axis=2, kind="stable"
        )
        left = np.take_along_axis(counts, order[..., None], axis=2).cumsum(axis=2)
        total = left[:, :, -1:]
        right, gains = total - left, _gini(total)
        for side in (left, right):
            gains = gains - side.sum(axis=3) / np.maximum(total.sum(axis=3), 1) * _gini(
                side
            )
        gains[~(left.any(axis=3) & right.any(axis=3))] = 0

        parents, self.growing, splits = self.growing, [], {}
        split_features = np.zeros(len(parents) + 1, np.int32)
        next_nodes = np.zeros((len(parents) + 1, self.bins.most), np.int32)
        for i, node in reversed(list(enumerate(parents))):
            candidate, split_idx = divmod(int(gains[i].argmax()), self.bins.most)
            best = i, candidate, split_idx
            self.nodes[node] = _make_leaf(total[i, 0, 0])
            if gains[best] <= 0:
                continue
            split_features[i + 1] = feature = int(candidates[i, candidate])
            child_bins = np.split(order[i, candidate], [split_idx + 1])
            splits[node] = feature, child_bins[0].tolist()
            self.nodes[node] |= {
                "gain": float(gains[best]),
                "leftChild": 2 * node,
                "rightChild": 2 * node + 1,
                "split": self.bins.stored_split(*splits[node]),
            }
            for child, stats, bin_ids in zip(
                (2 * node, 2 * node + 1), (left, right), child_bins, strict=True
            ):
                self.nodes[child] = _make_leaf(stats[best])
                if stats[best].all():
                    self.growing.append(child)
                    next_nodes[i + 1, bin_ids] = len(self.growing)
        if self.steps or len(parents) > blocks.MAX_TESTED_NODES:
            self.steps.append((split_features, next_nodes))
        else:
            self.splits, self.upper = self.splits | splits, self.growing


@dataclass(frozen=True)
class BlockForest:
    """Block-based trainer for ``estimator`` on ``rows`` rows of the table behind ``shared``."""

    estimator: RandomForestClassifier
    rows: int
    shared: SharedBlocks

    @staticmethod
    def suits(estimator: object, examples: DataFrame, rows: int) -> bool:
        """Check for a large table with binary labels and a random forest with supported params."""
        if not isinstance(estimator, RandomForestClassifier) or rows < FEWEST_ROWS:
            return False
        label_attrs = examples.schema["label"].metadata.get("ml_attr", {})
        explicit_params = {
            param.name for param in estimator.params if estimator.isSet(param)
        }
        # If a level's counts exceed its memory limit, Spark ML batches it, which changes the draws.
        max_level_nodes = estimator.getNumTrees() * 2 ** estimator.getMaxDepth() // 2
        hist_size = (
            2
            * estimator.getMaxBins()
            * _features_per_split(len(get_feature_names(examples)))
        )
        return (
            label_attrs.get("num_vals", len(label_attrs.get("vals", ()))) == 2
            and explicit_params <= _TUNABLE_PARAMS | _FIXED_PARAMS.keys()
            and all(
                estimator.getOrDefault(name) == value
                for name, value in _FIXED_PARAMS.items()
            )
            and 0
            < 8 * hist_size * max_level_nodes
            <= estimator.getMaxMemoryInMB() * 2**20
        )

    def fit(self, examples: DataFrame) -> RandomForestClassificationModel:
        """Grow all trees together, one level per pass. Lost blocks are recomputed."""
        spark = examples.sparkSession
        estimator = self.estimator
        seed = estimator.getSeed()
        depth = estimator.getMaxDepth()
        bins, block_rdd = self.shared.in_blocks(
            examples, self.rows, estimator.getMaxBins(), seed
        )
        bagged = self.shared.with_bootstrap(block_rdd, estimator.getNumTrees(), seed)
        try:
            trees = self._grow(
                spark, bagged.persist(StorageLevel.MEMORY_AND_DISK_DESER), bins
            )
        finally:
            bagged.unpersist()
        pruned = [
            (1.0, forests.truncate_tree(tree.nodes, 1, depth, 0)) for tree in trees
        ]
        model = build_ensemble_model(spark, estimator, pruned, len(bins.cuts))
        BatchForest(
            bins, [_extract_splits_and_votes(nodes, bins) for _, nodes in pruned]
        ).stand_for(model)
        return model

    def _grow(self, spark: SparkSession, bagged: RDD, bins: Bins) -> list[_Tree]:
        trees = [_Tree(bins) for _ in range(self.estimator.getNumTrees())]
        sampler = _sample_feature_subsets(
            spark, len(bins.cuts), self.estimator.getSeed()
        )
        queue = list(range(len(trees)))
        for _ in range(self.estimator.getMaxDepth()):
            # Nodes sample their feature subsets in LIFO order.
            sampled = {
                t: [next(sampler) for _ in trees[t].growing] for t in reversed(queue)
            }
            candidates = {t: np.array(subsets[::-1]) for t, subsets in sampled.items()}
            active_trees = {t: (trees[t].route, candidates[t]) for t in queue}
            block_counts = bagged.flatMap(
                partial(blocks.class_counts, active_trees, bins.most)
            )
            num_partitions = min(len(queue), math.isqrt(bagged.getNumPartitions()))
            for t, counts in block_counts.reduceByKey(np.add, num_partitions).collect():
                trees[t].add_level(candidates[t], counts)
            queue = [t for t in _scala_map_order(spark, queue) if trees[t].growing]
            if not queue:
                break
        return trees
