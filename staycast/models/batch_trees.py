"""Vectorised scoring of large tables with tree ensembles trained on blocks.

Spark ML allocates several vectors per row and traverses each tree one row at a time. Here a task
evaluates each tree on a whole batch of rows. The outputs match those of the Spark ML model, up to
floating-point rounding in sums.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.encoding import indicator
from staycast.functions.numeric import logistic, safe_divide
from staycast.models import blocks
from staycast.models.bins import Bins
from staycast.operators.features import get_feature_values

# Batch scoring evaluates every split, so above this limit Spark ML's per-row traversal is faster.
_MAX_SPLITS = 6_000

_batch_trees_cache: WeakKeyDictionary[Model, "BatchTrees"] = WeakKeyDictionary()


@dataclass(frozen=True)
class BatchTrees(ABC):
    """Base batch scorer, holding an ensemble's trees and the bins they were trained on."""

    bins: Bins
    trees: Sequence[blocks.FittedTree]

    def stand_for(self, model: Model) -> None:
        """Register as the ``in_batches`` scorer for ``model``, unless there are too many splits."""
        if sum(len(splits) for splits, _ in self.trees) <= _MAX_SPLITS:
            _batch_trees_cache[model] = self

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the ``probability`` (for classes 0 and 1) and ``prediction`` columns."""
        sum_udf = F.arrow_udf(
            blocks.make_leaf_sum_fn(self.bins.cuts, self.trees), "array<double>"
        )
        summed_df = examples.withColumn("_sums", sum_udf(get_feature_values(examples)))
        score, is_positive = self._outcome(F.col("_sums"))
        outputs = {
            "probability": F.array(1 - score, score),
            "prediction": indicator(is_positive),
        }
        return summed_df.withColumns(outputs).drop("_sums")

    @abstractmethod
    def _outcome(self, sums: Column) -> tuple[Column, Column]:
        """Return the probability of class 1 and whether that class is predicted."""


class BatchForest(BatchTrees):
    """Random forest scorer in which each leaf contributes its class 0 and 1 probabilities."""

    def _outcome(self, sums: Column) -> tuple[Column, Column]:
        return safe_divide(sums[1], sums[0] + sums[1]), sums[1] > sums[0]


class BatchBoosting(BatchTrees):
    """Gradient-boosted tree scorer in which leaf values sum to half the log odds of class 1."""

    def _outcome(self, sums: Column) -> tuple[Column, Column]:
        return logistic(2 * sums[0]), sums[0] > 0


def in_batches[M](model: M) -> M | BatchTrees:
    """Return the model's batch scorer, or the model if it has none or ``thresholds`` is set."""
    if (
        isinstance(model, Model)
        and model in _batch_trees_cache
        and not model.isSet("thresholds")
    ):
        return _batch_trees_cache[model]
    return model
