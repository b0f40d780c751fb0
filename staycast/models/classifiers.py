"""Standard classifiers and helpers for fitting and scoring.

Hyperparameters and seeds are set explicitly so that results do not depend on Spark's defaults.
"""

import threading
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.functions.encoding import indicator, positive_probability, verdict
from staycast.functions.numeric import linear_combination
from staycast.models.bagging import BlockForest
from staycast.models.batch_trees import in_batches
from staycast.models.bayes import NaiveBayes
from staycast.models.binned import SharedBlocks
from staycast.models.boosting import BlockBoosting
from staycast.models.passes import repartition_for_training
from staycast.operators.evaluation import count_outcomes
from staycast.operators.features import get_feature_names
from staycast.operators.sampling import DEFAULT_SEED, with_class_weight
from staycast.session import get_cache_capacity_bytes, run_concurrently
from staycast.spec import FeatureSpec

_MAX_BINS = 32
# Queuing this many tasks per core keeps the cores busy between a fit's short jobs.
_QUEUED_TASKS_PER_CORE = 12
# Fraction of the cache available to fits; tasks also need memory, and executors fill unevenly.
_CACHE_FRACTION = 0.5


class Classifier(Protocol):
    """A fitted model, such as a Spark ML classification model."""

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, if the model supports it, ``probability``."""


class Estimator(Protocol):
    """An estimator that fits a classifier on the ``label`` and feature columns."""

    def fit(self, examples: DataFrame) -> Classifier:
        """Fit a classifier on the examples."""


def decision_tree(depth: int = 2, seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    """Create a shallow, interpretable decision tree that uses Gini impurity."""
    return DecisionTreeClassifier(
        maxDepth=depth, impurity="gini", maxBins=_MAX_BINS, seed=seed
    )


def random_forest(
    trees: int = 20, depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest with Gini impurity, bootstrapping and sqrt feature subsampling."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        impurity="gini",
        maxBins=_MAX_BINS,
        bootstrap=True,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def boosted_trees(
    trees: int = 20, depth: int = 5, step: float = 0.1, seed: int = DEFAULT_SEED
) -> GBTClassifier:
    """Create a gradient-boosted trees classifier with logistic loss."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        lossType="logistic",
        maxBins=_MAX_BINS,
        seed=seed,
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with weights keyed by feature name."""

    intercept: float
    weights: Mapping[str, float]

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``margin`` and ``prediction``, which is 1 where the margin is positive."""
        scored = examples.withColumn(
            "margin", linear_combination(self.intercept, self.weights)
        )
        return scored.withColumn("prediction", indicator(F.col("margin") > 0))


@dataclass(frozen=True)
class LinearSvm:
    """A linear support vector machine with standardised features and balanced class weights."""

    regularisation: float = 0.01

    def fit(self, examples: DataFrame) -> LinearModel:
        """Fit the SVM using class weights computed from ``examples``."""
        svc = LinearSVC(
            regParam=self.regularisation, weightCol="weight", maxIter=100, tol=1e-4
        )
        model = svc.fit(with_class_weight(examples))
        weights = zip(
            get_feature_names(examples),
            model.coefficients.toArray().tolist(),
            strict=True,
        )
        return LinearModel(model.intercept, dict(weights))


def standard_candidates(spec: FeatureSpec) -> dict[str, Estimator]:
    """Return the three estimators that studies compare, keyed by short name."""
    return {
        "NB": NaiveBayes(spec.features),
        "RF": random_forest(),
        "GBT": boosted_trees(),
    }


def _cached_bytes_per_row(estimator: Estimator, examples: DataFrame) -> int:
    """Estimate the bytes per row that the estimator caches in executor memory while fitting."""
    num_features = (
        len(get_feature_names(examples)) if "features" in examples.columns else 0
    )
    if isinstance(estimator, BlockBoosting):
        return 18 + 2 * num_features
    if isinstance(estimator, BlockForest):
        return 1 + num_features + estimator.estimator.getNumTrees()
    if isinstance(estimator, RandomForestClassifier):
        return 104 + 4 * (num_features + estimator.getNumTrees())
    if isinstance(estimator, GBTClassifier):
        return 224 + 4 * num_features
    return 56 + 8 * num_features


class _FitLimiter:
    """A process-wide concurrency limiter for fits, each of which caches its own training data.

    Fits run concurrently until the task or cache limit is reached; an oversized fit runs alone.
    Higher concurrency would evict cached rows to disk, forcing every pass to deserialise them.
    """

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._tasks = 0
        self._bytes = 0

    @contextmanager
    def admit(self, examples: DataFrame, cached_bytes: int) -> Iterator[None]:
        spark = examples.sparkSession
        num_tasks = examples.rdd.getNumPartitions()
        max_tasks = _QUEUED_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        max_bytes = _CACHE_FRACTION * get_cache_capacity_bytes(spark)

        def has_capacity() -> bool:
            return (
                self._tasks + num_tasks <= max_tasks
                and self._bytes + cached_bytes <= max_bytes
            )

        with self._changed:
            self._changed.wait_for(lambda: not self._tasks or has_capacity())
            self._tasks += num_tasks
            self._bytes += cached_bytes
        try:
            yield
        finally:
            with self._changed:
                self._tasks -= num_tasks
                self._bytes -= cached_bytes
                self._changed.notify_all()


_fit_limiter = _FitLimiter()


def fit_as_laid_out(
    estimator: Estimator,
    examples: DataFrame,
    rows: int | None = None,
    shared: SharedBlocks | None = None,
) -> Classifier:
    """Fit without repartitioning the examples. The estimator can be shared between threads.

    Pass the row count as ``rows``, if known, to avoid a count job. Large tree ensembles given the
    same ``shared`` blocks reuse the binned rows and bootstrap samples.
    """
    # Fitting writes a Spark ML estimator's params to its JVM object, so each fit needs a copy.
    trainer = estimator.copy() if isinstance(estimator, Params) else estimator
    rows = examples.count() if rows is None else rows
    if BlockBoosting.suits(trainer, rows):
        trainer = BlockBoosting(trainer, rows, shared)
    elif shared and BlockForest.suits(trainer, examples, rows):
        trainer = BlockForest(trainer, rows, shared)
    cached_bytes = rows * _cached_bytes_per_row(trainer, examples)
    try:
        with _fit_limiter.admit(examples.select("label"), cached_bytes):
            return trainer.fit(examples)
    except IllegalArgumentException as error:
        if examples.isEmpty():
            raise ValueError("there are no usable rows to fit on") from error
        raise


def fit(
    estimator: Estimator, examples: DataFrame, partitions: int | None = None
) -> Classifier:
    """Fit one classifier. For ``partitions`` see ``passes.repartition_for_training``."""
    if isinstance(estimator, NaiveBayes):
        return estimator.fit(examples)
    return fit_as_laid_out(
        estimator, repartition_for_training(examples, partitions=partitions)
    )


def fit_all(
    candidates: Mapping[str, Estimator],
    examples: DataFrame,
    partitions: int | None = None,
) -> dict[str, Classifier]:
    """Repartition the examples once and fit all candidates concurrently."""
    train = repartition_for_training(examples, partitions=partitions)
    with SharedBlocks(train) as shared:
        fit_one = partial(
            fit_as_laid_out, examples=train, rows=train.count(), shared=shared
        )
        fit_tasks = {
            name: partial(fit_one, estimator) for name, estimator in candidates.items()
        }
        return run_concurrently(examples.sparkSession, fit_tasks)


def with_model_scores(
    models: Mapping[str, Classifier], examples: DataFrame
) -> DataFrame:
    """Add a column named after each model: its class 1 probability, or its margin as a fallback."""
    for name, model in models.items():
        output = model.transform(examples)
        score_col = F.col("margin")
        if "probability" in output.columns:
            score_col = positive_probability(output.schema["probability"])
        examples = output.select(*examples.columns, score_col.alias(name))
    return examples


def score(model: Classifier, examples: DataFrame) -> DataFrame:
    """Add ``score``, the probability of class 1, and the corresponding ``prediction``."""
    scored = with_model_scores({"score": model}, examples)
    return scored.withColumn("prediction", verdict(F.col("score")))


def score_all(
    models: Mapping[str, Classifier], examples: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, label, model_name, score, prediction)`` per row and model in one scan."""
    wide_scores = with_model_scores(models, examples)
    scored = wide_scores.unpivot([*keep, "label"], list(models), "model_name", "score")
    return scored.withColumn("prediction", verdict(F.col("score")))


def _with_prediction(model: Classifier, examples: DataFrame) -> DataFrame:
    """Add ``prediction``, skipping the score vectors of tree ensembles to speed up inference."""
    if isinstance(model, GBTClassificationModel | RandomForestClassificationModel):
        return model.transform(
            examples, {model.rawPredictionCol: "", model.probabilityCol: ""}
        )
    return model.transform(examples)


def outcomes_of_all[K: Hashable](
    models: Mapping[K, Classifier], examples: DataFrame
) -> dict[K, Sequence[int]]:
    """Count each model's ``tp``, ``fn``, ``tn`` and ``fp`` in one scan of the examples."""
    prediction_cols = [f"prediction_{i}" for i in range(len(models))]
    for col_name, model in zip(
        prediction_cols, map(in_batches, models.values()), strict=True
    ):
        prediction = F.col("prediction").alias(col_name)
        examples = _with_prediction(model, examples).select(
            *examples.columns, prediction
        )
    exploded = examples.select(
        "label", F.posexplode(F.array(*prediction_cols)).alias("slot", "prediction")
    )
    counts = {
        i: outcomes for i, *outcomes in count_outcomes(exploded, ["slot"]).collect()
    }
    return {
        key: counts.get(i, [0] * len(metrics.OUTCOMES)) for i, key in enumerate(models)
    }
