"""Multinomial Naive Bayes implemented as an aggregation and a column expression.

The probabilities match those of Spark ML's estimator. Because the model is stored as plain sums,
one pass yields the models for all folds or feature subsets, a class may be absent, and scoring
runs entirely in Spark's generated code.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.functions.encoding import verdict
from staycast.functions.numeric import (
    double_array,
    linear_combination,
    log_loss,
    logistic,
)
from staycast.operators.evaluation import count_outcomes
from staycast.session import cached, create_small_df

_LABELS = (0, 1)
_LOSS_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BayesModel:
    """A fitted model, stored as the row counts and feature sums of classes 0 and 1."""

    class_rows: Sequence[int]
    feature_sums: Mapping[str, Sequence[float]]
    smoothing: float = 1.0

    def log_prior(self, label: int) -> float:
        """Return the smoothed log prior probability of the class."""
        smoothed_total = sum(self.class_rows) + len(_LABELS) * self.smoothing
        return math.log((self.class_rows[label] + self.smoothing) / smoothed_total)

    def log_weights(self, label: int) -> dict[str, float]:
        """Return the smoothed log probability of each feature given the class."""
        smoothed = {
            name: sums[label] + self.smoothing
            for name, sums in self.feature_sums.items()
        }
        total = math.fsum(smoothed.values())
        return {name: math.log(value / total) for name, value in smoothed.items()}

    def margin(self) -> Column:
        """Return the log odds of class 1, computed in log space to avoid likelihood underflow."""
        weights_0 = self.log_weights(0)
        weights_1 = self.log_weights(1)
        weights = {
            name: weights_1[name] - weights_0[name] for name in self.feature_sums
        }
        return linear_combination(self.log_prior(1) - self.log_prior(0), weights)

    def without(self, feature: str) -> "BayesModel":
        """Return a model equivalent to refitting without ``feature``."""
        remaining = {
            name: sums for name, sums in self.feature_sums.items() if name != feature
        }
        return replace(self, feature_sums=remaining)

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the ``probability`` (for classes 0 and 1) and ``prediction`` columns."""
        score = logistic(self.margin())
        return examples.withColumns(
            {"probability": F.array(1 - score, score), "prediction": verdict(score)}
        )

    def parameters(self) -> list[tuple]:
        """Return one ``PARAMETER_SCHEMA`` row per class and feature."""
        return [
            (
                float(c),
                name,
                self.class_rows[c],
                self.feature_sums[name][c],
                self.log_prior(c),
                w,
            )
            for c in _LABELS
            for name, w in self.log_weights(c).items()
        ]


PARAMETER_SCHEMA = (
    "label double, feature_name string, class_rows bigint, feature_sum double, "
    "log_prior double, log_weight double"
)


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes estimator. ``smoothing`` is added to each class's row count and feature sums."""

    features: Sequence[str]
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")

    def fit(self, examples: DataFrame) -> BayesModel:
        """Fit on all rows in a single pass."""
        return self.from_totals(self.totals(examples))

    def totals(self, examples: DataFrame, *group_cols: str) -> list[Row]:
        """Collect row counts and feature sums by label and low-cardinality ``group_cols``."""
        sums = F.array(*(F.sum(F.col(name).cast("double")) for name in self.features))
        min_value = F.min(F.least(F.lit(0), *self.features))
        totals = (
            examples.groupBy("label", *group_cols)
            .agg(
                F.count("*").alias("rows"),
                sums.alias("sums"),
                min_value.alias("lowest"),
            )
            .collect()
        )
        if any(row.lowest < 0 for row in totals):
            raise ValueError("multinomial Naive Bayes cannot take negative features")
        return totals

    def from_totals(self, totals: Iterable[Row]) -> BayesModel:
        """Build a model from any subset of the aggregated ``totals``."""
        totals = list(totals)
        by_class = [[row for row in totals if row.label == label] for label in _LABELS]
        feature_sums = {
            name: [
                math.fsum(row.sums[i] for row in class_totals)
                for class_totals in by_class
            ]
            for i, name in enumerate(self.features)
        }
        class_rows = [
            sum(row.rows for row in class_totals) for class_totals in by_class
        ]
        return BayesModel(class_rows, feature_sums, self.smoothing)


def score_out_of_fold(
    estimator: NaiveBayes, folds_df: DataFrame, num_folds: int
) -> tuple[DataFrame, BayesModel]:
    """Return out-of-fold predictions and a model refitted on all rows.

    Adds ``score``, ``prediction``, the weighted F1 of the row's fold (``fold_f1``) and its mean
    over the non-empty folds (``cv_f1``). All models are fitted in a single pass.
    """
    totals = estimator.totals(folds_df, "fold")
    margins = (
        F.when(
            F.col("fold") == fold,
            estimator.from_totals(row for row in totals if row.fold != fold).margin(),
        )
        for fold in range(num_folds)
    )
    scored = folds_df.withColumn("score", logistic(F.coalesce(*margins)))
    scored = scored.withColumn("prediction", verdict(F.col("score")))

    fold_f1 = dict(
        count_outcomes(scored, ["fold"]).select("fold", metrics.weighted_f1()).collect()
    )
    metric_cols = {
        "fold_f1": F.get(
            double_array(fold_f1.get(fold, 0.0) for fold in range(num_folds)), "fold"
        ),
        "cv_f1": F.lit(math.fsum(fold_f1.values()) / max(len(fold_f1), 1)),
    }
    return scored.withColumns(metric_cols), estimator.from_totals(totals)


def _argmin_with_tolerance(losses: Sequence[float]) -> int:
    return next(
        i for i, loss in enumerate(losses) if loss <= min(losses) + _LOSS_TOLERANCE
    )


def eliminate_features(
    estimator: NaiveBayes, examples: DataFrame, keep: int = 2
) -> DataFrame:
    """Run backward feature elimination, minimising log loss, until ``keep`` features remain.

    Returns ``(round_no, feature_name, loss)``; on a tie, the earliest feature is removed. The model
    is fitted once, and each round evaluates all of its candidates in a single pass.
    """
    if keep < 1:
        raise ValueError("at least one feature must remain")
    sign = 2 * F.col("label") - 1
    mean_loss = {
        name: F.avg(log_loss(sign * F.col(name))) for name in estimator.features
    }
    # Examples have no nulls. Non-nullable columns let codegen skip a null check for each term.
    values = (F.zeroifnull(F.col(name).cast("double")) for name in estimator.features)
    removed = []
    with cached(
        examples.select("label", *values).toDF("label", *estimator.features)
    ) as df:
        model = estimator.fit(df)
        while len(model.feature_sums) > keep:
            names = list(model.feature_sums)
            margins = df.select(
                "label", *(model.without(name).margin() for name in names)
            )
            losses = (
                margins.toDF("label", *names).agg(*map(mean_loss.get, names)).first()
            )
            best_idx = _argmin_with_tolerance([loss or 0.0 for loss in losses])
            removed.append((len(removed) + 1, names[best_idx], losses[best_idx]))
            model = model.without(names[best_idx])
    schema = "round_no int, feature_name string, loss double"
    return create_small_df(examples.sparkSession, removed, schema)
