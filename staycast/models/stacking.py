"""Stack classifiers using a logistic regression fitted on their out-of-fold scores."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.encoding import verdict
from staycast.functions.numeric import linear_combination, logistic
from staycast.models.batch_trees import in_batches
from staycast.models.classifiers import (
    Classifier,
    Estimator,
    fit_as_laid_out,
    with_model_scores,
)
from staycast.models.selection import ALL_ROWS, CrossValidationConfig, fit_fold_models
from staycast.operators.features import assemble_features
from staycast.session import checkpointed


@dataclass(frozen=True)
class Stack:
    """A stacking ensemble: base models fitted on all rows, and their log-odds coefficients."""

    members: Mapping[str, Classifier]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        estimators: Mapping[str, Estimator],
        train: DataFrame,
        cv_config: CrossValidationConfig,
    ) -> "Stack":
        """Fit the base models on shared folds, and the meta-model on out-of-fold scores only."""
        folds = range(cv_config.folds)
        fit_keys = [(name, fold) for name in estimators for fold in (*folds, ALL_ROWS)]
        with cv_config.holding_folds(train) as folds_df:
            fitted = fit_fold_models(estimators, fit_keys, folds_df)

            def score_fold(fold: int) -> DataFrame:
                models = {name: in_batches(fitted[name, fold]) for name in estimators}
                scored = with_model_scores(
                    models, folds_df.filter(F.col("fold") == fold)
                )
                return assemble_features(
                    scored.select("label", *estimators), list(estimators)
                ).drop(*estimators)

            oof_scores = checkpointed(reduce(DataFrame.union, map(score_fold, folds)))
            num_rows = folds_df.count()
        meta_estimator = LogisticRegression(regParam=0.0, family="binomial")
        meta_model = fit_as_laid_out(meta_estimator, oof_scores, num_rows)
        weights = dict(
            zip(estimators, meta_model.coefficients.toArray().tolist(), strict=True)
        )
        base_models = {name: fitted[name, ALL_ROWS] for name in estimators}
        return cls(base_models, weights, meta_model.intercept)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a score column named after each base model, the ensemble ``score`` and ``prediction``."""
        score = logistic(linear_combination(self.intercept, self.weights))
        base_models = {name: in_batches(model) for name, model in self.members.items()}
        scored = with_model_scores(base_models, examples).withColumn("score", score)
        return scored.withColumn("prediction", verdict(F.col("score")))
