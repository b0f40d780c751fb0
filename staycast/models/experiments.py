"""Single-run experiments that fit a model, evaluate it and report the results.

The baselines return their reports as named tables, ready for ``sources.store.publish``.
Sampling depends only on row values, and each row is sampled independently, even exact duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.models import classifiers
from staycast.models.bayes import NaiveBayes
from staycast.models.classifiers import Classifier
from staycast.models.explain import count_training_rows, tree_table
from staycast.models.passes import repartition_for_training
from staycast.operators import curves, sampling
from staycast.operators.evaluation import (
    to_confusion_matrix,
    count_outcomes,
    with_classification_metrics,
)
from staycast.operators.features import assemble_features, get_feature_names
from staycast.operators.sampling import ROW_ID
from staycast.session import checkpointed, create_small_df
from staycast.spec import FeatureSpec


def _build_report(
    model: Classifier, examples: DataFrame, **sizes: int | Column
) -> dict[str, DataFrame]:
    """Evaluate the model once and return its confusion matrix and metrics, ``sizes`` columns first."""
    counts = count_outcomes(model.transform(examples)).first()
    outcomes = create_small_df(examples.sparkSession, [counts], metrics.OUTCOME_SCHEMA)
    size_cols = (F.lit(size).cast("bigint").alias(name) for name, size in sizes.items())
    return {
        "confusion_matrix": to_confusion_matrix(outcomes),
        "metrics": with_classification_metrics(outcomes.select(*size_cols, "*")),
    }


def balanced_rows(
    examples: DataFrame, sizes: Mapping[float, int] | None = None
) -> DataFrame:
    """Undersample the majority class to roughly the minority size and checkpoint the sample."""
    sizes = sampling.count_by_class(examples) if sizes is None else sizes
    with_ids = sampling.with_row_id(examples.drop("features"))
    sampled = checkpointed(sampling.undersample(with_ids, [ROW_ID], sizes=sizes))
    return assemble_features(sampled, get_feature_names(examples))


def run_tree_baseline(examples: DataFrame, spec: FeatureSpec) -> dict[str, DataFrame]:
    """Fit a depth-2 tree on an 80/20 train/test split and report its ``rules`` and test results."""
    train, test = sampling.split(repartition_for_training(examples), [ROW_ID])
    model = classifiers.fit_as_laid_out(classifiers.decision_tree(), train)
    train_rows = count_training_rows(model)
    report = _build_report(
        model, test, used_rows=train_rows + metrics.total_count(), train_rows=train_rows
    )
    return report | {"rules": tree_table(examples.sparkSession, model, spec.features)}


def forest_baseline(examples: DataFrame) -> dict[str, DataFrame]:
    """Balance the classes, then fit and evaluate a forest of ten depth-2 trees on an 80/20 split.

    The test set is also balanced, so chance accuracy is 0.5. ``class_counts`` holds the size of
    each class before and after balancing.
    """
    counts_before = sampling.count_by_class(examples)
    balanced = repartition_for_training(balanced_rows(examples, counts_before))
    counts_after = sampling.count_by_class(balanced)
    train, test = sampling.split(balanced, [ROW_ID])
    report = _build_report(
        classifiers.fit_as_laid_out(
            classifiers.random_forest(trees=10, depth=2), train
        ),
        test,
        minority_rows=min(counts_before.values()),
        balanced_rows=sum(counts_after.values()),
        train_rows=sum(counts_after.values()) - metrics.total_count(),
    )
    counts = (
        (label, count, counts_after.get(label, 0))
        for label, count in counts_before.items()
    )
    schema = "label double, rows_before bigint, rows_after bigint"
    return report | {
        "class_counts": create_small_df(examples.sparkSession, counts, schema)
    }


def evaluate_bayes_in_sample(
    examples: DataFrame, spec: FeatureSpec
) -> dict[str, DataFrame]:
    """Fit Naive Bayes on a balanced sample and evaluate it on the same rows."""
    sizes = sampling.count_by_class(examples)
    balanced = balanced_rows(examples, sizes)
    model = NaiveBayes(spec.features).fit(balanced)
    minority_rows = min(sizes.values(), default=0)
    return _build_report(
        model,
        balanced,
        minority_rows=minority_rows,
        balanced_rows=sum(model.class_rows),
    )


def holdout_outcomes(models: Mapping[str, Classifier], test: DataFrame) -> DataFrame:
    """Return confusion matrix counts per ``model_name`` from one scan of ``test``."""
    rows = (
        (name, *counts)
        for name, counts in classifiers.outcomes_of_all(models, test).items()
    )
    return create_small_df(
        test.sparkSession, rows, f"model_name string, {metrics.OUTCOME_SCHEMA}"
    )


def accuracy_table(outcomes: DataFrame) -> DataFrame:
    """Return outcome counts per ``model_name`` with the test set size and accuracy in percent."""
    return outcomes.select(
        "model_name",
        metrics.total_count().alias("test_rows"),
        metrics.support(1).alias("test_churners"),
        *metrics.OUTCOMES,
        F.round(100 * metrics.accuracy(), 2).alias("accuracy_percent"),
    )


def roc_table(models: Mapping[str, Classifier], test: DataFrame) -> DataFrame:
    """Return each model's full ROC curve on ``test``, with both AUC values on every row."""
    scored = checkpointed(classifiers.score_all(models, test))
    return curves.roc_curve_with_areas(scored, ["model_name"])
