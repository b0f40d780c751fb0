"""Model selection: compare classifiers, hyperparameters, features and class balancing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.models import bayes, classifiers, experiments
from staycast.models.scorer import Scorer, save_all
from staycast.models.selection import (
    ComparisonResult,
    Grids,
    CrossValidationConfig,
    compare,
    search_grid,
)
from staycast.models.stacking import Stack
from staycast.plans.inputs import load_examples
from staycast.session import resolve_output_folder, run_concurrently
from staycast.sources.tables import union_tables
from staycast.telecom import CHURN

FIVE_FOLDS = CrossValidationConfig(key=[CHURN.key])


def build_default_grids() -> Grids:
    """Build the hyperparameter grid (smoothing or tree depth) for each standard classifier."""
    return {
        "NB": {
            smoothing: bayes.NaiveBayes(CHURN.features, smoothing)
            for smoothing in (1, 100)
        },
        "RF": {depth: classifiers.random_forest(depth=depth) for depth in (2, 5, 8)},
        "GBT": {depth: classifiers.boosted_trees(depth=depth) for depth in (2, 5)},
    }


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    validation: CrossValidationConfig = FIVE_FOLDS,
) -> DataFrame:
    """Return out-of-fold Naive Bayes scores and save the model refitted on all training rows."""
    examples = validation.with_fold(load_examples(spark, data_dir))
    estimator = bayes.NaiveBayes(CHURN.features)
    scored, refit_model = bayes.score_out_of_fold(estimator, examples, validation.folds)
    Scorer(CHURN, refit_model).save(
        spark, resolve_output_folder(spark, output, "cross_validate")
    )
    return scored.select(
        CHURN.key, "label", "fold", "score", "prediction", "fold_f1", "cv_f1"
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    validation: CrossValidationConfig = FIVE_FOLDS,
) -> DataFrame:
    """Cross-validate smoothing and tree depth, then refit and save each classifier's best model."""
    search_result = search_grid(
        build_default_grids(), load_examples(spark, data_dir), validation
    )
    scorers = {
        name: Scorer(CHURN, model) for name, model in search_result.models.items()
    }
    save_all(spark, scorers, resolve_output_folder(spark, output, "grid_search"))
    return search_result.table(spark)


def tuned_comparison(
    spark: SparkSession,
    data_dir: str,
    validation: CrossValidationConfig = FIVE_FOLDS,
    places: int = 3,
) -> DataFrame:
    """Tune each classifier by grid search and compare the best models on training and test data."""
    train = load_examples(spark, data_dir)
    test = load_examples(spark, data_dir, "test")
    return (
        compare(build_default_grids(), train, test, validation, places)
        .table()
        .drop("cv_f1")
    )


def stacked_ensemble_scores(
    spark: SparkSession, data_dir: str, validation: CrossValidationConfig = FIVE_FOLDS
) -> DataFrame:
    """Fit a stacked ensemble of four classifiers and return base and ensemble test scores."""
    candidates = classifiers.standard_candidates(CHURN)
    base_estimators = {
        f"{name.lower()}_score": estimator for name, estimator in candidates.items()
    }
    base_estimators["svm_margin"] = classifiers.LinearSvm()
    ensemble = Stack.fit(base_estimators, load_examples(spark, data_dir), validation)
    scored = ensemble.score(load_examples(spark, data_dir, "test"))
    return scored.select(CHURN.key, "label", *base_estimators, "score", "prediction")


def backward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination with Naive Bayes, dropping the least useful feature at each step."""
    return bayes.eliminate_features(
        bayes.NaiveBayes(CHURN.features), load_examples(spark, data_dir)
    )


def compare_standard(
    train: DataFrame, test: DataFrame, validation: CrossValidationConfig
) -> ComparisonResult:
    """Compare the three standard classifiers."""
    return compare(classifiers.standard_candidates(CHURN), train, test, validation)


def compare_classifiers(
    spark: SparkSession, data_dir: str, validation: CrossValidationConfig = FIVE_FOLDS
) -> DataFrame:
    """Cross-validate, refit and compare Naive Bayes, a random forest and boosted trees."""
    train = load_examples(spark, data_dir)
    test = load_examples(spark, data_dir, "test")
    return compare_standard(train, test, validation).table()


def compare_balancing(
    spark: SparkSession, data_dir: str, validation: CrossValidationConfig = FIVE_FOLDS
) -> DataFrame:
    """Compare classifiers trained with and without class balancing on the same test set."""
    train = load_examples(spark, data_dir)
    test = load_examples(spark, data_dir, "test")
    train_sets = {"all": train, "balanced": experiments.balanced_rows(train)}
    runs = {
        name: partial(compare_standard, df, test, validation)
        for name, df in train_sets.items()
    }
    comparisons = run_concurrently(spark, runs)
    return union_tables(
        {name: result.table() for name, result in comparisons.items()}, "training_set"
    )


def _fit_balanced_models(
    spark: SparkSession, data_dir: str
) -> dict[str, classifiers.Classifier]:
    candidates = classifiers.standard_candidates(CHURN)
    return classifiers.fit_all(
        candidates, experiments.balanced_rows(load_examples(spark, data_dir))
    )


def holdout_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC curves and AUC for the three classifiers fitted on balanced data."""
    models = _fit_balanced_models(spark, data_dir)
    return experiments.roc_table(models, load_examples(spark, data_dir, "test"))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, in percent, for the three classifiers fitted on balanced data."""
    models = _fit_balanced_models(spark, data_dir)
    outcomes = experiments.holdout_outcomes(
        models, load_examples(spark, data_dir, "test")
    )
    return experiments.accuracy_table(outcomes)
