"""Cross-validation, grid search and comparison of classifiers.

Spark's ``CrossValidator`` takes one estimator, processes folds sequentially and reports only the
mean score. Here all candidates share the same fold assignments, fits run concurrently, and
per-fold scores are kept.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import cache, partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.models import forests, passes
from staycast.models.bayes import NaiveBayes
from staycast.models.binned import SharedBlocks
from staycast.models.classifiers import (
    Classifier,
    Estimator,
    fit_as_laid_out,
    outcomes_of_all,
)
from staycast.operators.evaluation import pivot_metrics_by_split
from staycast.operators.sampling import FOLD_SEED, with_fold
from staycast.session import run_concurrently, create_small_df

# Sentinel used in place of a held-out fold to request a fit on all rows.
ALL_ROWS = None

type Grids = Mapping[str, Mapping[int, Estimator]]


@dataclass(frozen=True)
class CrossValidationConfig:
    """Cross-validation settings.

    Attributes:
        key: Rows with equal values in these columns are assigned to the same fold, so duplicates
            cannot leak between training and validation data.
        folds: The number of folds.
        seed: The seed for fold assignment.
        partitions: The number of tasks per training pass; see ``passes.repartition_for_training``.
    """

    key: Sequence[str]
    folds: int = 5
    seed: int = FOLD_SEED
    partitions: int | None = None

    def with_fold(self, examples: DataFrame) -> DataFrame:
        """Add the ``fold`` column."""
        return with_fold(examples, self.key, self.folds, self.seed)

    def hold_folds(self, examples: DataFrame) -> DataFrame:
        """Add ``fold``, then repartition and checkpoint the examples for repeated fits."""
        return passes.repartition_for_training(
            self.with_fold(examples), ["fold"], self.partitions
        )

    def holding_folds(self, examples: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return the ``hold_folds`` rows as a context manager; large tables use a columnar cache."""
        num_rows = examples.count()
        partitions = (
            passes.default_num_partitions(num_rows)
            if self.partitions is None
            else self.partitions
        )
        if num_rows < passes.FEWEST_ROWS_IN_COLUMNS:
            return nullcontext(
                replace(self, partitions=partitions).hold_folds(examples)
            )
        return passes.in_columns(self.with_fold(examples), ["fold"], partitions)


def fit_fold_models[K: Hashable](
    estimators: Mapping[K, Estimator],
    fit_keys: Iterable[tuple[K, int | None]],
    folds_df: DataFrame,
    shared: SharedBlocks | None = None,
) -> dict[tuple[K, int | None], Classifier]:
    """Fit a model for each ``(estimator key, fold)`` in ``fit_keys``, holding out that fold.

    Naive Bayes models come from a single pass, and shallower forests are truncated from each fold's
    deepest. Other fits run concurrently in reverse order, as candidates are listed cheapest first.
    On large tables, a fold's tree models share binned rows and all forests share bootstrap samples;
    pass the table's ``shared`` blocks to reuse them across calls.
    """
    if shared is None:
        with SharedBlocks(folds_df) as blocks:
            return fit_fold_models(estimators, fit_keys, folds_df, blocks)

    @cache
    def exclude_fold(fold: int | None) -> DataFrame:
        return folds_df if fold is ALL_ROWS else folds_df.filter(F.col("fold") != fold)

    spark, fit_keys = folds_df.sparkSession, list(fit_keys)
    get_fold_sizes = cache(folds_df.groupBy("fold").count().collect)
    models, fit_tasks, totals, truncations = {}, {}, {}, {}
    for name, fold in reversed(fit_keys):
        estimator = estimators[name]
        deeper_forests = {
            estimators[other_name].getMaxDepth(): other_name
            for other_name, other_fold in fit_keys
            if other_fold == fold
            and forests.is_deeper_forest(estimators[other_name], estimator)
        }
        if isinstance(estimator, NaiveBayes):
            features = tuple(estimator.features)
            if features not in totals:
                totals[features] = estimator.totals(folds_df, "fold")
            train_totals = (row for row in totals[features] if row.fold != fold)
            models[name, fold] = estimator.from_totals(train_totals)
        elif deeper_forests:
            truncations[name, fold] = (
                deeper_forests[max(deeper_forests)],
                fold,
            ), estimator.getMaxDepth()
        else:
            num_rows = sum(
                count for other_fold, count in get_fold_sizes() if other_fold != fold
            )
            fit_tasks[name, fold] = partial(
                fit_as_laid_out, estimator, exclude_fold(fold), num_rows, shared
            )
    models |= run_concurrently(spark, fit_tasks)
    truncate_tasks = {
        key: partial(forests.cut, spark, models[deepest_key], depth)
        for key, (deepest_key, depth) in truncations.items()
    }
    return models | run_concurrently(spark, truncate_tasks)


@dataclass(frozen=True)
class TuningResult:
    """Validation F1 per model, setting and fold, plus each model refitted with its best setting."""

    fold_f1: Mapping[str, Mapping[int, Sequence[float]]]
    best: Mapping[str, int]
    models: Mapping[str, Classifier]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as ``(model_name, setting, fold_f1, cv_f1, is_best)`` rows."""
        rows = (
            (name, setting, scores, fmean(scores), setting == self.best[name])
            for name, by_setting in self.fold_f1.items()
            for setting, scores in by_setting.items()
        )
        schema = "model_name string, setting int, fold_f1 array<double>, cv_f1 double"
        return create_small_df(spark, rows, f"{schema}, is_best boolean")


def _weighted_f1[K: Hashable](
    models: Mapping[K, Classifier], rows: DataFrame
) -> dict[K, float]:
    counts = outcomes_of_all(models, rows)
    outcomes = create_small_df(
        rows.sparkSession, counts.values(), metrics.OUTCOME_SCHEMA
    )
    return {
        key: f1
        for key, (f1,) in zip(counts, outcomes.select(metrics.weighted_f1()).collect())
    }


def _tune(
    grids: Grids, folds_df: DataFrame, folds: range, shared: SharedBlocks
) -> TuningResult:
    trials = {
        (name, value): grid[value]
        for name, grid in grids.items()
        for value in sorted(grid)
    }
    fit_keys = [(trial, fold) for trial in trials for fold in folds]
    # A single-setting grid needs no selection, so its refit can run alongside cross-validation.
    fit_keys += [(trial, ALL_ROWS) for trial in trials if len(grids[trial[0]]) == 1]
    fitted = fit_fold_models(trials, fit_keys, folds_df, shared)

    def evaluate_fold(fold: int) -> dict[tuple[str, int], float]:
        models = {trial: fitted[trial, fold] for trial in trials}
        return _weighted_f1(models, folds_df.filter(F.col("fold") == fold))

    by_fold = run_concurrently(
        folds_df.sparkSession, {fold: partial(evaluate_fold, fold) for fold in folds}
    )
    fold_f1 = {
        name: {
            value: [by_fold[fold][name, value] for fold in folds]
            for value in sorted(grid)
        }
        for name, grid in grids.items()
    }
    best = {
        name: min((-fmean(f1), v) for v, f1 in by_setting.items())[1]
        for name, by_setting in fold_f1.items()
    }
    refit_keys = [
        (trial, ALL_ROWS) for trial in best.items() if (trial, ALL_ROWS) not in fitted
    ]
    fitted |= fit_fold_models(trials, refit_keys, folds_df, shared)
    return TuningResult(
        fold_f1, best, {trial[0]: fitted[trial, ALL_ROWS] for trial in best.items()}
    )


def search_grid(
    grids: Grids, train: DataFrame, cv_config: CrossValidationConfig
) -> TuningResult:
    """Cross-validate each model's grid and refit its best setting, choosing the smallest on ties."""
    with cv_config.holding_folds(train) as folds_df, SharedBlocks(folds_df) as shared:
        return _tune(grids, folds_df, range(cv_config.folds), shared)


@dataclass(frozen=True)
class ComparisonResult:
    """Classifiers refitted on all training rows, and their outcome counts per model and split."""

    models: Mapping[str, Classifier]
    outcomes: DataFrame
    places: int

    def table(self) -> DataFrame:
        """Return one row per model with its cross-validated F1 and five metrics on train and test.

        If any model had a grid, ``setting`` holds each model's best setting and ``grid_f1`` lists
        the F1 of every setting.
        """
        metric_cols = metrics.comparison_metrics() | {
            "auc_hard": metrics.macro_recall()
        }
        return pivot_metrics_by_split(self.outcomes, metric_cols, places=self.places)


def compare(
    candidates: Mapping[str, Estimator | Mapping[int, Estimator]],
    train: DataFrame,
    test: DataFrame,
    cv_config: CrossValidationConfig,
    places: int = 3,
) -> ComparisonResult:
    """Cross-validate and refit each candidate on ``train``, then evaluate it on both splits.

    A candidate is an estimator or a grid of estimators keyed by setting, in which case the best is
    refitted. Metrics are rounded to ``places`` decimal places.
    """
    spark = train.sparkSession
    explicit_grids = {
        name: candidate
        for name, candidate in candidates.items()
        if isinstance(candidate, Mapping)
    }
    grids = {
        name: {0: candidate} for name, candidate in candidates.items()
    } | explicit_grids
    with cv_config.holding_folds(train) as folds_df, SharedBlocks(folds_df) as shared:
        tuning = _tune(grids, folds_df, range(cv_config.folds), shared)
        evaluate = partial(outcomes_of_all, tuning.models)
        eval_tasks = {
            "train": partial(evaluate, folds_df),
            "test": partial(evaluate, test),
        }
        counts = run_concurrently(spark, eval_tasks)

    rows = []
    for name, setting in tuning.best.items():
        cv_f1 = {value: fmean(scores) for value, scores in tuning.fold_f1[name].items()}
        split_sizes = (sum(by_model[name]) for by_model in counts.values())
        summary = name, setting, list(cv_f1.values()), *split_sizes, cv_f1[setting]
        rows += [
            (*summary, split, *by_model[name]) for split, by_model in counts.items()
        ]
    schema = (
        "model_name string, setting int, grid_f1 array<double>, train_rows bigint, "
        f"test_rows bigint, cv_f1 double, split_name string, {metrics.OUTCOME_SCHEMA}"
    )
    unused_cols = () if explicit_grids else ("setting", "grid_f1")
    return ComparisonResult(
        tuning.models, create_small_df(spark, rows, schema).drop(*unused_cols), places
    )
