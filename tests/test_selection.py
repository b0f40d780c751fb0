import math
from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from staycast.models import classifiers, experiments
from staycast.models.bayes import NaiveBayes
from staycast.models.scorer import Scorer
from staycast.models.selection import (
    CrossValidationConfig,
    compare,
    fit_fold_models,
    search_grid,
)
from staycast.models.stacking import Stack
from staycast.operators.sampling import with_row_id
from staycast.plans import selection
from staycast.plans.inputs import load_examples
from tests import tables
from tests.brute_force import FEATURES, compute_bayes_log_probabilities, read_valid_rows
from tests.compare import compute_pairwise_auc, weighted_f1


@dataclass
class RecordingBayes:
    """Naive Bayes estimator that records the row IDs passed to each fit."""

    fitted_on: list[frozenset] = field(default_factory=list)

    def fit(self, rows):
        self.fitted_on.append(
            frozenset(row.row_id for row in rows.select("row_id").collect())
        )
        return NaiveBayes(FEATURES).fit(rows)


def _compute_bayes_f1(train_pdf, rows, smoothing=1):
    log_probs = compute_bayes_log_probabilities(train_pdf, rows, smoothing=smoothing)
    return weighted_f1(rows.label, log_probs[:, 1] > log_probs[:, 0])


def _compute_bayes_fold_f1(spark, data_dir, smoothing=1):
    pdf = (
        selection.FIVE_FOLDS.with_fold(load_examples(spark, data_dir))
        .drop("features")
        .toPandas()
    )
    return [
        _compute_bayes_f1(pdf[pdf.fold != k], pdf[pdf.fold == k], smoothing)
        for k in range(5)
    ]


def test_candidates_share_folds_without_test_set_leakage(spark, tiny_dir):
    train_df = with_row_id(load_examples(spark, tiny_dir))
    test_df = load_examples(spark, tiny_dir, "test")
    first, second = RecordingBayes(), RecordingBayes()
    compare(
        {"first": first, "second": second},
        train_df,
        test_df,
        CrossValidationConfig(["customer_id"], folds=3),
    )

    train_ids = frozenset(row.row_id for row in train_df.select("row_id").collect())
    held_out_ids = [train_ids - row_ids for row_ids in first.fitted_on]
    assert set(first.fitted_on) == set(second.fitted_on)
    assert len(first.fitted_on) == 4 and train_ids in first.fitted_on
    assert all(row_ids <= train_ids for row_ids in first.fitted_on)
    assert (
        sum(map(len, held_out_ids))
        == len(frozenset().union(*held_out_ids))
        == len(train_ids)
    )


def test_grid_search_breaks_ties_by_smallest_setting(spark, tiny_dir):
    grid = {"NB": {setting: NaiveBayes(FEATURES) for setting in (7, 3, 5)}}
    search_result = search_grid(
        grid,
        load_examples(spark, tiny_dir),
        CrossValidationConfig(["customer_id"], folds=2),
    )
    assert [
        row.setting for row in search_result.table(spark).collect() if row.is_best
    ] == [3]


@pytest.mark.slow
def test_comparison_with_and_without_balancing(spark, telecom_dir):
    rows = selection.compare_balancing(spark, telecom_dir).collect()
    results = {(row.training_set, row.model_name): row for row in rows}
    train_pdf, test_pdf = (
        read_valid_rows(telecom_dir, f"subscribers_{split}")
        for split in ("train", "test")
    )
    churner_count = train_pdf.label.sum()
    assert len(results) == 6
    for (training_set, model_name), row in results.items():
        assert row.test_rows == len(test_pdf)
        assert (row.recall_train, row.recall_test) == (
            row.accuracy_train,
            row.accuracy_test,
        )
        if training_set == "all":
            assert row.train_rows == len(train_pdf)
        else:
            assert abs(row.train_rows - 2 * churner_count) < 6 * math.sqrt(
                churner_count
            )
        if model_name != "NB":
            assert row.f1_test > 0.86
            assert (
                row.cv_f1 > 0.86 if training_set == "all" else row.auc_hard_test > 0.82
            )

    bayes_row = results["all", "NB"]
    assert bayes_row.cv_f1 == round(
        np.mean(_compute_bayes_fold_f1(spark, telecom_dir)), 3
    )
    assert bayes_row.f1_train == round(_compute_bayes_f1(train_pdf, train_pdf), 3)
    assert bayes_row.f1_test == round(_compute_bayes_f1(train_pdf, test_pdf), 3)


@pytest.mark.slow
def test_comparison_on_edge_case_data(spark, awkward_dir):
    rows = selection.compare_classifiers(spark, awkward_dir).collect()
    results = {row.model_name: row for row in rows}
    assert set(results) == {"NB", "RF", "GBT"}
    assert results["NB"].cv_f1 == round(
        np.mean(_compute_bayes_fold_f1(spark, awkward_dir)), 3
    )
    assert min(results["RF"].f1_test, results["GBT"].f1_test) > results["NB"].f1_test


@pytest.mark.slow
def test_grid_search_saves_best_model_per_classifier(spark, tiny_dir, tmp_path):
    results_pdf = (
        selection.grid_search(spark, tiny_dir, str(tmp_path))
        .toPandas()
        .sort_values("setting")
    )
    results_by_model = dict(list(results_pdf.groupby("model_name")))
    settings = {name: list(pdf.setting) for name, pdf in results_by_model.items()}
    assert settings == {"NB": [1, 100], "RF": [2, 5, 8], "GBT": [2, 5]}
    for row in results_by_model["NB"].itertuples():
        assert list(row.fold_f1) == pytest.approx(
            _compute_bayes_fold_f1(spark, tiny_dir, row.setting)
        )

    for name, pdf in results_by_model.items():
        assert list(pdf.cv_f1) == pytest.approx(
            [np.mean(fold_scores) for fold_scores in pdf.fold_f1]
        )
        assert list(pdf.index[pdf.is_best]) == [pdf.cv_f1.idxmax()]
        saved_model = Scorer.load(spark, f"{tmp_path}/{name}").model
        setting = saved_model.smoothing if name == "NB" else saved_model.getMaxDepth()
        assert setting == pdf.setting[pdf.cv_f1.idxmax()]


@pytest.mark.slow
def test_tuned_comparison_refits_with_best_hyperparameters(spark, telecom_dir):
    results = {
        row.model_name: row
        for row in selection.tuned_comparison(spark, telecom_dir).collect()
    }
    for name, settings in {"NB": [1, 100], "RF": [2, 5, 8], "GBT": [2, 5]}.items():
        assert len(results[name].grid_f1) == len(settings)
        assert results[name].setting == settings[np.argmax(results[name].grid_f1)]
        assert name == "NB" or results[name].f1_test > 0.89

    train_pdf, test_pdf = (
        read_valid_rows(telecom_dir, f"subscribers_{split}")
        for split in ("train", "test")
    )
    bayes_row = results["NB"]
    expected_f1 = [
        np.mean(_compute_bayes_fold_f1(spark, telecom_dir, s)) for s in (1, 100)
    ]
    assert bayes_row.grid_f1 == pytest.approx(expected_f1, rel=1e-12)
    assert (bayes_row.train_rows, bayes_row.test_rows) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert bayes_row.f1_test == round(
        _compute_bayes_f1(train_pdf, test_pdf, bayes_row.setting), 3
    )


def test_bayes_fits_all_folds_and_settings_in_single_pass(spark, tiny_dir, monkeypatch):
    calls, original_totals = [], NaiveBayes.totals
    monkeypatch.setattr(
        NaiveBayes, "totals", lambda *args: calls.append(1) or original_totals(*args)
    )
    candidates = {"light": NaiveBayes(FEATURES), "heavy": NaiveBayes(FEATURES, 100)}
    df = load_examples(spark, tiny_dir)
    results_df = compare(
        candidates, df, df, CrossValidationConfig(["customer_id"], seed=7), places=1
    ).table()
    assert len(calls) == 1
    assert all(row.f1_test == round(row.f1_train, 1) for row in results_df.collect())


def test_shallower_forests_are_derived_from_deepest_forest_per_fold(
    spark, tmp_path, monkeypatch
):
    data_dir = tables.write_tables(tmp_path, tables.make_edge_case_tables())
    folds_df = CrossValidationConfig(["customer_id"], folds=2).hold_folds(
        load_examples(spark, data_dir)
    )
    grid = {depth: classifiers.random_forest(depth=depth) for depth in (2, 5, 8)}
    grid["other seed"] = classifiers.random_forest(depth=3, seed=1)
    expected_models = {
        name: estimator.fit(folds_df.where("fold != 1"))
        for name, estimator in grid.items()
    }

    fitted_depths = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda rf, df: fitted_depths.append(rf.getMaxDepth()) or original_fit(rf, df),
    )
    models = fit_fold_models(grid, [(5, 0), *((name, 1) for name in grid)], folds_df)
    assert sorted(fitted_depths) == [3, 5, 8]
    for name, expected in expected_models.items():
        actual = models[name, 1]
        assert actual.getMaxDepth() == expected.getMaxDepth()
        assert actual.totalNumNodes == expected.totalNumNodes
        assert (
            actual.transform(folds_df).collect()
            == expected.transform(folds_df).collect()
        )


def test_stack_meta_learner_is_fitted_on_out_of_fold_predictions(spark, tiny_dir):
    train_df = with_row_id(load_examples(spark, tiny_dir))
    base_estimator = RecordingBayes()
    cv_config = CrossValidationConfig(["customer_id"], folds=2)
    stack = Stack.fit({"only": base_estimator}, train_df, cv_config)
    train_pdf = cv_config.with_fold(train_df).drop("features").toPandas()
    folds = [train_pdf[train_pdf.fold == fold] for fold in (0, 1)]
    assert set(base_estimator.fitted_on) == {
        frozenset(pdf.row_id) for pdf in (*folds, train_pdf)
    }

    # At the logistic regression optimum, the residuals are uncorrelated with the inputs.
    oof_log_probs = [
        compute_bayes_log_probabilities(*pair)[:, 1] for pair in (folds[::-1], folds)
    ]
    oof_probs = np.exp(np.concatenate(oof_log_probs))
    stack_probs = 1 / (1 + np.exp(-stack.intercept - stack.weights["only"] * oof_probs))
    residuals = stack_probs - np.r_[folds[0].label, folds[1].label]
    assert [residuals.mean(), (residuals * oof_probs).mean()] == pytest.approx(
        [0, 0], abs=1e-5
    )


@pytest.mark.slow
def test_stack_performs_as_well_as_best_base_models(spark, telecom_dir):
    scores_pdf = selection.stacked_ensemble_scores(spark, telecom_dir).toPandas()
    assert len(scores_pdf) == len(read_valid_rows(telecom_dir, "subscribers_test"))
    min_aucs = {
        "nb_score": 0.6,
        "rf_score": 0.85,
        "gbt_score": 0.85,
        "svm_margin": 0.78,
    }
    min_aucs["score"] = 0.85
    assert all(
        compute_pairwise_auc(scores_pdf.label, scores_pdf[name]) > min_auc
        for name, min_auc in min_aucs.items()
    )

    def compute_log_loss(column):
        return -np.log(
            np.where(scores_pdf.label == 1, scores_pdf[column], 1 - scores_pdf[column])
        ).mean()

    assert (
        compute_log_loss("score")
        <= min(compute_log_loss("rf_score"), compute_log_loss("gbt_score")) + 0.01
    )
    assert (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()


def test_holdout_accuracy(spark, telecom_dir):
    results = {
        row.model_name: row
        for row in selection.holdout_accuracy(spark, telecom_dir).collect()
    }
    labels = read_valid_rows(telecom_dir, "subscribers_test").label
    for row in results.values():
        assert (row.test_rows, row.test_churners) == (len(labels), labels.sum())
        expected_percent = 100 * (row.tp + row.tn) / len(labels)
        assert row.accuracy_percent == pytest.approx(expected_percent, abs=0.005)
    assert 55 < results["NB"].accuracy_percent < 70
    for name in ("RF", "GBT"):
        assert results[name].accuracy_percent > 85
        assert results[name].tp > 0.7 * labels.sum()


def test_holdout_outcomes_are_zero_for_empty_test_set(spark, empty_dir):
    empty_df = load_examples(spark, empty_dir)
    outcomes_df = experiments.holdout_outcomes(
        {"NB": NaiveBayes(FEATURES).fit(empty_df)}, empty_df
    )
    assert outcomes_df.collect() == [("NB", 0, 0, 0, 0)]


def test_holdout_roc_curves_match_reported_auc(spark, telecom_dir):
    curves_pdf = (
        selection.holdout_roc(spark, telecom_dir).toPandas().sort_values(["fp", "tp"])
    )
    labels = read_valid_rows(telecom_dir, "subscribers_test").label
    assert set(curves_pdf.model_name) == {"NB", "RF", "GBT"}
    for name, curve in curves_pdf.groupby("model_name"):
        origin = curve.iloc[0]
        end = curve.iloc[-1]
        operating_point = curve[curve.threshold > 0.5].iloc[-1]
        assert math.isnan(origin.threshold) and (origin.fp, origin.tp) == (0, 0)
        assert (end.fp, end.tp) == (len(labels) - labels.sum(), labels.sum())
        assert (np.diff(curve.threshold.iloc[1:]) < 0).all()
        assert end.auc_score == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert end.auc_hard == pytest.approx(
            (operating_point.tpr + 1 - operating_point.fpr) / 2
        )
        assert end.auc_score > (0.6 if name == "NB" else 0.85)
