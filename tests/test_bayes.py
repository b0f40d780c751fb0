import numpy as np
import pytest
from pyspark.ml import classification

from staycast.models import classifiers
from staycast.models.bayes import NaiveBayes
from staycast.models.scorer import Scorer
from staycast.operators.sampling import with_row_id
from staycast.plans import selection, training
from staycast.plans.inputs import load_examples
from staycast.session import create_small_df
from staycast.sources.tables import read_table
from tests.brute_force import FEATURES, compute_bayes_log_probabilities, read_valid_rows
from tests.compare import assert_same_rows, weighted_f1


@pytest.mark.parametrize("smoothing", [1.0, 100.0])
def test_scores_match_spark_ml(spark, tiny_dir, smoothing):
    df = with_row_id(load_examples(spark, tiny_dir))
    estimators = NaiveBayes(FEATURES, smoothing), classification.NaiveBayes(
        smoothing=smoothing
    )
    actual, expected = (
        classifiers.score(estimator.fit(df), df).select("row_id", "score").collect()
        for estimator in estimators
    )
    assert_same_rows(actual, expected)


def test_rejects_negative_features(spark):
    with pytest.raises(ValueError, match="negative"):
        NaiveBayes(["x"]).fit(
            create_small_df(spark, [(1.0, -2)], "label double, x int")
        )


def test_single_class_training_preserves_label(spark):
    df = create_small_df(spark, [(1.0, 9, 1)] * 4, "label double, x int, y int")
    model = NaiveBayes(["x", "y"]).fit(df)
    assert list(model.class_rows) == [0, 4]
    assert classifiers.score(model, df).first().prediction == 1


def test_saved_model_reproduces_scores_on_unlabelled_rows(spark, tiny_dir, tmp_path):
    training.naive_bayes_model(spark, tiny_dir, str(tmp_path))
    unlabelled_df = read_table(spark, tiny_dir, "subscribers_test").drop("churn")
    columns = ["customer_id", "score", "prediction"]
    assert_same_rows(
        Scorer.load(spark, str(tmp_path))
        .score(unlabelled_df)
        .select(columns)
        .collect(),
        training.naive_bayes_scores(spark, tiny_dir).select(columns).collect(),
    )


@pytest.mark.parametrize("tables", ["telecom_dir", "awkward_dir"])
def test_cross_validation_returns_out_of_fold_scores(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    actual = selection.cross_validate(spark, data_dir, str(tmp_path)).collect()
    folds = {(row.customer_id, row.fold) for row in actual}
    assert len(folds) == len(dict(folds))

    pdf = read_valid_rows(data_dir, "subscribers_train")
    pdf["fold"] = pdf.customer_id.map(dict(folds))
    for fold, held_out in pdf.groupby("fold"):
        score = np.exp(
            compute_bayes_log_probabilities(pdf[pdf.fold != fold], held_out)[:, 1]
        )
        pdf.loc[held_out.index, "score"] = score
        pdf.loc[held_out.index, "fold_f1"] = weighted_f1(held_out.label, score > 0.5)
    pdf["prediction"] = (pdf.score > 0.5) * 1.0
    pdf["cv_f1"] = pdf.groupby("fold").fold_f1.first().mean()
    assert_same_rows(
        actual, list(pdf[list(actual[0].asDict())].itertuples(index=False))
    )
    assert sum(Scorer.load(spark, str(tmp_path)).model.class_rows) == len(pdf)


@pytest.mark.parametrize("tables", ["telecom_dir", "awkward_dir"])
def test_backward_elimination_matches_refitting_each_subset(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = read_valid_rows(data_dir, "subscribers_train")

    def compute_log_loss(features):
        log_probs = compute_bayes_log_probabilities(pdf, pdf, features)
        return -np.where(pdf.label == 1, log_probs[:, 1], log_probs[:, 0]).mean()

    remaining, expected = list(FEATURES), []
    while len(remaining) > 2:
        losses = {
            name: compute_log_loss([f for f in remaining if f != name])
            for name in remaining
        }
        name = next(
            name for name in remaining if losses[name] <= min(losses.values()) + 1e-9
        )
        remaining.remove(name)
        expected.append((len(expected) + 1, name, losses[name]))
    assert_same_rows(
        selection.backward_feature_selection(spark, data_dir).collect(), expected
    )


def test_training_report_approximates_model_without_downsampling(spark, telecom_dir):
    report = training.training_report(spark, telecom_dir).first()
    pdf = read_valid_rows(telecom_dir, "subscribers_train")
    churners = pdf.label.sum()
    assert report.minority_rows == churners
    assert abs(report.balanced_rows - 2 * churners) < 6 * np.sqrt(churners)
    assert report.tp + report.fn == churners
    assert report.tn + report.fp == report.balanced_rows - churners

    log_probs = compute_bayes_log_probabilities(pdf, pdf)
    predicted = log_probs[:, 1] - log_probs[:, 0] > np.log(
        (churners + 1) / (len(pdf) - churners + 1)
    )
    macro_recall = (pdf.label == predicted).groupby(pdf.label).mean().mean()
    assert report.accuracy == pytest.approx(macro_recall, abs=0.04)
