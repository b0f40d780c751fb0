"""Test the structure of tree and SVM models and their performance on held-out data."""

import math

import numpy as np
import pytest

from staycast.models import classifiers
from staycast.models.scorer import Scorer
from staycast.operators.features import VectorIndex
from staycast.plans import ingestion, training
from staycast.plans.inputs import load_examples
from staycast.sources.intake import Intake
from staycast.sources.store import read_published
from staycast.sources.tables import read_table
from staycast.telecom import CHURN
from tests import tables
from tests.brute_force import (
    FEATURES,
    find_best_gini_gain,
    compute_gini_gain,
    read_pandas,
    read_valid_rows,
)
from tests.compare import compute_pairwise_auc


@pytest.fixture(scope="module")
def forest_scores(spark, telecom_dir):
    return training.random_forest_scores(spark, telecom_dir).toPandas()


@pytest.fixture(scope="module")
def boosted_scores(spark, telecom_dir):
    return training.boosted_trees_scores(spark, telecom_dir).toPandas()


def _assert_saved_confusion_matrix(spark, output_dir, report):
    matrix = read_published(spark, str(output_dir), "confusion_matrix").collect()
    assert sorted(matrix) == [(0, report.tn, report.fp), (1, report.fn, report.tp)]


def _assert_scores_match_test_set(scores, data_dir):
    expected = read_valid_rows(data_dir, "subscribers_test")
    assert sorted(zip(scores.customer_id, scores.label)) == sorted(
        zip(expected.customer_id, expected.label)
    )


@pytest.mark.parametrize("name", ["telecom_dir", "awkward_dir"])
def test_tree_node_counts_match_split_rules(spark, request, name):
    data_dir = request.getfixturevalue(name)
    nodes = {
        node.node_id: node for node in training.tree_rules(spark, data_dir).collect()
    }
    assert nodes[1].feature_name is not None
    rows_by_node = {1: read_valid_rows(data_dir, "subscribers_train")}
    for node_id, node in sorted(nodes.items()):
        rows = rows_by_node.pop(node_id)
        assert node_id < 8
        assert (node.rows_0, node.rows_1) == (
            len(rows) - rows.label.sum(),
            rows.label.sum(),
        )
        assert node.prediction == (node.rows_1 > node.rows_0)
        if node.feature_name:
            is_left = rows[node.feature_name] <= node.threshold
            rows_by_node |= {
                2 * node_id: rows[is_left],
                2 * node_id + 1: rows[~is_left],
            }
            gain = compute_gini_gain(
                len(rows), rows.label.sum(), is_left.sum(), rows[is_left].label.sum()
            )
            assert gain > 0
            assert name == "awkward_dir" or gain > find_best_gini_gain(rows) - 0.015
    assert not rows_by_node


@pytest.mark.parametrize("leavers_plan", ["Yes", "No"])
def test_binary_feature_split_routes_no_to_left_child(spark, tmp_path, leavers_plan):
    plans = ["Yes"] * 3 + ["No"] * 5
    rows = [
        tables.make_customer(1, voice_mail_plan=p, churn=p == leavers_plan)
        for p in plans
    ]
    rules_df = training.tree_rules(
        spark, tables.write_tables(tmp_path, {"subscribers_train": rows})
    )
    root, left, right = sorted(rules_df.collect())
    assert (root.feature_name, root.threshold) == ("voice_mail_plan", 0.5)
    assert (left.rows_0 + left.rows_1, right.rows_0 + right.rows_1) == (5, 3)
    assert right.prediction == (leavers_plan == "Yes")


def test_single_class_produces_single_leaf(spark, tmp_path):
    rows = [tables.make_customer(n, account_length=n) for n in range(6)]
    rules_df = training.tree_rules(
        spark, tables.write_tables(tmp_path, {"subscribers_train": rows})
    )
    assert rules_df.collect() == [(1, None, None, 6, 0, 0.0)]


@pytest.mark.parametrize(
    "job",
    [
        training.tree_rules,
        training.balanced_forest_baseline,
        training.linear_svm_scores,
    ],
)
def test_fit_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(ValueError, match="no usable rows"):
        job(spark, empty_dir)


def test_tree_baseline(spark, telecom_dir, tmp_path):
    report = training.decision_tree_baseline(spark, telecom_dir, str(tmp_path)).first()
    row_count = len(read_valid_rows(telecom_dir, "subscribers_train"))
    assert report.used_rows == row_count
    assert abs(report.train_rows - 0.8 * row_count) < 3 * math.sqrt(row_count)
    assert (
        report.tp + report.fn + report.tn + report.fp == row_count - report.train_rows
    )
    assert report.recall_0 + report.recall_1 > 1.2
    _assert_saved_confusion_matrix(spark, tmp_path, report)
    assert (
        min(read_published(spark, str(tmp_path), "rules").collect()).feature_name
        in FEATURES
    )


def test_forest_baseline(spark, telecom_dir, tmp_path):
    report = training.balanced_forest_baseline(
        spark, telecom_dir, str(tmp_path)
    ).first()
    labels = read_valid_rows(telecom_dir, "subscribers_train").label
    churn_count = labels.sum()
    assert report.minority_rows == churn_count
    assert abs(report.balanced_rows - 2 * churn_count) < 6 * math.sqrt(churn_count)
    assert abs(report.train_rows - 0.8 * report.balanced_rows) < 4 * math.sqrt(
        churn_count
    )
    assert report.accuracy > 0.6
    _assert_saved_confusion_matrix(spark, tmp_path, report)
    assert sorted(read_published(spark, str(tmp_path), "class_counts").collect()) == [
        (0, len(labels) - churn_count, report.balanced_rows - churn_count),
        (1, churn_count, churn_count),
    ]


@pytest.mark.parametrize("ensemble", ["forest_scores", "boosted_scores"])
def test_ensembles_rank_and_classify_unseen_customers(request, telecom_dir, ensemble):
    scores = request.getfixturevalue(ensemble)
    _assert_scores_match_test_set(scores, telecom_dir)
    assert scores.score.between(0, 1).all()
    assert (scores.prediction == (scores.score > 0.5)).all()
    assert compute_pairwise_auc(scores.label, scores.score) > 0.85
    assert (scores.prediction == scores.label).mean() > 0.89


def test_forest_uses_hyperparameters_and_is_deterministic(spark, awkward_dir):
    first, second = (
        classifiers.fit(classifiers.random_forest(), load_examples(spark, awkward_dir))
        for _ in range(2)
    )
    assert first.getNumTrees == 20
    assert max(tree.depth for tree in first.trees) == 5
    assert first.featureImportances == second.featureImportances


def test_svm_predicts_both_classes(spark, telecom_dir):
    scores = training.linear_svm_scores(spark, telecom_dir).toPandas()
    _assert_scores_match_test_set(scores, telecom_dir)
    assert (scores.prediction == (scores.margin > 0)).all()
    assert compute_pairwise_auc(scores.label, scores.margin) > 0.78
    assert (scores.prediction == scores.label).groupby(scores.label).mean().min() > 0.6


def test_feature_importance_ranks_known_churn_drivers_first(spark, awkward_dir):
    by_model = (
        training.feature_importance(spark, awkward_dir).toPandas().groupby("model_name")
    )
    assert set(by_model.groups) == {"RF", "GBT"}
    for _, ranking in by_model:
        ranking = ranking.sort_values("place")
        assert list(ranking.place) == list(range(1, 14))
        assert ranking.importance.is_monotonic_decreasing
        assert ranking.importance.sum() == pytest.approx(1)
        assert set(ranking.feature_name[:2]) == {
            "total_day_minutes",
            "customer_service_calls",
        }


def test_final_boosting_round_matches_full_model_loss(
    spark, telecom_dir, boosted_scores
):
    curve = (
        training.boosting_progress(spark, telecom_dir)
        .toPandas()
        .sort_values("round_no")
    )
    assert list(curve.round_no) == list(range(1, 21))
    assert curve.train_loss.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.test_loss.idxmin()]

    label = boosted_scores.label
    score = boosted_scores.score
    loss = -np.log(np.where(label == 1, score, 1 - score)).mean()
    assert set(curve.test_rows) == {len(label)}
    assert curve.test_loss.iloc[-1] == pytest.approx(loss)


def test_file_records_are_scored_or_quarantined(spark, telecom_dir, tmp_path):
    scores = training.score_customer_files(spark, telecom_dir, str(tmp_path)).toPandas()
    quarantined = (
        Intake(read_published(spark, f"{tmp_path}/scored", "records"))
        .quarantine()
        .toPandas()
    )
    lines = read_pandas(telecom_dir, "export_lines")
    records = lines[(lines.line_no != 1) & (lines.line_text != "")]
    processed_keys = [
        *zip(scores.file_id, scores.line_no),
        *zip(quarantined.file_id, quarantined.line_no),
    ]
    assert sorted(processed_keys) == sorted(zip(records.file_id, records.line_no))
    assert set(
        quarantined[quarantined.reason == "unusable_feature"].column_name
    ) <= set(FEATURES)
    assert "churn" not in set(quarantined.column_name)

    labelled = ingestion.load_customer_files(spark, telecom_dir).toPandas()
    assert set(scores.file_id) > set(
        labelled.file_id
    ), "a file without labels is scored too"
    labelled_scores = scores.merge(
        labelled.dropna(subset="churn"), on=["file_id", "line_no"]
    )
    assert (
        compute_pairwise_auc(labelled_scores.churn.astype(int), labelled_scores.score)
        > 0.85
    )
    assert Scorer.load(spark, f"{tmp_path}/model").model.getNumTrees == 20


def test_balanced_models_are_saved_with_their_indexes(spark, telecom_dir, tmp_path):
    all_scores = training.balanced_model_scores(
        spark, telecom_dir, str(tmp_path)
    ).toPandas()
    for name, min_auc in {"NB": 0.6, "RF": 0.85, "GBT": 0.85}.items():
        scores = all_scores[all_scores.model_name == name]
        _assert_scores_match_test_set(scores, telecom_dir)
        assert compute_pairwise_auc(scores.label, scores.score) > min_auc
        assert scores.score[scores.label == 0].mean() > 0.13
        categories = Scorer.load(spark, f"{tmp_path}/{name}").index.categories
        assert categories == {"international_plan": [0, 1], "voice_mail_plan": [0, 1]}


def test_score_is_churn_probability_when_churn_label_index_is_zero(spark, tmp_path):
    train_rows = [
        tables.make_customer(1, total_intl_calls=calls, churn=calls > 4)
        for calls in [4, 9, 9] * 10
    ]
    test_rows = [
        tables.make_customer(calls, total_intl_calls=calls) for calls in (4, 9, 50)
    ]
    data_dir = tables.write_tables(
        tmp_path, {"subscribers_train": train_rows, "subscribers_test": test_rows}
    )
    index = VectorIndex.fit(load_examples(spark, data_dir), FEATURES)
    indexed_df = index.index_label(index.index_features(load_examples(spark, data_dir)))
    nominal_attrs = indexed_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert {
        "idx": 11,
        "name": "total_intl_calls",
        "vals": ["4.0", "9.0", "unseen"],
    } in nominal_attrs
    assert indexed_df.where("label = 0").count() == 20

    scorer = Scorer(
        CHURN, classifiers.fit(classifiers.decision_tree(), indexed_df), index
    )
    scored_df = scorer.score(read_table(spark, data_dir, "subscribers_test"))
    retained, churned, _ = sorted(scored_df.collect())
    assert (retained.score, retained.prediction, churned.score, churned.prediction) == (
        0,
        0,
        1,
        1,
    )
