import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.linalg import Vectors

from staycast.functions.encoding import positive_probability
from staycast.operators import curves, evaluation
from staycast.operators.columns import round_doubles
from staycast.operators.gains import build_gains_table
from staycast.session import create_small_df
from tests.compare import compute_pairwise_auc

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.3, 0.2, 0.1]


def _create_scored_df(spark, labels=LABELS, scores=SCORES):
    rows = [
        (n, float(label), score, float(score > 0.5))
        for n, (label, score) in enumerate(zip(labels, scores, strict=True))
    ]
    return create_small_df(
        spark, rows, "id bigint, label double, score double, prediction double"
    )


def _compute_report(scored_df):
    return evaluation.with_classification_metrics(
        evaluation.count_outcomes(scored_df)
    ).first()


def test_classification_report_matches_hand_computed_values(spark):
    assert _compute_report(_create_scored_df(spark)).asDict() == pytest.approx(
        {"tp": 3, "fn": 1, "tn": 4, "fp": 2, "accuracy": 0.7}
        | {"precision_1": 3 / 5, "precision_0": 4 / 5, "weighted_precision": 0.72}
        | {"recall_1": 3 / 4, "recall_0": 2 / 3, "weighted_recall": 0.7}
        | {"f1_1": 2 / 3, "f1_0": 8 / 11, "weighted_f1": 116 / 165}
    )


def test_roc_curve_and_auc_match_hand_computed_values(spark):
    scored_df = _create_scored_df(spark)
    points = sorted((row.fp, row.tp) for row in curves.roc_curve(scored_df).collect())
    assert points == [
        (0, 0),
        (0, 1),
        (1, 2),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
    assert curves.roc_areas(scored_df).first() == pytest.approx(
        (4, 6, 17 / 24, 19 / 24)
    )


def test_metrics_match_spark_evaluators(spark):
    scored_df = _create_scored_df(spark)
    report = _compute_report(scored_df)
    auc_row = curves.roc_areas(scored_df).first()
    metrics = {
        "weightedPrecision": report.weighted_precision,
        "weightedRecall": report.weighted_recall,
        "f1": report.weighted_f1,
        "accuracy": report.accuracy,
        "precisionByLabel": report.precision_1,
        "recallByLabel": report.recall_1,
        "fMeasureByLabel": report.f1_1,
    }
    for name, value in metrics.items():
        evaluator = MulticlassClassificationEvaluator(metricName=name, metricLabel=1.0)
        assert value == pytest.approx(evaluator.evaluate(scored_df)), name
    for column, auc in (("score", auc_row.auc_score), ("prediction", auc_row.auc_hard)):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        assert auc == pytest.approx(evaluator.evaluate(scored_df))


def test_unpredicted_class_has_zero_precision_and_f1(spark):
    report = _compute_report(_create_scored_df(spark, [1, 0, 0], [0.1, 0.1, 0.1]))
    assert (report.precision_1, report.f1_1) == (0, 0)
    assert (report.weighted_precision, report.weighted_f1) == pytest.approx(
        (4 / 9, 8 / 15)
    )


def test_confusion_matrix_matches_label_prediction_counts(spark):
    scored_df = _create_scored_df(spark)
    pairs_df = evaluation.count_label_prediction_pairs(scored_df)
    outcomes_df = evaluation.count_outcomes(scored_df)
    assert sorted(pairs_df.collect()) == [(0, 0, 4), (0, 1, 2), (1, 0, 1), (1, 1, 3)]
    assert evaluation.to_confusion_matrix(outcomes_df).collect() == [
        (0, 4, 2),
        (1, 1, 3),
    ]


def test_rounding_is_half_up_and_only_for_doubles(spark):
    df = create_small_df(
        spark, [(0.0625, 1234, "0.12345")], "a double, b int, c string"
    )
    assert round_doubles(df).first() == (0.063, 1234, "0.12345")


def test_positive_probability_reads_vectors(spark):
    vectors = [(Vectors.dense(0.25, 0.75),), (Vectors.sparse(2, {0: 1.0}),), (None,)]
    df = spark.createDataFrame(vectors, ["p"])
    assert df.select(positive_probability(df.schema["p"])).collect() == [
        (0.75,),
        (0.0,),
        (None,),
    ]


ANY_SCORE = st.one_of(st.sampled_from([-0.0, 0.0, 0.5]), st.floats(allow_nan=False))
SCORED_ROWS = st.lists(st.tuples(st.integers(0, 1), ANY_SCORE), min_size=3, max_size=40)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=SCORED_ROWS)
def test_auc_and_gains_match_brute_force_for_any_scores(spark, rows):
    labels, scores = zip(*rows, (0, 0.5), (1, 0.5), strict=True)
    scored_df = _create_scored_df(spark, labels, scores)
    assert curves.roc_areas(scored_df).first().auc_score == pytest.approx(
        compute_pairwise_auc(labels, scores)
    )

    expected = {}
    for rank, index in enumerate(sorted(range(len(labels)), key=lambda n: -scores[n])):
        row_count, churners = expected.get(10 * rank // len(labels) + 1, (0, 0))
        expected[10 * rank // len(labels) + 1] = row_count + 1, churners + labels[index]
    gains = build_gains_table(scored_df, [], "id").collect()
    assert {row.decile: (row.row_count, row.churners) for row in gains} == expected
