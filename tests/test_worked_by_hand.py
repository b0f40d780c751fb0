"""Test jobs on small tables against hand-calculated results."""

import math

import pytest

from staycast.plans import (
    campaigns,
    evaluation,
    exploration,
    preparation,
    profiling,
    ranking,
)
from tests import tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_subscriber(customer_id, state, calls, minutes, churn):
        values = {"customer_service_calls": calls, "total_day_minutes": minutes}
        return tables.make_customer(customer_id, state=state, churn=churn, **values)

    def make_entry(score_id, model, split, customer_id, label, score):
        values = {"model_name": model, "split_name": split, "customer_id": customer_id}
        return tables.make_log_entry(score_id, score_id, label, score, **values)

    rows = {
        "subscribers_train": [
            make_subscriber(1, "AB", 4, 100.0, True),
            make_subscriber(2, "AB", 2, 52.0, False),
            make_subscriber(3, "CD", 2, 54.0, True),
            make_subscriber(4, "CD", 0, 0.0, False),
        ],
        "subscribers_test": [
            make_subscriber(3, "EF", 3, 0.0, False),
            make_subscriber(5, "AB", 5, 0.0, False),
        ],
        "score_log": [
            make_entry(1, "a", "train", 1, 1.0, 0.95),
            make_entry(2, "a", "train", 2, 0.0, 0.75),
            make_entry(3, "a", "train", 3, 1.0, 0.75),
            make_entry(4, "a", "train", 4, 0.0, 0.25),
            make_entry(5, "a", "test", 3, 1.0, 0.45),
            make_entry(6, "a", "test", 5, 0.0, 0.85),
            make_entry(7, "b", "live", 1, None, 0.65),
            make_entry(8, "b", "live", 2, None, 0.15),
            make_entry(9, "b", "live", 4, None, 0.05),
        ],
    }
    return tables.write_tables(tmp_path_factory.mktemp("by_hand"), rows)


def test_best_threshold(spark, data_dir):
    # Thresholds 0.95, 0.75 and 0.25 give F1 scores of 2/3, 4/5 and 2/3.
    actual = ranking.best_threshold(spark, data_dir).collect()
    assert_same_rows(actual, [("a", 0.75, 0.8, 0, 1, 0, 1, 0.0)])


def test_precision_recall_points(spark, data_dir):
    avg_precision = 1 * 0.5 + 2 / 3 * 0.5
    points = [(0.95, 1, 1, 1.0, 0.5), (0.75, 3, 2, 2 / 3, 1.0), (0.25, 4, 2, 0.5, 1.0)]
    actual_df = ranking.precision_recall_points(spark, data_dir).filter(
        "split_name = 'train'"
    )
    assert_same_rows(
        actual_df.collect(), [("a", "train", *point, avg_precision) for point in points]
    )


def test_score_calibration(spark, data_dir):
    buckets = [
        (9, 1, 0.95, 1.0, 0.0025),
        (7, 2, 0.75, 0.5, 0.3125),
        (2, 1, 0.25, 0.0, 0.0625),
    ]
    actual_df = ranking.score_calibration(spark, data_dir).filter(
        "split_name = 'train'"
    )
    assert_same_rows(
        actual_df.collect(), [("a", "train", *bucket) for bucket in buckets]
    )


def test_auc_intervals(spark, data_dir):
    # In both classes the DeLong placement values (each row's fraction of correctly ranked pairs)
    # are 1 and 3/4, giving a variance of 1/32.
    std_error = math.sqrt(1 / 32 / 2 + 1 / 32 / 2)
    actual_df = ranking.auc_intervals(spark, data_dir).filter("split_name = 'train'")
    assert_same_rows(
        actual_df.collect(),
        [("a", "train", 0.875, std_error, 0.875 - 1.959964 * std_error, 1.0)],
    )


def test_majority_vote(spark, data_dir):
    votes = [
        (1, 2, 2, 0.8, 1),
        (2, 2, 1, 0.45, 0),
        (3, 1, 0, 0.45, 0),
        (4, 2, 0, 0.15, 0),
    ]
    actual = campaigns.majority_vote(spark, data_dir).collect()
    assert_same_rows(
        actual, [(*row[:4], float(row[4])) for row in [*votes, (5, 1, 1, 0.85, 1)]]
    )


def test_model_agreement(spark, data_dir):
    actual = campaigns.model_agreement(spark, data_dir).collect()
    assert_same_rows(actual, [("a", "b", 1, 1, 0, 1, 2 / 3)])


def test_retention_list(spark, data_dir):
    expected_a = [
        ("a", "AB", 1, 5, 0.85),
        ("a", "AB", 2, 2, 0.75),
        ("a", "CD", 1, 4, 0.25),
    ]
    expected_b = [("b", "AB", 1, 2, 0.15), ("b", "CD", 1, 4, 0.05)]
    assert_same_rows(
        campaigns.retention_list(spark, data_dir).collect(), expected_a + expected_b
    )


def test_metrics_by_state(spark, data_dir):
    expected_ab = ("a", "AB", 1, 0, 0, 2, 1 / 3, 1.0, 1 / 3)
    expected_cd = ("a", "CD", 1, 1, 1, 0, 1.0, 0.5, 2 / 3)
    assert_same_rows(
        evaluation.metrics_by_state(spark, data_dir).collect(),
        [expected_ab, expected_cd],
    )


def test_customer_overlap(spark, data_dir):
    expected = [
        ("train", 3, 3, 0, 0, 0),
        ("test", 1, 0, 1, 0, 0),
        ("both", 1, 1, 1, 1, 1),
    ]
    assert_same_rows(profiling.customer_overlap(spark, data_dir).collect(), expected)


def test_class_separation(spark, data_dir):
    # Mean-centred calls are 2, 0, 0, -2 and labels are +/-1/2, so correlation is 2 / sqrt(8 * 1).
    actual_df = exploration.churn_drivers(spark, data_dir).filter(
        "feature_name like '%service%'"
    )
    assert_same_rows(
        actual_df.collect(), [("customer_service_calls", 1.0, 3.0, 0.5**0.5, 0.875)]
    )


def test_train_test_drift(spark, data_dir):
    # Three quarters of the training rows, and none of the test rows, have at most 2 service calls.
    actual_df = exploration.train_test_drift(spark, data_dir).filter(
        "feature_name like '%service%'"
    )
    assert_same_rows(
        actual_df.collect(), [("customer_service_calls", 4, 2, 2.0, 4.0, 0.75)]
    )


def test_pairwise_histogram(spark, data_dir):
    pair_filter = (
        "column_x = 'total_day_minutes' and column_y = 'customer_service_calls'"
    )
    cells = (
        exploration.pairwise_histogram(spark, data_dir).filter(pair_filter).collect()
    )
    assert sorted(cell[2:] for cell in cells) == [(0, 0, 1), (10, 10, 2), (19, 19, 1)]


def test_campaign_triggers_are_idempotent(spark, tmp_path):
    predictions = enumerate([1.0, None, 1.0, 0.0, 0.0, 1.0])
    log = [
        tables.make_log_entry(n, n, 0.0, 0.5, customer_id=1, prediction=p)
        for n, p in predictions
    ]
    times = [entry["scored_at"] for entry in log]
    input_dir = tables.write_tables(tmp_path, {"score_log": log * 2})
    for _ in range(2):
        actual = campaigns.campaign_triggers(
            spark, input_dir, f"{tmp_path}/out"
        ).collect()
        assert sorted(actual) == [
            ("m", 1, 0, times[0], times[3], 2),
            ("m", 1, 5, times[5], None, 1),
        ]


def test_enrich_with_behaviour(spark, tmp_path):
    columns = (
        "total_day_minutes",
        "customer_service_calls",
        "international_plan",
        "voice_mail_plan",
    )
    history = [
        (-1.0, 4, "No", "No"),
        (10.0, 3, "Yes", "Yes"),
        (12.5, 1, "yes", "No"),
        (None, -1, "No", None),
    ]
    records = [
        tables.make_customer(1, **dict(zip(columns, values))) for values in history
    ]
    updates = [tables.update(n, n, record) for n, record in enumerate(records)]
    customers = [tables.make_customer(1), tables.make_customer(2)]
    rows = {"subscribers_train": customers, "subscriber_updates": updates * 2}
    actual = preparation.enrich_with_behaviour(
        spark, tables.write_tables(tmp_path, rows)
    ).collect()
    expected = [(4, updates[3]["changed_at"], 2, 2.5, -3), (0, None, 0, None, None)]
    assert [row[21:] for row in sorted(actual)] == expected
