"""Test the operators on a non-telecom dataset: a plain CSV with spaces in column names and no key."""

import random

import pytest

from staycast import FeatureSpec
from staycast.models import classifiers, experiments
from staycast.models.bayes import NaiveBayes
from staycast.models.selection import CrossValidationConfig, compare
from staycast.operators import features, pairs, profile
from staycast.operators.columns import numeric_columns
from staycast.sources.csv_files import read_csv

GYM_SPEC = FeatureSpec(
    label="Has left",
    features=("Weekly visits", "Has locker", "Months as member"),
    flags=("Has locker",),
    dropped=("Home town", "Towel fee"),
)


@pytest.fixture(scope="module")
def members(spark, tmp_path_factory):
    """Return synthetic gym members who churn if they visit less than twice a week."""
    rng = random.Random(0)
    lines = ["Home town,Weekly visits,Towel fee,Has locker,Months as member,Has left"]
    for months in range(400):
        visits = rng.randrange(7)
        locker = rng.choice(["Yes", "No"])
        lines.append(f"Town,{visits},{visits * 1.5},{locker},{months},{visits < 2}")
    path = tmp_path_factory.mktemp("gym") / "members.csv"
    path.write_text("\n".join(lines))
    return read_csv(spark, str(path))


def test_profile_and_redundant_columns(members):
    profiles = {
        row.column_name: row for row in profile.profile_columns(members).collect()
    }
    assert profiles["Months as member"].mean == 199.5
    assert profiles["Has left"].data_type == "boolean"
    (redundant,) = pairs.find_redundant_columns(
        members, numeric_columns(members)
    ).collect()
    assert redundant == ("Towel fee", "Weekly visits", pytest.approx(1))


def test_models_learn_churn_rule(members):
    examples_df = features.to_examples(
        features.prepare_features(members, GYM_SPEC), GYM_SPEC
    )
    report = experiments.run_tree_baseline(examples_df, GYM_SPEC)
    assert min(report["rules"].collect())[1:3] == ("Weekly visits", 1.5)
    assert report["metrics"].first().accuracy == 1

    candidates = {
        "NB": NaiveBayes(GYM_SPEC.features),
        "tree": classifiers.decision_tree(),
    }
    results_df = compare(
        candidates,
        examples_df,
        examples_df,
        CrossValidationConfig(GYM_SPEC.features, folds=2),
    ).table()
    cv_f1 = dict(results_df.select("model_name", "cv_f1").collect())
    assert 0.5 < cv_f1["NB"] < cv_f1["tree"] == 1
