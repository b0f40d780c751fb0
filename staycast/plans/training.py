"""Jobs for model training, model explanation and customer scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.models import classifiers, experiments, explain
from staycast.models.bayes import PARAMETER_SCHEMA, NaiveBayes
from staycast.models.scorer import Scorer, save_all
from staycast.operators.features import find_first_invalid_feature
from staycast.operators.records import validate_records
from staycast.plans.inputs import load_examples, load_training_table
from staycast.session import resolve_output_folder, run_concurrently, create_small_df
from staycast.sources.intake import Intake
from staycast.sources.store import Versions, publish, write_table
from staycast.sources.tables import read_table, union_tables
from staycast.telecom import CHURN, get_record_schema


def decision_tree_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate a depth-2 decision tree baseline on an 80/20 split.

    Writes the tree's rules, the confusion matrix and the metrics, and returns the metrics.
    """
    report = experiments.run_tree_baseline(load_examples(spark, data_dir), CHURN)
    return publish(
        spark, resolve_output_folder(spark, output, "decision_tree_baseline"), report
    )["metrics"]


def balanced_forest_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate a shallow random forest on an 80/20 split of class-balanced data.

    Writes the class counts, the confusion matrix and the metrics, and returns the metrics.
    """
    report = experiments.forest_baseline(load_examples(spark, data_dir))
    root = resolve_output_folder(spark, output, "balanced_forest_baseline")
    return publish(spark, root, report)["metrics"]


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-sample metrics for Naive Bayes trained on balanced data."""
    return experiments.evaluate_bayes_in_sample(load_examples(spark, data_dir), CHURN)[
        "metrics"
    ]


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-2 tree on all training rows and list its splits and leaves with feature names."""
    model = classifiers.fit(classifiers.decision_tree(), load_examples(spark, data_dir))
    return explain.tree_table(spark, model, CHURN.features)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the random forest and gradient-boosted trees."""
    ensembles = {"RF": classifiers.random_forest(), "GBT": classifiers.boosted_trees()}
    models = classifiers.fit_all(ensembles, load_examples(spark, data_dir))
    return explain.importance_table(spark, models, CHURN.features)


def boosting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss per boosting iteration to show where improvement stops."""
    train = load_examples(spark, data_dir)
    test = load_examples(spark, data_dir, "test")
    return explain.learning_curve(
        classifiers.fit(classifiers.boosted_trees(), train), train, test
    )


def naive_bayes_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit Naive Bayes, save it for ``Scorer.load``, and return its parameters."""
    scorer = Scorer.fit(
        NaiveBayes(CHURN.features), load_training_table(spark, data_dir), CHURN
    )
    scorer.save(spark, resolve_output_folder(spark, output, "naive_bayes_model"))
    return create_small_df(spark, scorer.model.parameters(), PARAMETER_SCHEMA)


def _score_test_set(
    spark: SparkSession, data_dir: str, estimator: classifiers.Estimator
) -> DataFrame:
    scorer = Scorer.fit(estimator, load_training_table(spark, data_dir), CHURN)
    scored = scorer.score(read_table(spark, data_dir, "subscribers_test"))
    return scored.select(CHURN.key, "label", "score", "prediction")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with Naive Bayes and include the true labels."""
    return _score_test_set(spark, data_dir, NaiveBayes(CHURN.features))


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest and include the true labels."""
    return _score_test_set(spark, data_dir, classifiers.random_forest())


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with gradient-boosted trees and include the true labels."""
    return _score_test_set(spark, data_dir, classifiers.boosted_trees())


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set margins using a linear SVM with balanced class weights."""
    model = classifiers.fit(classifiers.LinearSvm(), load_examples(spark, data_dir))
    scored = model.transform(load_examples(spark, data_dir, "test"))
    return scored.select(CHURN.key, "label", "margin", "prediction")


def balanced_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the three final models on balanced data, save them and score the test set.

    Each model is saved with its preprocessing and indexes in a subfolder named after it, then
    reloaded for scoring.
    """
    root = resolve_output_folder(spark, output, "balanced_model_scores")
    candidates = classifiers.standard_candidates(CHURN)
    save_all(
        spark,
        Scorer.fit_balanced(candidates, load_training_table(spark, data_dir), CHURN),
        root,
    )
    loaders = {
        name: partial(Scorer.load, spark, f"{root}/{name}") for name in candidates
    }
    test = read_table(spark, data_dir, "subscribers_test")
    scores = {
        name: scorer.score(test).select(CHURN.key, "label", "score", "prediction")
        for name, scorer in run_concurrently(spark, loaders).items()
    }
    return union_tables(scores, "model_name")


def score_lines(scorer: Scorer, lines: DataFrame, output: str) -> DataFrame:
    """Score numbered CSV lines, with or without labels, and write a new version of ``output``.

    The version contains ``scores`` and the validated ``records``. Records that fail validation are
    quarantined, as are those with a missing or negative feature (reason ``unusable_feature``). No
    customer id is required if the scorer's spec has no key.
    """
    spec = scorer.spec
    unlabelled_schema = StructType(
        [field for field in get_record_schema(spec) if field.name != spec.label]
    )
    invalid_feature = F.when(F.col("reason").isNull(), find_first_invalid_feature(spec))
    validated = validate_records(lines, unlabelled_schema, spec.key).withColumns(
        {
            "reason": F.when(invalid_feature.isNotNull(), "unusable_feature").otherwise(
                F.col("reason")
            ),
            "column_name": F.coalesce("column_name", invalid_feature),
        }
    )
    with Versions(lines.sparkSession, output).new() as folder:
        scored = scorer.score(Intake.write(validated, f"{folder}/records").accepted())
        scores = scored.select("file_id", "line_no", *spec.keys, "score", "prediction")
        return write_table(scores, f"{folder}/scores")


def score_customer_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a gradient-boosted trees model, then reload it to score the raw CSV files."""
    root = resolve_output_folder(spark, output, "score_customer_files")
    scorer = Scorer.fit(
        classifiers.boosted_trees(), load_training_table(spark, data_dir), CHURN
    )
    scorer.save(spark, f"{root}/model")
    lines = read_table(spark, data_dir, "export_lines")
    return score_lines(Scorer.load(spark, f"{root}/model"), lines, f"{root}/scored")
