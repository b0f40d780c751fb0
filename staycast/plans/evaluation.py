"""How good the logged models' verdicts are."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.operators import evaluation
from staycast.plans.inputs import MODEL_AND_SPLIT, load_customers, score_log
from staycast.telecom import CHURN


def _count_logged_outcomes(
    spark: SparkSession, data_dir: str, group: Sequence[str]
) -> DataFrame:
    return evaluation.count_outcomes(
        evaluation.filter_valid_outcomes(score_log(spark, data_dir)), group
    )


def missed_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scores in which a model missed a customer who then left, for error analysis."""
    missed = score_log(spark, data_dir).filter(
        (F.col("label") == 1) & (F.col("prediction") == 0)
    )
    return missed.select("score_id", CHURN.key, *MODEL_AND_SPLIT, "score")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's pairs of label and prediction, so that unexpected values show up too."""
    return evaluation.count_label_prediction_pairs(
        score_log(spark, data_dir), ["model_name"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the full two-by-two confusion matrix of each model and set."""
    return evaluation.to_confusion_matrix(
        _count_logged_outcomes(spark, data_dir, MODEL_AND_SPLIT)
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each model's precision, recall and F1 for churners and for others."""
    return evaluation.compute_class_metrics(
        _count_logged_outcomes(spark, data_dir, ["model_name"])
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the four outcome counts and ten quality figures of each model and set."""
    return evaluation.with_classification_metrics(
        _count_logged_outcomes(spark, data_dir, MODEL_AND_SPLIT)
    )


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each model's training and test figures side by side, which shows overfitting."""
    outcomes = _count_logged_outcomes(spark, data_dir, MODEL_AND_SPLIT)
    return evaluation.pivot_metrics_by_split(outcomes, metrics.comparison_metrics())


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each model's quality down by the customer's state, to find where it works badly."""
    states = load_customers(spark, data_dir).select(CHURN.key, "state")
    log = evaluation.filter_valid_outcomes(score_log(spark, data_dir))
    return evaluation.count_outcomes_by_attribute(
        log, states, CHURN.key, ["model_name"]
    ).withColumns(
        {
            "precision_1": metrics.precision(1),
            "recall_1": metrics.recall(1),
            "accuracy": metrics.accuracy(),
        }
    )
