"""Ranking and calibration metrics for logged model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import curves, sketched_curves
from staycast.operators.gains import build_gains_table
from staycast.plans.inputs import MODEL_AND_SPLIT, load_valid_scores


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model and split, with one point per distinct score."""
    return curves.roc_curve(load_valid_scores(spark, data_dir), MODEL_AND_SPLIT)


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per model and split, from both hard predictions and probabilities."""
    return curves.roc_areas(load_valid_scores(spark, data_dir), MODEL_AND_SPLIT)


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for ROC AUC to distinguish real gains from noise."""
    return curves.roc_area_intervals(
        load_valid_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision-recall curves, which are more informative than ROC when churn is rare."""
    return curves.precision_recall_curve(
        load_valid_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's decision threshold on training scores and evaluate it on test scores."""
    split = F.col("split_name")
    scores = load_valid_scores(spark, data_dir)
    return curves.tune_threshold(
        scores, ["model_name"], split == "train", split == "test"
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift by score decile, highest churn risk first."""
    return build_gains_table(
        load_valid_scores(spark, data_dir), MODEL_AND_SPLIT, tiebreak="score_id"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates, which diverge after class balancing."""
    return curves.calibration(load_valid_scores(spark, data_dir), MODEL_AND_SPLIT)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weekly ROC AUC to within 0.005 in one pass over the score log."""
    week_start = F.trunc(F.col("scored_at").cast("date"), "week")
    weekly_scores = load_valid_scores(spark, data_dir).withColumn(
        "week_start", week_start
    )
    return sketched_curves.estimate_auc(weekly_scores, ["model_name", "week_start"])


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points for plotting, regardless of score log size."""
    return sketched_curves.estimate_roc(
        load_valid_scores(spark, data_dir), MODEL_AND_SPLIT
    )
