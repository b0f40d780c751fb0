"""Jobs that combine and compare logged predictions and select customers for retention campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.encoding import is_binary
from staycast.operators import ensemble
from staycast.operators.history import get_latest_rows, find_active_streaks
from staycast.plans.inputs import load_customers, score_log, load_valid_scores
from staycast.session import resolve_output_folder
from staycast.sources.store import publish
from staycast.telecom import CHURN, SCORE_ORDER


def _get_latest_entries(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest log entry per customer and model, excluding null customer ids."""
    key_cols = [CHURN.key, "model_name"]
    entries_df = log_df.filter(F.col(CHURN.key).isNotNull()).select(
        *key_cols, *SCORE_ORDER, *columns
    )
    return get_latest_rows(entries_df, key_cols, SCORE_ORDER)


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' latest predictions for each customer by majority vote."""
    predictions_df = load_valid_scores(spark, data_dir).filter(is_binary("prediction"))
    return ensemble.compute_majority_vote(
        _get_latest_entries(predictions_df, "score", "prediction"), CHURN.key
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on shared customers, to identify redundant models."""
    predictions_df = score_log(spark, data_dir).filter(is_binary("prediction"))
    return ensemble.compute_pairwise_agreement(
        _get_latest_entries(predictions_df, "prediction"), CHURN.key
    )


def retention_list(spark: SparkSession, data_dir: str, places: int = 25) -> DataFrame:
    """List the top ``places`` active customers by churn risk per model and state, for a campaign."""
    active_df = load_customers(spark, data_dir).filter(~F.col("has_left"))
    scores_df = _get_latest_entries(load_valid_scores(spark, data_dir), "score").join(
        active_df, CHURN.key
    )
    return ensemble.get_top_scores(
        scores_df, ["model_name", "state"], CHURN.key, places
    )


def campaign_triggers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a retention trigger each time a model's prediction for a customer changes to churn.

    A trigger is identified by the log entry that opened it, and closes when the prediction changes
    back. A rerun replaces the previous table, so triggers are never duplicated.
    """
    key_cols = ["model_name", CHURN.key]
    log_df = score_log(spark, data_dir).filter(
        F.col(CHURN.key).isNotNull() & is_binary("prediction")
    )
    triggers_df = find_active_streaks(
        log_df, key_cols, SCORE_ORDER, F.col("prediction") == 1
    ).select(
        *key_cols,
        "first.score_id",
        F.col("first.scored_at").alias("opened_at"),
        F.col("closing.scored_at").alias("closed_at"),
        F.col("rows").alias("entries"),
    )
    output_dir = resolve_output_folder(spark, output, "campaign_triggers")
    return publish(spark, output_dir, {"triggers": triggers_df})["triggers"]
