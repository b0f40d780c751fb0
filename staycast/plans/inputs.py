"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.encoding import positive_probability
from staycast.operators.features import prepare_features, to_examples
from staycast.sources.tables import read_subscribers, read_table, union_tables
from staycast.telecom import CHURN

# Grouping keys for the score log: the model and the split that was scored.
MODEL_AND_SPLIT = ("model_name", "split_name")


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw training table."""
    return read_table(spark, data_dir, "subscribers_train")


def load_examples(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Load the valid rows of the training or test table as model-ready examples."""
    return to_examples(
        prepare_features(read_table(spark, data_dir, f"subscribers_{split}"), CHURN),
        CHURN,
    )


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external models' score log, adding the unvalidated class 1 probability as ``score``."""
    score_log = read_table(spark, data_dir, "score_log")
    return score_log.withColumn(
        "score", positive_probability(score_log.schema["probability"])
    )


def load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log entries with a score in [0, 1], filtering out failed calls and percentages."""
    return score_log(spark, data_dir).filter(F.col("score").between(0, 1))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per customer: their alphabetically first state and whether they ever churned."""
    return (
        union_tables(read_subscribers(spark, data_dir), "split_name")
        .groupBy(CHURN.key)
        .agg(
            F.min("state").alias("state"),
            (F.count_if(CHURN.label) > 0).alias("has_left"),
        )
    )
