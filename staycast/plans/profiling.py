"""Profiling and data quality jobs for the subscriber tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import is_finite_non_negative
from staycast.operators import profile, sketches
from staycast.operators.columns import numeric_columns
from staycast.operators.features import prepare_features, with_label
from staycast.plans.inputs import load_training_table
from staycast.sources.tables import read_subscribers, union_tables
from staycast.telecom import CHURN


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's schema, row count and summary statistics for numeric columns."""
    tables = read_subscribers(spark, data_dir, as_stored=True)
    profiles = {
        split: profile.profile_columns(df, keys=[CHURN.key])
        for split, df in tables.items()
    }
    return union_tables(profiles, "split_name")


def value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values that preparation would encode as 0 or training would skip."""
    tables = read_subscribers(spark, data_dir)
    rules = {
        "state": F.col("state").rlike(r"\A[A-Z]{2}\z"),
        **{name: F.col(name).isin("Yes", "No") for name in CHURN.flags},
        **{
            name: is_finite_non_negative(name)
            for name in numeric_columns(tables["train"], [CHURN.key])
        },
    }
    checks = {
        split: profile.check_values(df, rules, CHURN.key)
        for split, df in tables.items()
    }
    return union_tables(checks, "split_name")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five training rows in a deterministic order."""
    return profile.preview(load_training_table(spark, data_dir))


def preview_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five prepared training rows, transposed to one row per column."""
    prepared_df = prepare_features(load_training_table(spark, data_dir), CHURN)
    return profile.preview_sideways(prepared_df, [*CHURN.features, CHURN.label])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per split and class, and report how many null labels were treated as non-churn."""
    row_count = F.col("row_count")
    return (
        with_label(union_tables(read_subscribers(spark, data_dir), "split_name"), CHURN)
        .groupBy("split_name", "label")
        .agg(F.count("*").alias("row_count"), F.count(CHURN.label).alias("known"))
        .select(
            "split_name",
            "label",
            "row_count",
            (row_count / F.sum(row_count).over(Window.partitionBy("split_name"))).alias(
                "share"
            ),
            (row_count - F.col("known")).alias("null_churn_rows"),
        )
    )


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers duplicated within or across splits, since they inflate test metrics."""
    train_df, test_df = read_subscribers(spark, data_dir).values()
    return profile.count_key_overlap(train_df, test_df, CHURN.key, CHURN.label)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cut points for 32 equal-frequency bins per numeric column, as used by tree models."""
    train_df = load_training_table(spark, data_dir)
    return sketches.estimate_equal_frequency_cuts(
        train_df, numeric_columns(train_df, [CHURN.key])
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical, continuous and key columns."""
    return sketches.estimate_distinct_counts(load_training_table(spark, data_dir))
