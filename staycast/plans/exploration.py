"""Exploratory analysis jobs: plot data on how columns relate to each other and to churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import distributions, pairs
from staycast.operators.columns import numeric_columns
from staycast.operators.features import prepare_features, with_label
from staycast.operators.sampling import ROW_ID, sample_by_key, with_row_id
from staycast.plans.inputs import load_examples, load_training_table
from staycast.session import resolve_output_folder
from staycast.sources.store import Versions, write_table, write_tables
from staycast.sources.tables import read_subscribers
from staycast.telecom import CHURN


def _load_numeric_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    train_df = load_training_table(spark, data_dir)
    return train_df, numeric_columns(train_df, [CHURN.key])


def pairwise_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram over all rows for each numeric column pair (pair plot panels)."""
    return pairs.compute_joint_histograms(*_load_numeric_data(spark, data_dir))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's density from all rows (pair plot diagonal)."""
    return distributions.compute_density_curves(*_load_numeric_data(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return pairs.compute_correlations(*_load_numeric_data(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant numeric columns: those almost perfectly correlated with an earlier one."""
    return pairs.find_redundant_columns(*_load_numeric_data(spark, data_dir))


def write_pair_plot(df: DataFrame, folder: str) -> DataFrame:
    """Write a 10% sample as ``points``, along with its ``densities`` and ``correlations``."""
    columns = numeric_columns(df, [CHURN.key])
    sample_df = sample_by_key(with_row_id(df.select(*columns)), [ROW_ID])
    points = write_table(sample_df.drop(ROW_ID), f"{folder}/points")
    correlations = pairs.compute_correlations(points, columns).select(
        "column_x",
        "column_y",
        df.agg(F.count("*")).scalar().alias("table_rows"),
        points.agg(F.count("*")).scalar().alias("sample_rows"),
        "pair_rows",
        "correlation",
    )
    tables = {
        "correlations": correlations,
        "densities": distributions.compute_density_curves(points, columns),
    }
    return write_tables(df.sparkSession, folder, tables)["correlations"]


def explore_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pair plot data for a 10% sample and return the sample's correlations."""
    with Versions(
        spark, resolve_output_folder(spark, output, "explore_sample")
    ).new() as folder:
        return write_pair_plot(load_training_table(spark, data_dir), folder)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by state, area code, plan and number of customer service calls."""
    segment_columns = ["state", "area_code", *CHURN.flags, "customer_service_calls"]
    labelled_df = with_label(load_training_table(spark, data_dir), CHURN)
    return distributions.compute_segment_rates(labelled_df, segment_columns)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates churners from non-churners."""
    return distributions.compute_class_separation(
        load_examples(spark, data_dir), CHURN.features
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test tables."""
    train_df, test_df = (
        prepare_features(df, CHURN) for df in read_subscribers(spark, data_dir).values()
    )
    return distributions.compute_drift(train_df, test_df, CHURN.features)
