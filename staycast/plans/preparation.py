"""Jobs that prepare subscriber tables for training: encoding, indexing, sampling and balancing."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.encoding import encode_flag
from staycast.operators import features, sampling
from staycast.operators.columns import numeric_columns, require_same_columns
from staycast.operators.history import compute_trends
from staycast.operators.lookup import lookup_join
from staycast.plans.inputs import load_examples, load_training_table
from staycast.session import checkpointed, resolve_output_folder
from staycast.sources.store import Versions, publish, write_table, write_tables
from staycast.sources.tables import SPLITS, read_subscribers, read_table, union_tables
from staycast.telecom import CHURN, UPDATE_ORDER


def prepare_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate that both splits have the same columns, then write them numerically encoded."""
    tables = read_subscribers(spark, data_dir, as_stored=True)
    require_same_columns(tables)
    prepared_tables = {
        split: features.prepare_features(df, CHURN) for split, df in tables.items()
    }
    stored_tables = publish(
        spark, resolve_output_folder(spark, output, "prepare_tables"), prepared_tables
    )
    return union_tables(stored_tables, "split_name")


def vectorize_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both splits as feature vectors, with indexes fitted on the training split only.

    An additional ``unused`` table counts the rows dropped for a missing or negative feature.
    """
    examples = {split: load_examples(spark, data_dir, split) for split in SPLITS}
    index = features.VectorIndex.fit(examples["train"], CHURN.features)
    vectors = {
        split: index.transform(df, keep=[CHURN.key]) for split, df in examples.items()
    }
    with Versions(
        spark, resolve_output_folder(spark, output, "vectorize_tables")
    ).new() as folder:
        stored_tables = write_tables(spark, folder, vectors)
        stored_counts = {
            split: df.agg(F.count("*")).scalar() for split, df in stored_tables.items()
        }
        dropped_counts = {
            split: df.agg(F.count("*").alias("row_count")).withColumn(
                "unused_rows", F.col("row_count") - stored_counts[split]
            )
            for split, df in read_subscribers(spark, data_dir).items()
        }
        write_table(union_tables(dropped_counts, "split_name"), f"{folder}/unused")
    return union_tables(stored_tables, "split_name")


def enrich_with_behaviour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table enriched with behavioural features from the change feed.

    Adds each customer's update count, last update time, number of updates that changed a plan,
    and first-to-last deltas in day minutes and customer service calls.
    """
    train_df = load_training_table(spark, data_dir)
    updates = read_table(spark, data_dir, "subscriber_updates")
    plan_bitmask = sum(
        2**bit * encode_flag(name) for bit, name in enumerate(CHURN.flags)
    )
    minutes_column = "total_day_minutes"
    calls_column = "customer_service_calls"
    behaviour_df = compute_trends(
        updates, CHURN.key, UPDATE_ORDER, plan_bitmask, [minutes_column, calls_column]
    ).select(
        CHURN.key,
        F.col("rows").alias("updates"),
        F.col("latest").alias("last_changed_at"),
        F.col("switches").alias("plan_changes"),
        F.col(minutes_column).alias("day_minutes_change"),
        F.col(calls_column).cast("bigint").alias("service_calls_change"),
    )
    enriched_df = lookup_join(train_df, checkpointed(behaviour_df), CHURN.key, "left")
    tables = {"customers": enriched_df.fillna(0, ["updates", "plan_changes"])}
    root = resolve_output_folder(spark, output, "enrich_with_behaviour")
    return publish(spark, root, tables)["customers"]


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and assembled feature vector of each row used to fit the tree models."""
    feature_array = vector_to_array(F.col("features")).alias("features")
    return load_examples(spark, data_dir).select(CHURN.key, "label", feature_array)


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the label and string columns by descending value frequency."""
    columns = [CHURN.label, "state", *CHURN.flags]
    return features.build_frequency_index(load_training_table(spark, data_dir), columns)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature's vector index and name, plus the categories of categorical features."""
    return features.build_feature_catalog(
        load_examples(spark, data_dir), CHURN.features
    )


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns for a deterministic 10% sample of training customers."""
    train_df = load_training_table(spark, data_dir)
    return sampling.sample_by_key(
        train_df.select(*numeric_columns(train_df)), [CHURN.key]
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table 80/20 deterministically, keeping each customer's rows together."""
    return sampling.with_train_test_split(
        load_training_table(spark, data_dir), [CHURN.key]
    )


def balance_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class sampling fractions that balance the training table."""
    return sampling.compute_balancing_fractions(
        features.with_label(load_training_table(spark, data_dir), CHURN)
    )


def stratified_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the training table's majority class to roughly the size of the minority class."""
    labelled_df = features.with_label(load_training_table(spark, data_dir), CHURN)
    return sampling.undersample(labelled_df, [CHURN.key])
