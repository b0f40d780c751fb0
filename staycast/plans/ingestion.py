"""Ingestion jobs for customer CSV exports and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import records
from staycast.operators.history import upsert
from staycast.plans.inputs import load_training_table
from staycast.session import resolve_output_folder
from staycast.sources.intake import Intake
from staycast.sources.store import Versions, publish, read_published
from staycast.sources.tables import read_table
from staycast.spec import FeatureSpec
from staycast.telecom import CHURN, CUSTOMER_SCHEMA, UPDATE_ORDER, get_record_schema


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types from its header and all its values."""
    return records.infer_schemas(read_table(spark, data_dir, "export_lines"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the customer schema before loading."""
    return records.check_headers(
        read_table(spark, data_dir, "export_lines"), CUSTOMER_SCHEMA.names
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV records with their rejection reasons so they can be fixed upstream."""
    lines = read_table(spark, data_dir, "export_lines")
    validated_df = records.validate_records(lines, CUSTOMER_SCHEMA, CHURN.key)
    return records.get_rejected_records(validated_df).drop("split_name")


def load_lines(lines: DataFrame, output: str, spec: FeatureSpec = CHURN) -> Intake:
    """Validate numbered CSV lines and write them as the next version of ``output``."""
    validated_df = records.validate_records(lines, get_record_schema(spec), spec.key)
    with Versions(lines.sparkSession, output).new() as folder:
        return Intake.write(validated_df, f"{folder}/customers")


def load_customer_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV files into a typed table partitioned by split, and quarantine bad records.

    A rerun replaces the previous load, so it adds no duplicate rows. Returns the stored table.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return load_lines(
        lines, resolve_output_folder(spark, output, "load_customer_files")
    ).accepted()


def merge_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored copy of the training table for retraining.

    The first run starts from the training table, and later runs from the stored copy. Each updated
    customer ends up with one row holding their latest update, regardless of arrival order.
    """
    root = resolve_output_folder(spark, output, "merge_updates")
    columns = [*CUSTOMER_SCHEMA.names, "update_id", "changed_at"]
    updates = read_table(spark, data_dir, "subscriber_updates").select(*columns)
    if Versions(spark, root).latest():
        target_df = read_published(spark, root, "customers")
    else:
        null_order_columns = {
            name: F.lit(None).cast(updates.schema[name].dataType)
            for name in UPDATE_ORDER
        }
        target_df = (
            load_training_table(spark, data_dir)
            .withColumns(null_order_columns)
            .select(*columns)
        )
    merged_df = upsert(target_df, updates, CHURN.key, UPDATE_ORDER)
    return publish(spark, root, {"customers": merged_df})["customers"]
