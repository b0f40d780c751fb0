"""Readers for the telecom tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.sources import files
from staycast.telecom import TABLE_SCHEMAS

SPLITS = ("train", "test")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_subscribers(
    spark: SparkSession, data_dir: str, *, as_stored: bool = False
) -> dict[str, DataFrame]:
    """Read the training and test tables, keyed by split name.

    With ``as_stored``, schemas are inferred from the files, for jobs that report or validate them.
    """
    if as_stored:
        return {
            s: spark.read.parquet(f"{data_dir}/subscribers_{s}.parquet") for s in SPLITS
        }
    return {s: read_table(spark, data_dir, f"subscribers_{s}") for s in SPLITS}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    path = f"{data_dir}/{name}.parquet"
    if not files.is_folder(spark, path):
        # The file stream source requires a directory or a glob, so match a single file by glob.
        path = re.sub(r"\.parquet$", "[.]parquet", path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the tables, prepending each row's source table name as ``name_column``."""
    tagged_dfs = (
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
