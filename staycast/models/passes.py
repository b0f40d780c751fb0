"""Partition and persist data for training, which makes up to a hundred passes over it.

Spark ML samples per partition for binning and bootstrapping, so even a seeded model depends on the
partitioning. Partitioning and row order here are determined by the data alone, regardless of the
source files or cluster configuration.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from staycast.operators.features import (
    assemble_features,
    get_feature_names,
    get_feature_values,
)
from staycast.operators.sampling import ROW_ID, with_row_id
from staycast.session import checkpointed

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 2_000_000
# Below this row count, planning takes longer than scanning, so a checkpoint's shorter plan is faster.
FEWEST_ROWS_IN_COLUMNS = 250_000


def default_num_partitions(rows: int) -> int:
    """Return the default number of partitions for the given row count."""
    return max(MIN_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))


def _repartition_and_sort(
    examples: DataFrame, keep: Sequence[str], partitions: int
) -> DataFrame:
    columns = ["label", *keep, *get_feature_names(examples)]
    if ROW_ID not in examples.columns:
        examples = with_row_id(examples.select(*columns))
    partitioned = examples.select(ROW_ID, *columns).repartition(partitions, ROW_ID)
    return partitioned.sortWithinPartitions(*partitioned.columns)


def repartition_for_training(
    examples: DataFrame, keep: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Return the label, features and ``keep`` columns, partitioned and sorted by ``row_id``.

    The default is one partition per two million rows, with a minimum of eight. Changing
    ``partitions`` gives different but equally valid tree models. Features are checkpointed only as
    a vector; individual feature columns are derived from it for models that need them.
    """
    feature_names = get_feature_names(examples)
    if partitions is None:
        partitions = default_num_partitions(examples.count())
    assembled = checkpointed(
        assemble_features(
            _repartition_and_sort(examples, keep, partitions), feature_names
        ).drop(*feature_names)
    )
    values = vector_to_array(assembled["features"])
    return assembled.withColumns(
        {name: values[i] for i, name in enumerate(feature_names)}
    )


@contextmanager
def in_columns(
    examples: DataFrame, keep: Sequence[str], partitions: int
) -> Iterator[DataFrame]:
    """Yield the same rows as ``repartition_for_training`` from a columnar cache on executor disks.

    Scans decode only the columns they need, and build feature vectors only if they read them.
    Lost partitions are recomputed with the same rows in the same order. Unpersists on exit.
    """
    feature_names = get_feature_names(examples)
    partitioned = _repartition_and_sort(examples, keep, partitions)
    try:
        partitioned.persist(StorageLevel.DISK_ONLY).count()
        assembled = assemble_features(partitioned, feature_names)
        vector = array_to_vector(get_feature_values(assembled))
        features_field = assembled.schema["features"]
        feature_cols = (
            partitioned[name].cast("double").alias(name) for name in feature_names
        )
        yield partitioned.select(
            ROW_ID,
            "label",
            *keep,
            vector.alias("features", metadata=features_field.metadata),
            *feature_cols,
        )
    finally:
        partitioned.unpersist()
