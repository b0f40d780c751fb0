"""Deterministic sampling, train/test splits, cross-validation folds and class balancing.

Each random draw is a hash of ``key_cols``, so it needs no shuffle and is stable across task retries.
Rows that share a key are sampled together: pass the customer id to sample by customer, or the
``row_id`` from ``with_row_id`` to sample each row independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.draws import uniform
from staycast.session import get_shuffle_parallelism

DEFAULT_SEED = 42
BALANCE_SEED = 5323
FOLD_SEED = 123
ROW_ID = "row_id"

_COPIES_PER_CHUNK = 4096


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of the row's values and its index among its exact duplicates.

    The ids are independent of file layout and row order. Duplicates are counted, which costs one
    shuffle, and then exploded back into rows. Heavily duplicated rows are exploded in chunks spread
    across all tasks to avoid skew.
    """
    chunk_start = F.col("_first")
    num_copies = F.col("_copies")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    rare_df = counts_df.filter(num_copies <= _COPIES_PER_CHUNK).withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))
    )
    frequent_df = counts_df.filter(num_copies > _COPIES_PER_CHUNK).withColumn(
        "_first", chunk_offsets
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK, num_copies) - 1
    )
    return (
        rare_df.union(
            frequent_df.repartition(
                get_shuffle_parallelism(df.sparkSession), *frequent_df.columns
            )
        )
        .withColumn("_copy", F.explode(copy_indices))
        .select(*df.columns, F.xxhash64(*df.columns, "_copy").alias(ROW_ID))
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")


def sample_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep each key's rows with probability ``fraction``, without replacement."""
    _validate_fraction(fraction)
    return df.filter(uniform(key_cols, seed, "sample") < fraction)


def with_train_test_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side``: 'train' with probability ``train_fraction``, else 'test'."""
    _validate_fraction(train_fraction)
    is_train = uniform(key_cols, seed, "split") < train_fraction
    return df.withColumn("side", F.when(is_train, "train").otherwise("test"))


def split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from ``with_train_test_split`` as separate DataFrames."""
    split_df = with_train_test_split(df, key_cols, train_fraction, seed)
    train_df, test_df = (
        split_df.filter(F.col("side") == side).drop("side")
        for side in ("train", "test")
    )
    return train_df, test_df


def with_fold(
    df: DataFrame, key_cols: Sequence[str], folds: int = 5, seed: int = FOLD_SEED
) -> DataFrame:
    """Add ``fold``, a uniformly distributed fold index from 0 to ``folds - 1``."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(
        "fold", F.floor(uniform(key_cols, seed, "fold") * folds).cast("int")
    )


def count_by_class(labelled_df: DataFrame) -> dict[float, int]:
    """Count the rows with ``label`` 0 and 1, omitting any class with no rows."""
    labels = (0.0, 1.0)
    counts = labelled_df.agg(
        *(F.count_if(F.col("label") == label) for label in labels)
    ).first()
    return {label: count for label, count in zip(labels, counts, strict=True) if count}


def compute_balancing_fractions(labelled_df: DataFrame) -> DataFrame:
    """Return ``(label, row_count, fraction)`` for undersampling each class to the minority size."""
    counts_df = labelled_df.groupBy("label").agg(F.count("*").alias("row_count"))
    minority_count = counts_df.agg(F.min("row_count")).scalar()
    return counts_df.withColumn("fraction", minority_count / F.col("row_count"))


def undersample(
    labelled_df: DataFrame,
    key_cols: Sequence[str],
    seed: int = BALANCE_SEED,
    sizes: Mapping[float, int] | None = None,
) -> DataFrame:
    """Keep the whole minority class and sample the majority class down to about the same size.

    Pass a precomputed ``count_by_class`` result as ``sizes`` to avoid counting again.
    """
    sizes = count_by_class(labelled_df) if sizes is None else sizes
    if len(set(sizes.values())) < 2:
        return labelled_df
    minority_label, majority_label = sorted(sizes, key=sizes.get)
    is_sampled = (
        uniform(key_cols, seed, "balance")
        < sizes[minority_label] / sizes[majority_label]
    )
    return labelled_df.filter((F.col("label") == minority_label) | is_sampled)


def with_class_weight(labelled_df: DataFrame) -> DataFrame:
    """Add a ``weight`` that gives both classes the same total, balancing them without dropping rows."""
    sizes = count_by_class(labelled_df)
    class_weights = {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }
    weight = F.when(F.col("label") == 1, class_weights.get(1.0, 1.0)).otherwise(
        class_weights.get(0.0, 1.0)
    )
    return labelled_df.withColumn("weight", weight)
