"""Approximate statistics from mergeable sketches, in one pass and without shuffling input rows.

Sketches are merged in two stages. With a single stage, one task would have to read a sketch from
each of the hundreds of thousands of tasks that scan a very large table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from staycast.functions.numeric import double_array, finite
from staycast.operators.columns import aggregate_per_column
from staycast.session import get_shuffle_parallelism

_MAX_SALT_BUCKETS = 1024
_MAX_QUANTILE_SKETCH_SIZE = 65535


def _group_with_salt(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    num_salt_buckets = min(get_shuffle_parallelism(df.sparkSession), _MAX_SALT_BUCKETS)
    return df.withColumn("_lane", F.spark_partition_id() % num_salt_buckets).groupBy(
        *group_cols, "_lane"
    )


def build_quantile_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    size: int,
) -> DataFrame:
    """Build a KLL sketch of each expression's non-null values, returning one row per group.

    A sketch is exact up to ``size`` values. Beyond that, the rank error is less than about
    ``3 / size`` with 99% confidence (Karnin, Lang and Liberty, 2016).
    """
    size = min(size, _MAX_QUANTILE_SKETCH_SIZE)
    values_df = df.select(
        *group_cols,
        *(expr.cast("double").alias(name) for name, expr in value_exprs.items()),
    )
    return (
        _group_with_salt(values_df, group_cols)
        .agg(*(F.kll_sketch_agg_double(name, size).alias(name) for name in value_exprs))
        .groupBy(*group_cols)
        .agg(*(F.kll_merge_agg_double(name, size).alias(name) for name in value_exprs))
    )


def get_sketch_count(sketch_col: str) -> Column:
    """Return the exact number of values added to a quantile sketch."""
    return F.kll_sketch_get_n_double(sketch_col)


def get_sketch_quantiles(sketch_col: str, ranks: Sequence[float]) -> Column:
    """Return the quantile at each rank in [0, 1], or null if the sketch is empty."""
    quantiles = F.kll_sketch_get_quantile_double(sketch_col, double_array(ranks))
    return F.when(get_sketch_count(sketch_col) > 0, quantiles).alias(sketch_col)


def estimate_equal_frequency_cuts(
    df: DataFrame, columns: Sequence[str], num_bins: int = 32, size: int = 16384
) -> DataFrame:
    """Estimate cut points that split each column's finite values into equal-frequency bins.

    Returns ``(column_name, cut_no, value_count, cut_value)``. The default size targets a rank
    error of 0.0002, well below 0.001.
    """
    sketches_df = build_quantile_sketches(
        df, [], {name: finite(name) for name in columns}, size
    )
    cuts = get_sketch_quantiles("sketch", [i / num_bins for i in range(1, num_bins)])
    return (
        sketches_df.unpivot([], list(columns), "column_name", "sketch")
        .select("*", F.posexplode(cuts).alias("place", "cut_value"))
        .select(
            "column_name",
            (F.col("place") + 1).alias("cut_no"),
            get_sketch_count("sketch").alias("value_count"),
            "cut_value",
        )
    )


def estimate_distinct_counts(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return ``(column_name, value_count, distinct_estimate)`` for each column, using HyperLogLog.

    ``precision`` is the base 2 logarithm of the number of registers. The default has a standard
    error of 0.6%.
    """
    hashes_df = df.select(
        *(F.when(F.isnotnull(name), F.xxhash64(name)) for name in df.columns)
    )
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    partial_sketches_df = _group_with_salt(hashes_df.toDF(*aliases), []).agg(
        *(F.count(name).alias(f"{name}_count") for name in aliases),
        *(F.hll_sketch_agg(name, precision).alias(name) for name in aliases),
    )

    def merge_partials(name: str) -> tuple[Column, Column]:
        return F.zeroifnull(F.sum(f"{name}_count")), F.hll_union_agg(name)

    aggs_by_column = dict(zip(df.columns, map(merge_partials, aliases), strict=True))
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the
    # estimate depend only on the set of values.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return aggregate_per_column(
        partial_sketches_df, ["value_count", "sketch"], aggs_by_column
    ).select("column_name", "value_count", estimate.alias("distinct_estimate"))
