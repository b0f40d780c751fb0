"""Univariate statistics: density estimates, segment rates, class separation and drift.

Rows are pre-aggregated by column and distinct value, so frequent values add no downstream cost.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast.functions.numeric import aggregate_with_scaling, pearson
from staycast.operators.columns import unpivot_finite_values, with_feature_names
from staycast.operators.ordering import with_running_totals, slice_by_order
from staycast.operators.profile import profile_columns
from staycast.session import create_small_df

_MIN_DENSITY = 1e-12
_NEGLIGIBLE_DENSITY = _MIN_DENSITY * 2**-53
_MIN_BANDWIDTH = 1e-280
_MARGIN_BANDWIDTHS = 3
_GRID_SCHEMA = (
    "slot int, column_name string, start double, step double, "
    "bandwidth double, reach double, scale double"
)


def _build_density_grid(stats: Row, num_points: int) -> tuple:
    """Build one row matching ``_GRID_SCHEMA``.

    ``reach`` is the kernel cutoff radius: values farther from a point cannot affect its density.
    """
    bandwidth = stats.stddev * stats.value_count ** (-1 / 5)
    start = stats.min_value - _MARGIN_BANDWIDTHS * bandwidth
    step = (stats.max_value + _MARGIN_BANDWIDTHS * bandwidth - start) / (num_points - 1)
    if not math.isfinite(step) or bandwidth < _MIN_BANDWIDTH:
        raise ValueError(
            f"the density of {stats.column_name} is beyond the range of doubles"
        )
    kernel_peak = 1 / (bandwidth * math.sqrt(math.tau))
    radius = bandwidth * math.sqrt(2 * math.log1p(kernel_peak / _NEGLIGIBLE_DENSITY))
    scale = kernel_peak / stats.value_count
    return stats.position, stats.column_name, start, step, bandwidth, radius, scale


def compute_density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Return each column's Gaussian KDE as ``(column_name, point_no, x, bandwidth, density)``.

    The bandwidth follows Scott's rule, and the grid extends three bandwidths past the min and max.
    Densities below 1e-12 are reported as 0. Constant and empty columns are skipped.
    """
    stats = profile_columns(df.select(*columns)).collect()
    non_constant_stats = [row for row in stats if row.stddev]
    grids_df = create_small_df(
        df.sparkSession,
        (_build_density_grid(row, num_points) for row in non_constant_stats),
        _GRID_SCHEMA,
    )

    value, start, step, radius = map(F.col, ("value", "start", "step", "reach"))
    first_point = F.greatest(F.floor((value - radius - start) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((value + radius - start) / step), F.lit(num_points - 1)
    ).cast("int")
    x = start + F.col("point_no") * step
    z = (x - value) / F.col("bandwidth")
    densities_df = (
        unpivot_finite_values(df, columns)
        .groupBy("slot", "value")
        .count()
        .join(F.broadcast(grids_df), "slot")
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy("slot", "point_no")
        .agg(
            F.sum(F.col("count") * F.col("scale") * F.exp(-z * z / 2)).alias("density")
        )
    )

    density = F.when(F.col("density") >= _MIN_DENSITY, F.col("density")).otherwise(0.0)
    return (
        grids_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .join(densities_df, ["slot", "point_no"], "left")
        .select(
            "column_name",
            "point_no",
            x.alias("x"),
            "bandwidth",
            density.alias("density"),
        )
    )


def compute_segment_rates(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the churn rate (fraction with ``label`` 1) and lift for each value of each column.

    Returns ``(column_name, segment, row_count, churners, churn_rate, lift)``. Nulls form their own
    segment.
    """
    segments = F.posexplode(F.array(*(F.col(name).cast("string") for name in columns)))
    segment_rate = F.col("churners") / F.col("row_count")
    overall_rate = labelled_df.agg(F.avg("label")).scalar()
    return (
        labelled_df.select("label", segments.alias("slot", "segment"))
        .groupBy("slot", "segment")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("label") == 1).alias("churners"),
        )
        .select(
            F.get(F.lit(list(columns)), "slot").alias("column_name"),
            "segment",
            "row_count",
            "churners",
            segment_rate.alias("churn_rate"),
            F.try_divide(segment_rate, overall_rate).alias("lift"),
        )
    )


def _aggregate_by_label(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-label counts and sums for each column and distinct value, with running totals."""
    aggs = {}
    for label in (0, 1):
        aggs[f"rows_{label}"] = F.count_if(F.col("label") == label)
        aggs[f"sum_{label}"] = aggs[f"rows_{label}"] * F.col("value")
    aggregated_df = (
        unpivot_finite_values(labelled_df, columns, keep=["label"])
        .groupBy("slot", "value")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    sliced_df = slice_by_order(aggregated_df, ["slot", "value"])
    return with_running_totals(sliced_df, ["slot"], ["value"], list(aggs))


def compute_class_separation(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure how well each individual feature separates the two ``label`` classes.

    Returns ``(feature_name, mean_0, mean_1, correlation, auc)``: the class means, the Pearson
    correlation with the label, and the exact ROC AUC of the feature used as a score.
    """
    negatives = F.col("rows_0").cast("double")
    positives = F.col("rows_1").cast("double")
    total_rows = F.col("total_rows_0") + F.col("total_rows_1")
    centred = (
        F.col("value") - (F.col("total_sum_0") + F.col("total_sum_1")) / total_rows
    )
    positive_rate = F.col("total_rows_1") / total_rows
    total_pairs = F.sum(negatives) * F.sum(positives)

    def compute_correlation(scale: float) -> Column:
        scaled = centred * scale
        return pearson(
            F.sum(
                scaled * (positives * (1 - positive_rate) - negatives * positive_rate)
            ),
            F.sum((negatives + positives) * scaled * scaled),
            total_pairs / F.sum(negatives + positives),
        )

    correlation = aggregate_with_scaling(F.col("value"), compute_correlation)
    concordant_pairs = F.sum(positives * (F.col("running_rows_0") - negatives / 2))
    feature_stats_df = (
        _aggregate_by_label(labelled_df, features)
        .groupBy("slot")
        .agg(
            F.try_divide(F.sum("sum_0"), F.sum(negatives)).alias("mean_0"),
            F.try_divide(F.sum("sum_1"), F.sum(positives)).alias("mean_1"),
            F.when(F.count("*") > 1, correlation).alias("correlation"),
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )
    return with_feature_names(feature_stats_df, features)


def compute_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's count and mean per split, and the exact Kolmogorov-Smirnov distance."""
    combined_df = train_df.select(*features, F.lit(0).alias("label")).unionByName(
        test_df.select(*features, F.lit(1).alias("label"))
    )
    ecdfs = [
        F.try_divide(f"running_rows_{split}", f"total_rows_{split}") for split in (0, 1)
    ]
    feature_stats_df = (
        _aggregate_by_label(combined_df, features)
        .groupBy("slot")
        .agg(
            F.sum("rows_0").alias("train_values"),
            F.sum("rows_1").alias("test_values"),
            F.try_divide(F.sum("sum_0"), F.sum("rows_0")).alias("train_mean"),
            F.try_divide(F.sum("sum_1"), F.sum("rows_1")).alias("test_mean"),
            F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("distance"),
        )
    )
    return with_feature_names(feature_stats_df, features).fillna(
        0, ["train_values", "test_values"]
    )
