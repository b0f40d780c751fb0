"""Pairwise statistics for numeric columns: correlations and joint histograms.

Sixteen columns make 120 pairs. Exploding to one row per pair would multiply the row count by that,
so each task reduces its Arrow batches to one partial aggregate per pair and Spark merges them.
The task functions are closures, so executors do not need this package installed.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import finite, pearson
from staycast.session import create_small_df

_MOMENTS_SCHEMA = (
    "x int, y int, n bigint, unit_x double, unit_y double, mean_x double, mean_y double, "
    "xx double, yy double, xy double"
)
_MIN_SCALE = 2.0**-1022
_HISTOGRAM_SCHEMA = "x int, y int, x_bin int, y_bin int, row_count bigint"


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite(name).alias(name) for name in columns))


def _get_index_pairs(columns: Sequence[str]) -> np.ndarray:
    return np.array(list(combinations(range(len(columns)), 2)), np.int32).reshape(-1, 2)


def _get_pair_names(columns: Sequence[str]) -> list[Column]:
    names = F.lit(list(columns))
    return [F.get(names, "x").alias("column_x"), F.get(names, "y").alias("column_y")]


def _compute_partition_moments(df: DataFrame) -> DataFrame:
    """Compute the count, means and centred sums of products per partition and column pair.

    Only rows with both values present are used. Each column is scaled by a power of two near its
    largest absolute value, so that squares neither overflow nor underflow.
    """
    pairs = _get_index_pairs(df.columns)

    def compute_scale(values: np.ndarray, current_scale: float) -> float:
        return math.ldexp(
            0.5, math.frexp(max(values.max(), -values.min(), current_scale))[1]
        )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Shift values by the pair's first observation. This keeps the sums numerically stable for
        # values far from zero, and exactly zero for a constant column.
        shifts = np.zeros((len(pairs), 2))
        scales = np.full((len(pairs), 2), _MIN_SCALE)
        sums = np.zeros((len(pairs), 6))
        for batch in batches:
            arrays = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in arrays]
            for (i, j), shift, scale, pair_sums in zip(
                pairs, shifts, scales, sums, strict=True
            ):
                both_valid = valid_masks[i] & valid_masks[j]
                x = arrays[i][both_valid]
                y = arrays[j][both_valid]
                if not len(x):
                    continue
                if not pair_sums[0]:
                    shift[:] = x[0], y[0]
                new_scale = compute_scale(x, scale[0]), compute_scale(y, scale[1])
                ratio_x, ratio_y = scale / new_scale
                pair_sums *= (
                    1,
                    ratio_x,
                    ratio_y,
                    ratio_x * ratio_x,
                    ratio_y * ratio_y,
                    ratio_x * ratio_y,
                )
                scale[:] = new_scale
                x = x / scale[0] - shift[0] / scale[0]
                y = y / scale[1] - shift[1] / scale[1]
                pair_sums += len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y

        has_rows = sums[:, 0] > 0
        n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums[has_rows].T
        yield pa.record_batch(
            {
                "x": pairs[has_rows, 0],
                "y": pairs[has_rows, 1],
                "n": n.astype(np.int64),
                "unit_x": scales[has_rows, 0],
                "unit_y": scales[has_rows, 1],
                "mean_x": shifts[has_rows, 0] / scales[has_rows, 0] + sum_x / n,
                "mean_y": shifts[has_rows, 1] / scales[has_rows, 1] + sum_y / n,
                "xx": sum_xx - sum_x * sum_x / n,
                "yy": sum_yy - sum_y * sum_y / n,
                "xy": sum_xy - sum_x * sum_y / n,
            }
        )

    return df.mapInArrow(accumulate_moments, _MOMENTS_SCHEMA)


def _compute_correlations_by_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pair_window = Window.partitionBy("x", "y")
    n = F.col("n")

    def subtract_pooled_mean(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(n * F.col(mean_col)).over(pair_window) / F.sum(
            n
        ).over(pair_window)

    def merge_comoments(a: str, b: str) -> Column:
        return F.sum(F.col(a + b) + n * F.col(f"offset_{a}") * F.col(f"offset_{b}"))

    def has_variance(a: str) -> Column:
        return (F.max(a + a) > 0) | (F.min(f"mean_{a}") < F.max(f"mean_{a}"))

    scale_ratios = {
        a: F.col(f"unit_{a}") / F.max(f"unit_{a}").over(pair_window) for a in "xy"
    }
    rescaled_moments = {f"mean_{a}": F.col(f"mean_{a}") * scale_ratios[a] for a in "xy"}
    rescaled_moments |= {
        a + b: F.col(a + b) * scale_ratios[a] * scale_ratios[b]
        for a, b in ("xx", "yy", "xy")
    }
    correlation = pearson(
        merge_comoments("x", "y"), merge_comoments("x", "x"), merge_comoments("y", "y")
    )
    return (
        _compute_partition_moments(_nullify_non_finite(df, columns))
        .withColumns(rescaled_moments)
        .withColumns(
            {
                "offset_x": subtract_pooled_mean("mean_x"),
                "offset_y": subtract_pooled_mean("mean_y"),
            }
        )
        .groupBy("x", "y")
        .agg(
            F.sum(n).alias("pair_rows"),
            F.when(has_variance("x") & has_variance("y"), correlation).alias(
                "correlation"
            ),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_x, column_y, pair_rows, correlation)`` for each pair of ``columns``.

    Each pair uses the rows in which both its values are finite. The Pearson correlation is null if
    either column is constant on those rows.
    """
    pairs_df = create_small_df(
        df.sparkSession, _get_index_pairs(columns).tolist(), "x int, y int"
    )
    return pairs_df.join(
        _compute_correlations_by_index(df, columns), ["x", "y"], "left"
    ).select(
        *_get_pair_names(columns),
        F.coalesce("pair_rows", F.lit(0)).alias("pair_rows"),
        "correlation",
    )


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.99
) -> DataFrame:
    """Find columns whose absolute correlation with an earlier column is at least ``threshold``.

    Returns ``(column_name, duplicates, correlation)``, where ``duplicates`` is the earliest match.
    """
    return (
        _compute_correlations_by_index(df, columns)
        .filter(F.abs("correlation").between(threshold, 1))
        .groupBy("y")
        .agg(F.min("x").alias("x"), F.min_by("correlation", "x").alias("correlation"))
        .select(*reversed(_get_pair_names(columns)), "correlation")
        .toDF("column_name", "duplicates", "correlation")
    )


def compute_joint_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Return ``(column_x, column_y, x_bin, y_bin, row_count)`` for each pair's non-empty cells.

    Each column gets ``num_bins`` equal-width bins between its finite minimum and maximum.
    """
    finite_df = _nullify_non_finite(df, columns)
    ranges = finite_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()
    lows, highs = np.array(list(ranges), np.float64).T
    pairs = _get_index_pairs(columns)
    grid_size = num_bins + 1

    def assign_bins(values: np.ndarray, low: float, high: float) -> np.ndarray:
        """Return each value's bin index. Missing values go to an extra bin that is dropped later."""
        with np.errstate(invalid="ignore", over="ignore"):
            scaled = num_bins * (values - low) / (high - low) if low < high else 0.0
        return np.where(
            np.isnan(values), num_bins, np.fmin(scaled, num_bins - 1)
        ).astype(np.intp)

    def accumulate_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(pairs), grid_size * grid_size), np.int64)
        for batch in batches:
            arrays = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            bin_indices = list(map(assign_bins, arrays, lows, highs))
            row_offsets = [column * grid_size for column in bin_indices]
            for (i, j), pair_counts in zip(pairs, counts, strict=True):
                pair_counts += np.bincount(
                    row_offsets[i] + bin_indices[j], minlength=grid_size * grid_size
                )

        histograms = counts.reshape(len(pairs), grid_size, grid_size)[
            :, :num_bins, :num_bins
        ]
        pair_index, x_bin, y_bin = np.nonzero(histograms)
        yield pa.record_batch(
            {
                "x": pairs[pair_index, 0],
                "y": pairs[pair_index, 1],
                "x_bin": x_bin.astype(np.int32),
                "y_bin": y_bin.astype(np.int32),
                "row_count": histograms[pair_index, x_bin, y_bin],
            }
        )

    return (
        finite_df.mapInArrow(accumulate_histograms, _HISTOGRAM_SCHEMA)
        .groupBy("x", "y", "x_bin", "y_bin")
        .agg(F.sum("row_count").alias("row_count"))
        .select(*_get_pair_names(columns), "x_bin", "y_bin", "row_count")
    )
