"""Exact running totals over groups that are too large for one task.

A window partitioned by group sorts a whole group in one task. Here the ordered rows are first split
into slices (contiguous ranges) of about equal size. Running totals are computed within each slice,
then offset by the totals of the preceding slices. Slice boundaries affect only load balancing,
never the result.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.functions.numeric import double_array
from staycast.operators.sketches import build_quantile_sketches, get_sketch_quantiles
from staycast.session import checkpointed, get_shuffle_parallelism

SLICE_COLUMN = "_slice"
GROUP_SLICE_COLUMN = "_cell"

_MIN_SLICES = 256
_SLICES_PER_TASK = 4


def slice_by_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add slice ids that increase with ``order_by``, which may use any columns.

    The rows are range partitioned and checkpointed, so ``df`` is computed once. This suits
    aggregates that are much smaller than their input.
    """
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def slice_by_score(
    df: DataFrame,
    score_col: str,
    *,
    tiebreak: str | None = None,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add slice ids that increase as ``score_col`` decreases, without shuffling the rows.

    The cut points are quantiles of ``guide`` (by default ``df``), so they adapt to skewed score
    distributions. With a numeric ``tiebreak``, a score that is frequent enough to span several
    slices is split across them by ascending ``tiebreak``.
    """
    # Subtracting from zero normalises signed zeros to +0.0, which keeps them in one slice.
    sort_keys = [0.0 - F.col(score_col), *([F.col(tiebreak)] if tiebreak else [])]
    cuts = _compute_cut_points(df if guide is None else guide, sort_keys)
    if not tiebreak:
        return _with_bucket(
            df, sort_keys[0], _build_bucket_edges(cuts[0]), SLICE_COLUMN
        )

    cut_counts = Counter(cuts[0])
    tie_upper_bounds = [
        math.nextafter(cut, math.inf) for cut, count in cut_counts.items() if count > 1
    ]
    edges = _build_bucket_edges([*cut_counts, *tie_upper_bounds])
    tie_edges = _build_bucket_edges(cuts[1])
    bucketed_df = _with_bucket(
        _with_bucket(df, sort_keys[0], edges, SLICE_COLUMN),
        sort_keys[1],
        tie_edges,
        "_tie",
    )

    num_subslices = F.get(
        double_array(cut_counts.get(edge, 1) for edge in edges), SLICE_COLUMN
    )
    subslice_id = F.floor(num_subslices * F.col("_tie") / len(tie_edges))
    slice_id = F.col(SLICE_COLUMN).cast("bigint") * (len(cuts[0]) + 1) + subslice_id
    return bucketed_df.withColumn(SLICE_COLUMN, slice_id).drop("_tie")


def _compute_cut_points(
    df: DataFrame, sort_keys: Sequence[Column]
) -> list[list[float]]:
    num_slices = max(
        _MIN_SLICES, _SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    )
    key_exprs = {f"key_{i}": key for i, key in enumerate(sort_keys)}
    ranks = [i / num_slices for i in range(1, num_slices)]
    sketches_df = build_quantile_sketches(df, [], key_exprs, size=2 * num_slices)
    quantiles_row = sketches_df.select(
        *(get_sketch_quantiles(name, ranks) for name in key_exprs)
    ).first()
    return [cuts or [] for cuts in quantiles_row]


def _build_bucket_edges(cuts: Iterable[float]) -> list[float]:
    # Zero is always an edge because a Bucketizer needs at least two buckets.
    return sorted({-math.inf, 0.0, math.inf, *cuts})


def _with_bucket(
    df: DataFrame, value: Column, edges: list[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=edges, inputCol="_value", outputCol=output_col, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value.cast("double")))
    return bucketed_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "_value"
    )


def build_group_slice_key(group_cols: Sequence[str]) -> Column:
    """Combine the slice id and group columns into a struct, for use as a null-safe join key."""
    return F.struct(SLICE_COLUMN, *group_cols).alias(GROUP_SLICE_COLUMN)


def build_cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window whose frame runs from the start of the partition to the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_preceding_slices(column: str, group_cols: Sequence[str]) -> Column:
    """Sum ``column`` over the group's preceding slices. Expects one row per group and slice."""
    return F.sum(column).over(
        build_cumulative_window(group_cols, [SLICE_COLUMN])
    ) - F.col(column)


def sum_all_slices(column: str, group_cols: Sequence[str]) -> Column:
    """Sum ``column`` over all the group's slices. Expects one row per group and slice."""
    return F.sum(column).over(Window.partitionBy(*group_cols))


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<w>`` and ``total_<w>`` for each weight column ``w``.

    These are the group's cumulative sum of ``w``, including the current row, and its overall sum.
    ``sliced_df`` must come from one of the slicing functions, and ``order_by`` must be consistent
    with its slice order.
    """
    offsets_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            build_group_slice_key(group_cols),
            *(
                sum_preceding_slices(w, group_cols).alias(f"before_{w}")
                for w in weight_cols
            ),
            *(sum_all_slices(w, group_cols).alias(f"total_{w}") for w in weight_cols),
        )
    )
    payload_cols = [
        name for name in sliced_df.columns if name not in (*group_cols, SLICE_COLUMN)
    ]
    slice_window = build_cumulative_window([GROUP_SLICE_COLUMN], order_by)
    return (
        sliced_df.select(build_group_slice_key(group_cols), *payload_cols)
        .withColumns({f"inside_{w}": F.sum(w).over(slice_window) for w in weight_cols})
        .join(offsets_df, GROUP_SLICE_COLUMN)
        .select(
            GROUP_SLICE_COLUMN,
            f"{GROUP_SLICE_COLUMN}.*",
            *payload_cols,
            *(
                (F.col(f"before_{w}") + F.col(f"inside_{w}")).alias(f"running_{w}")
                for w in weight_cols
            ),
            *(f"total_{w}" for w in weight_cols),
        )
    )


def with_group_sum(
    totals_df: DataFrame, group_cols: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the group's sum of ``value`` to each row of a ``with_running_totals`` result.

    The sum is joined back per slice, so a large group is never shuffled into a single partition.
    """
    sums_df = (
        totals_df.groupBy(GROUP_SLICE_COLUMN)
        .agg(F.sum(value).alias(output_col))
        .select(GROUP_SLICE_COLUMN, f"{GROUP_SLICE_COLUMN}.*", output_col)
        .select(
            GROUP_SLICE_COLUMN, sum_all_slices(output_col, group_cols).alias(output_col)
        )
    )
    return totals_df.join(sums_df, GROUP_SLICE_COLUMN)
