"""Exact gains tables, computed by sorting only the rows near decile boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.curves import filter_valid_scores
from staycast.operators.lookup import lookup_join
from staycast.operators.ordering import (
    GROUP_SLICE_COLUMN,
    SLICE_COLUMN,
    build_group_slice_key,
    slice_by_score,
    sum_preceding_slices,
    sum_all_slices,
    build_cumulative_window,
)
from staycast.session import checkpointed

_DECILES = 10


def _get_decile(rank: Column) -> Column:
    return F.call_function("div", _DECILES * rank, F.col("total")).cast("int") + 1


def _get_decile_end(decile: Column) -> Column:
    """Return the exclusive end rank of the decile."""
    return F.call_function(
        "div", decile * F.col("total") + _DECILES - 1, F.lit(_DECILES)
    )


def _build_rank_ranges(
    scored_df: DataFrame, group_cols: Sequence[str], tiebreak: str
) -> DataFrame:
    """Split each group's ``total`` ranked rows into ranges of length ``rows`` at offset ``start``.

    Each range either falls within one decile or contains only rows with the same score and label.
    """
    sliced_df = slice_by_score(
        filter_valid_scores(scored_df), "score", tiebreak=tiebreak
    )
    aggs = [
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.min("score").alias("min_score"),
    ]
    slice_stats_df = checkpointed(
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*aggs)
        .withColumn("start", sum_preceding_slices("rows", group_cols))
        .withColumn("total", sum_all_slices("rows", group_cols))
    )

    start, length = F.col("start"), F.col("rows")
    crosses_boundary = _get_decile(start) != _get_decile(start + length - 1)
    boundary_slices_df = slice_stats_df.filter(crosses_boundary).select(
        build_group_slice_key(group_cols), "start", "total"
    )
    slice_window = build_cumulative_window(
        [SLICE_COLUMN, *group_cols], [F.desc("score"), tiebreak, "label"]
    )
    boundary_ranges_df = (
        lookup_join(
            sliced_df.select("*", build_group_slice_key(group_cols)),
            boundary_slices_df,
            GROUP_SLICE_COLUMN,
        )
        .groupBy(
            *group_cols, SLICE_COLUMN, "start", "total", "score", tiebreak, "label"
        )
        .agg(*aggs)
        .withColumn("start", start + F.sum(length).over(slice_window) - length)
    )
    return slice_stats_df.filter(~crosses_boundary).unionByName(
        boundary_ranges_df.select(*slice_stats_df.columns)
    )


def build_gains_table(
    scored_df: DataFrame, group_cols: Sequence[str], tiebreak: str
) -> DataFrame:
    """Split each group into deciles by descending ``score``, then ascending numeric ``tiebreak``.

    Returns ``(*group_cols, decile, row_count, churners, min_score, captured, lift)``. ``captured``
    is the cumulative fraction of the group's positives up to and including the decile.
    """
    start = F.col("start")
    end = F.col("start") + F.col("rows")
    decile = F.col("decile")
    overlap = F.least(end, _get_decile_end(decile)) - F.greatest(
        start, _get_decile_end(decile - 1)
    )
    deciles_df = (
        _build_rank_ranges(
            scored_df.select(*group_cols, "label", "score", tiebreak),
            group_cols,
            tiebreak,
        )
        .withColumn(
            "decile", F.explode(F.sequence(_get_decile(start), _get_decile(end - 1)))
        )
        .filter(overlap > 0)
        .groupBy(*group_cols, "decile")
        .agg(
            F.sum(overlap).alias("row_count"),
            F.sum(F.least(overlap, "positives")).alias("churners"),
            F.min("min_score").alias("min_score"),
        )
    )

    group_window = Window.partitionBy(*group_cols)
    total_churners = F.sum("churners").over(group_window)
    cumulative_churners = F.sum("churners").over(
        build_cumulative_window(group_cols, ["decile"])
    )
    decile_rate = F.col("churners") / F.col("row_count")
    group_rate = total_churners / F.sum("row_count").over(group_window)
    return deciles_df.withColumns(
        {
            "captured": F.try_divide(cumulative_churners, total_churners),
            "lift": F.try_divide(decile_rate, group_rate),
        }
    )
