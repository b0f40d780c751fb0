"""Approximate ROC metrics with bounded error, from one pass over ``label`` and ``score``.

Each class within a group is summarised by 1,000 quantiles. The error is a rank error of about
0.001 per class, so unlike with fixed bins, it does not grow when scores cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.curves import filter_valid_scores
from staycast.operators.ordering import build_cumulative_window
from staycast.operators.sketches import (
    get_sketch_count,
    build_quantile_sketches,
    get_sketch_quantiles,
)

_QUANTILES = 1000
_SKETCH_SIZE = 4096


def _build_quantile_roc_segments(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build each group's ROC curve from its quantiles: one segment per row, at most 2,000 per group.

    A segment ends at ``(fp, tp)`` and spans ``width`` by ``height``, all counted in quantiles.
    """
    scores_by_class = {
        f"class_{c}": F.when(F.col("label") == c, F.col("score")) for c in (0, 1)
    }
    midpoints = [(step + 0.5) / _QUANTILES for step in range(_QUANTILES)]
    quantiles = F.array(
        *(get_sketch_quantiles(sketch_col, midpoints) for sketch_col in scores_by_class)
    )
    score_desc_window = build_cumulative_window(group_cols, [F.desc("score")])
    return (
        build_quantile_sketches(
            filter_valid_scores(scored_df), group_cols, scores_by_class, _SKETCH_SIZE
        )
        .select(
            *group_cols,
            get_sketch_count("class_1").alias("positives"),
            get_sketch_count("class_0").alias("negatives"),
            quantiles.alias("quantiles"),
        )
        .select("*", F.posexplode("quantiles").alias("label", "scores"))
        .withColumn("score", F.explode("scores"))
        .groupBy(*group_cols, "positives", "negatives", "score")
        .agg(F.sum(1 - F.col("label")).alias("width"), F.sum("label").alias("height"))
        .withColumn("fp", F.sum("width").over(score_desc_window))
        .withColumn("tp", F.sum("height").over(score_desc_window))
    )


def estimate_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Estimate each group's ROC AUC to within 0.005.

    Returns ``(*group_cols, positives, negatives, auc_estimate)``. The class counts are exact.
    """
    area = F.sum(F.col("width") * (F.col("tp") - F.col("height") / 2))
    return (
        _build_quantile_roc_segments(scored_df, group_cols)
        .groupBy(*group_cols, "positives", "negatives")
        .agg(F.try_divide(area, F.sum("width") * F.sum("height")).alias("auc_estimate"))
    )


def estimate_roc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), num_steps: int = 100
) -> DataFrame:
    """Estimate each group's ROC curve at ``num_steps + 1`` evenly spaced false positive rates.

    Returns ``(*group_cols, point_no, fpr, tpr)``. Every point is within 0.005 of the true curve.
    Where the curve is vertical, the highest ``tpr`` is used. Groups missing a class are omitted.
    """
    end_fp = F.col("fp")
    width = F.col("width")
    point_no = F.col("point_no")
    first_point = F.ceil((end_fp - width) * num_steps / _QUANTILES).cast("int")
    last_point = F.floor(end_fp * num_steps / _QUANTILES).cast("int")
    fraction_from_end = F.try_divide(
        end_fp * num_steps - point_no * _QUANTILES, width * num_steps
    )
    tpr = (
        F.col("tp") - F.col("height") * F.coalesce(fraction_from_end, F.lit(0.0))
    ) / _QUANTILES
    return (
        _build_quantile_roc_segments(scored_df, group_cols)
        .filter(
            (F.col("positives") > 0)
            & (F.col("negatives") > 0)
            & (first_point <= last_point)
        )
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(*group_cols, "point_no")
        .agg((point_no / num_steps).alias("fpr"), F.max(tpr).alias("tpr"))
    )
