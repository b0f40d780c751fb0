"""Confusion matrices and classification reports for DataFrames with ``label`` and ``prediction``.

``count_outcomes`` scans the input once. All metrics are derived from its small aggregated result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.functions.encoding import is_binary
from staycast.operators.columns import round_doubles


def count_label_prediction_pairs(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` per group, label and prediction, including null and non-binary values."""
    return scored_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def filter_valid_outcomes(scored_df: DataFrame) -> DataFrame:
    """Return rows whose label and prediction are each 0 or 1."""
    return scored_df.filter(is_binary("label") & is_binary("prediction"))


def count_outcomes(
    scored_df: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``tp``, ``fn``, ``tn`` and ``fp`` per group.

    Rows that ``filter_valid_outcomes`` would drop are not counted.
    """
    return scored_df.groupBy(*group_cols).agg(*metrics.outcome_count_aggs())


def _unpivot_by_class(
    outcomes_df: DataFrame, class_metrics: Sequence[dict[str, Column]]
) -> DataFrame:
    class_structs = [
        F.struct(
            F.lit(float(label)).alias("label"),
            *(expr.alias(name) for name, expr in metric_exprs.items()),
        )
        for label, metric_exprs in enumerate(class_metrics)
    ]
    return outcomes_df.select("*", F.inline(F.array(*class_structs))).drop(
        *metrics.OUTCOMES
    )


def to_confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Build the confusion matrix with a row per actual ``label`` and a column per predicted class."""
    cells = [
        {f"predicted_{p}": metrics.confusion_count(label, p) for p in (0, 1)}
        for label in (0, 1)
    ]
    return _unpivot_by_class(outcomes_df, cells)


def compute_class_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Compute support, predicted count, precision, recall and F1, with one row per class."""
    class_metrics = [
        {
            "support": metrics.support(label),
            "predicted": metrics.predicted_count(label),
            "class_precision": metrics.precision(label),
            "class_recall": metrics.recall(label),
            "f1": metrics.f1(label),
        }
        for label in (0, 1)
    ]
    return _unpivot_by_class(outcomes_df, class_metrics)


def with_classification_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Add accuracy, plus per-class and support-weighted precision, recall and F1."""
    return outcomes_df.withColumns(metrics.report_metrics())


def pivot_metrics_by_split(
    outcomes_df: DataFrame,
    metric_exprs: Mapping[str, Column],
    splits: Sequence[str] = ("train", "test"),
    places: int = 3,
) -> DataFrame:
    """Pivot outcomes on ``split_name`` into rounded ``<metric>_<split>`` columns.

    The remaining columns of ``outcomes_df`` are the grouping keys. A missing split yields nulls.
    """
    group_cols = [
        name
        for name in outcomes_df.columns
        if name not in ("split_name", *metrics.OUTCOMES)
    ]
    pivot_aggs = [
        F.max(F.when(F.col("split_name") == split, expr)).alias(f"{name}_{split}")
        for name, expr in metric_exprs.items()
        for split in splits
    ]
    filtered_df = outcomes_df.filter(F.col("split_name").isin(*splits))
    return round_doubles(filtered_df.groupBy(*group_cols).agg(*pivot_aggs), places)


def count_outcomes_by_attribute(
    scored_df: DataFrame,
    attributes_df: DataFrame,
    join_key: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count outcomes per group and attribute value.

    ``attributes_df`` must be unique on ``join_key``. Rows are pre-aggregated before the join, so a
    hot key contributes only one row per group. Null and unmatched keys get null attributes.
    """
    attribute_cols = [name for name in attributes_df.columns if name != join_key]
    return (
        count_outcomes(scored_df, [*group_cols, join_key])
        .join(attributes_df, join_key, "left")
        .groupBy(*group_cols, *attribute_cols)
        .agg(*metrics.outcome_sum_aggs())
    )
