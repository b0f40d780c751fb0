"""Exact ranking metrics for DataFrames with ``label`` and ``score`` columns.

Rows are pre-aggregated by score, so tied scores collapse into one row and one curve point.
Running totals are computed per slice (see ``ordering``), so no task holds an entire group.
Rows are excluded if the label is not 0 or 1, or if the score is null or NaN.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.functions.encoding import is_binary
from staycast.functions.numeric import clip
from staycast.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    slice_by_score,
    sum_preceding_slices,
    build_cumulative_window,
    with_group_sum,
)


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Return rows with a binary label and a score that is neither null nor NaN."""
    return scored_df.filter(
        is_binary("label") & F.col("score").isNotNull() & ~F.isnan("score")
    )


def _class_count_aggs() -> dict[str, Column]:
    label = F.col("label")
    return {"positives": F.count_if(label == 1), "negatives": F.count_if(label == 0)}


def _correct_count_aggs() -> dict[str, Column]:
    label = F.col("label")
    is_correct = F.col("label") == F.col("prediction")
    return {
        "tp": F.count_if(is_correct & (label == 1)),
        "tn": F.count_if(is_correct & (label == 0)),
    }


def _count_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], count_aggs: Mapping[str, Column]
) -> DataFrame:
    valid_df = filter_valid_scores(scored_df)
    counts_df = valid_df.groupBy(*group_cols, "score").agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    return slice_by_score(counts_df, "score", guide=valid_df)


def _cumulative_counts(
    scored_df: DataFrame, group_cols: Sequence[str], count_aggs: Mapping[str, Column]
) -> DataFrame:
    """Return counts per group and score, with group totals and running totals by descending score."""
    return with_running_totals(
        _count_by_score(scored_df, group_cols, count_aggs),
        group_cols,
        [F.desc("score")],
        list(count_aggs),
    )


def _roc_points(
    cumulative_df: DataFrame, group_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    fp = F.col("running_negatives")
    tp = F.col("running_positives")
    zero = F.lit(0).cast("bigint")

    def build_point(threshold: Column, fp_count: Column, tp_count: Column) -> Column:
        return F.struct(
            threshold.alias("threshold"), fp_count.alias("fp"), tp_count.alias("tp")
        )

    point = build_point(F.col("score"), fp, tp)
    origin = build_point(F.lit(None).cast("double"), zero, zero)
    is_top_score = fp + tp == F.col("negatives") + F.col("positives")
    points = F.inline(
        F.when(is_top_score, F.array(origin, point)).otherwise(F.array(point))
    )
    return cumulative_df.select("*", points).select(
        *group_cols,
        "threshold",
        "fp",
        "tp",
        F.try_divide("fp", "total_negatives").alias("fpr"),
        F.try_divide("tp", "total_positives").alias("tpr"),
        *extra_cols,
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group_cols, threshold, fp, tp, fpr, tpr)`` for each distinct score and the origin.

    The origin has a null threshold. A rate is null if its class is absent from the group.
    """
    return _roc_points(
        _cumulative_counts(scored_df, group_cols, _class_count_aggs()), group_cols
    )


def roc_curve_with_areas(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``roc_curve`` with both ``roc_areas`` AUCs on every point, reusing the same counts."""
    positives = F.col("total_positives")
    negatives = F.col("total_negatives").cast("double")
    recall_sum = F.try_divide("total_tp", positives) + F.try_divide(
        "total_tn", negatives
    )
    concordant_pairs = F.col("negatives") * (
        F.col("running_positives") - F.col("positives") / 2
    )
    cumulative_df = _cumulative_counts(
        scored_df, group_cols, _class_count_aggs() | _correct_count_aggs()
    )
    auc_contribution = F.try_divide(concordant_pairs, positives * negatives)
    auc_df = with_group_sum(cumulative_df, group_cols, "auc_score", auc_contribution)
    auc_df = auc_df.withColumn("auc_hard", recall_sum / 2).drop("tp")
    return _roc_points(auc_df, group_cols, ["auc_score", "auc_hard"])


def roc_areas(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per group over rows with a binary ``prediction``.

    Returns ``(*group_cols, positives, negatives, auc_hard, auc_score)``. ``auc_score`` is the
    fraction of (positive, negative) pairs that the score ranks correctly, counting ties as half.
    ``auc_hard`` is the same metric for the 0/1 prediction. Both are null if a class is absent.
    """
    count_aggs = _class_count_aggs() | _correct_count_aggs()
    sum_aggs = [F.sum(name).alias(name) for name in (*count_aggs, "won")]
    positives = F.col("positives")
    negatives = F.col("negatives").cast("double")

    # Count concordant pairs within each slice and then across slices to avoid a join.
    running_positives = F.sum(positives).over(
        build_cumulative_window([SLICE_COLUMN, *group_cols], [F.desc("score")])
    )
    return (
        _count_by_score(
            scored_df.filter(is_binary("prediction")), group_cols, count_aggs
        )
        .withColumn("won", negatives * (running_positives - positives / 2))
        .groupBy(SLICE_COLUMN, *group_cols)
        .agg(*sum_aggs)
        .withColumn(
            "won",
            F.col("won") + negatives * sum_preceding_slices("positives", group_cols),
        )
        .groupBy(*group_cols)
        .agg(*sum_aggs)
        .withColumns({"fn": positives - F.col("tp"), "fp": negatives - F.col("tn")})
        .select(
            *group_cols,
            "positives",
            "negatives",
            metrics.hard_auc().alias("auc_hard"),
            F.try_divide("won", positives * negatives).alias("auc_score"),
        )
    )


def roc_area_intervals(
    scored_df: DataFrame, group_cols: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return AUC confidence intervals as ``(*group_cols, auc_score, std_error, auc_low, auc_high)``.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). It is derived from the
    fraction of the opposite class that each row is correctly ranked against, so pairs are never
    materialized. It is null unless both classes have at least two rows.
    """

    def fraction_above(count_col: str) -> Column:
        return F.try_divide(
            F.col(f"running_{count_col}") - F.col(count_col) / 2, f"total_{count_col}"
        )

    def weighted_mean(count_col: str, value: Column) -> Column:
        return F.try_divide(F.sum(F.col(count_col) * value), F.sum(count_col))

    def variance_of_mean(count_col: str, value: Column) -> Column:
        variance = weighted_mean(count_col, value * value) - F.pow(
            weighted_mean(count_col, value), 2
        )
        return F.try_divide(F.abs(variance), F.sum(count_col) - 1)

    auc = weighted_mean("negatives", fraction_above("positives"))
    std_error = F.sqrt(
        variance_of_mean("negatives", fraction_above("positives"))
        + variance_of_mean("positives", fraction_above("negatives"))
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("std_error")
    return (
        _cumulative_counts(scored_df, group_cols, _class_count_aggs())
        .groupBy(*group_cols)
        .agg(auc.alias("auc_score"), std_error.alias("std_error"))
        .withColumn("auc_low", clip(F.col("auc_score") - margin, 0, 1))
        .withColumn("auc_high", clip(F.col("auc_score") + margin, 0, 1))
    )


def precision_recall_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class 1 precision and recall at each distinct score, plus average precision."""
    tp = F.col("running_positives")
    predicted_positives = tp + F.col("running_negatives")
    weighted_precision = (
        tp / predicted_positives * F.try_divide("positives", "total_positives")
    )
    cumulative_df = _cumulative_counts(scored_df, group_cols, _class_count_aggs())
    return with_group_sum(
        cumulative_df, group_cols, "average_precision", weighted_precision
    ).select(
        *group_cols,
        F.col("score").alias("threshold"),
        predicted_positives.alias("flagged"),
        tp.alias("tp"),
        (tp / predicted_positives).alias("precision_1"),
        F.try_divide(tp, "total_positives").alias("recall_1"),
        "average_precision",
    )


def tune_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    train_filter: Column,
    test_filter: Column,
) -> DataFrame:
    """Select the threshold that maximizes F1 on the training rows and evaluate it on the test rows.

    Scores at or above the threshold predict 1, and F1 ties go to the highest threshold. Both splits
    are counted in the same score ordering, so the ``test_filter`` rows need no second pass. Returns
    ``(*group_cols, threshold, train_f1, tp, fn, tn, fp, test_f1)`` for groups with at least one
    positive training row.
    """
    count_aggs = {
        f"{split}_{label}": F.count_if(split_filter & (F.col("label") == label))
        for split, split_filter in (("tune", train_filter), ("check", test_filter))
        for label in (0, 1)
    }
    train_tp = F.col("running_tune_1")
    train_fp = F.col("running_tune_0")
    candidate = F.struct(
        (2 * train_tp / (train_tp + train_fp + F.col("total_tune_1"))).alias(
            "train_f1"
        ),
        F.col("score").alias("threshold"),
        F.col("running_check_1").alias("tp"),
        (F.col("total_check_1") - F.col("running_check_1")).alias("fn"),
        (F.col("total_check_0") - F.col("running_check_0")).alias("tn"),
        F.col("running_check_0").alias("fp"),
    )
    return (
        _cumulative_counts(
            scored_df.filter(train_filter | test_filter), group_cols, count_aggs
        )
        .filter((F.col("tune_0") + F.col("tune_1") > 0) & (F.col("total_tune_1") > 0))
        .groupBy(*group_cols)
        .agg(F.max(candidate).alias("best"))
        .select(*group_cols, "best.*")
        .select(
            *group_cols,
            "threshold",
            "train_f1",
            *metrics.OUTCOMES,
            metrics.f1(1).alias("test_f1"),
        )
    )


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute mean score, observed rate and mean squared error in equal-width bins over [0, 1]."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.least(F.floor(num_bins * score), F.lit(num_bins - 1)).cast("int")
    return (
        filter_valid_scores(scored_df)
        .groupBy(*group_cols, bin_index.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(score).alias("mean_score"),
            F.avg(label).alias("churn_rate"),
            F.avg((score - label) * (score - label)).alias("squared_error"),
        )
    )
