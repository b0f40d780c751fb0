"""Binary classification metrics, as expressions over ``tp``, ``fn``, ``tn`` and ``fp``.

Class 1 is the positive class. Division by zero returns 0, so a model that never predicts a class
still gets a full report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.numeric import safe_divide

# The (label, prediction) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1.0, 1.0), "fn": (1.0, 0.0), "tn": (0.0, 0.0), "fp": (0.0, 1.0)}
OUTCOME_SCHEMA = ", ".join(f"{name} bigint" for name in OUTCOMES)

_OUTCOME_BY_PAIR = {pair: name for name, pair in OUTCOMES.items()}


def outcome_count_aggs() -> list[Column]:
    """Return aggregates that compute the confusion matrix from ``label`` and ``prediction``."""
    return [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]


def outcome_sum_aggs() -> list[Column]:
    """Return aggregates that sum precomputed confusion matrix counts."""
    return [F.sum(name).alias(name) for name in OUTCOMES]


def confusion_count(label: int, prediction: int) -> Column:
    """Return the number of rows with the given label and prediction."""
    return F.col(_OUTCOME_BY_PAIR[label, prediction])


def support(label: int) -> Column:
    """Return the number of rows whose true class is ``label``."""
    return confusion_count(label, 0) + confusion_count(label, 1)


def predicted_count(label: int) -> Column:
    """Return the number of rows predicted as ``label``."""
    return confusion_count(0, label) + confusion_count(1, label)


def total_count() -> Column:
    """Return the total number of rows."""
    return support(0) + support(1)


def precision(label: int) -> Column:
    """Return the fraction of predictions of ``label`` that are correct."""
    return safe_divide(confusion_count(label, label), predicted_count(label))


def recall(label: int) -> Column:
    """Return the fraction of rows of class ``label`` that are predicted correctly."""
    return safe_divide(confusion_count(label, label), support(label))


def f1(label: int) -> Column:
    """Return the harmonic mean of precision and recall for ``label``."""
    return safe_divide(
        2 * confusion_count(label, label), support(label) + predicted_count(label)
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions, which equals support-weighted recall."""
    return safe_divide(confusion_count(0, 0) + confusion_count(1, 1), total_count())


def weighted_precision() -> Column:
    """Return the mean per-class precision, weighted by support."""
    return safe_divide(
        precision(1) * support(1) + precision(0) * support(0), total_count()
    )


def weighted_f1() -> Column:
    """Return the mean per-class F1 score, weighted by support."""
    return safe_divide(f1(1) * support(1) + f1(0) * support(0), total_count())


def macro_recall() -> Column:
    """Return the unweighted mean of per-class recall."""
    return (recall(0) + recall(1)) / 2


def hard_auc() -> Column:
    """Return the ROC AUC of 0/1 predictions (macro recall), or null if a class is absent."""
    return F.when((support(0) > 0) & (support(1) > 0), macro_recall())


def report_metrics() -> dict[str, Column]:
    """Return the ten classification report metrics, keyed by column name."""
    return {
        "precision_1": precision(1),
        "precision_0": precision(0),
        "weighted_precision": weighted_precision(),
        "recall_1": recall(1),
        "recall_0": recall(0),
        "weighted_recall": accuracy(),
        "f1_1": f1(1),
        "f1_0": f1(0),
        "weighted_f1": weighted_f1(),
        "accuracy": accuracy(),
    }


def comparison_metrics() -> dict[str, Column]:
    """Return the five model comparison metrics, keyed by column name."""
    return {
        "auc_hard": hard_auc(),
        "accuracy": accuracy(),
        "f1": weighted_f1(),
        "precision": weighted_precision(),
        "recall": accuracy(),
    }
