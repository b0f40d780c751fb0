"""DuckDB reference queries for the evaluation jobs."""

from staycast.plans.inputs_sql import (
    ALL_SUBSCRIBERS,
    VALID_OUTCOMES,
    METRIC_EXPRESSIONS,
    OUTCOME_COUNTS,
    safe_divide,
)

MISSED_CHURNERS = """
SELECT score_id, customer_id, model_name, split_name, probability[2] AS score
FROM score_log WHERE label = 1 AND prediction = 0
"""

CONFUSION_COUNTS = """
SELECT model_name, label, prediction, count(*) AS row_count FROM score_log GROUP BY ALL
"""

_FOR_BOTH_CLASSES = (
    f"(SELECT *, unnest([0::double, 1::double]) AS class FROM {VALID_OUTCOMES})"
)

CONFUSION_MATRICES = f"""
SELECT model_name, split_name, class AS label,
    count(*) FILTER (log.label = class AND prediction = 0) AS predicted_0,
    count(*) FILTER (log.label = class AND prediction = 1) AS predicted_1
FROM {_FOR_BOTH_CLASSES} AS log GROUP BY model_name, split_name, class
"""

CLASS_METRICS = f"""
SELECT model_name, class AS label, support, predicted,
    {safe_divide("hits", "predicted")} AS class_precision, {safe_divide("hits", "support")} AS class_recall,
    {safe_divide("2 * class_precision * class_recall", "class_precision + class_recall")} AS f1
FROM (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS hits
    FROM {_FOR_BOTH_CLASSES} GROUP BY ALL
)
"""

CLASSIFICATION_REPORT = f"""
SELECT *, {METRIC_EXPRESSIONS} FROM (SELECT model_name, split_name, {OUTCOME_COUNTS} FROM {VALID_OUTCOMES} GROUP BY ALL)
"""

_COMPARISON_METRICS = {
    "auc_hard": "if(tp + fn > 0 AND tn + fp > 0, (recall_0 + recall_1) / 2, NULL)",
    "accuracy": "accuracy",
    "f1": "weighted_f1",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
}
_ROUNDED_METRICS = ", ".join(
    f"max(floor(1000 * {expr} + 0.5 + 1e-10) / 1000) FILTER (split_name = '{split}') AS {name}_{split}"
    for name, expr in _COMPARISON_METRICS.items()
    for split in ("train", "test")
)

MODEL_COMPARISON = f"""
SELECT model_name, {_ROUNDED_METRICS}
FROM ({CLASSIFICATION_REPORT}) WHERE split_name IN ('train', 'test') GROUP BY model_name
"""

STATE_METRICS = f"""
WITH states AS (SELECT customer_id, min(state) AS state FROM {ALL_SUBSCRIBERS} GROUP BY ALL)
SELECT *, {safe_divide("tp", "tp + fp")} AS precision_1, {safe_divide("tp", "tp + fn")} AS recall_1,
    (tp + tn) / (tp + fn + tn + fp) AS accuracy
FROM (
    SELECT model_name, state, {OUTCOME_COUNTS}
    FROM {VALID_OUTCOMES} LEFT JOIN states USING (customer_id) GROUP BY ALL
)
"""
