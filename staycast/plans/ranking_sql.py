"""DuckDB SQL reference queries for the exact ranking jobs."""

from staycast.plans.inputs_sql import VALID_SCORES, safe_divide

_LABELLED_SCORES = f"(FROM {VALID_SCORES} WHERE label IN (0, 1))"

_CURVE_POINTS = f"""(
    SELECT DISTINCT model_name, split_name, score AS threshold,
        sum(1 - label) OVER down::bigint AS fp, sum(label) OVER down::bigint AS tp,
        nullif(sum(1 - label) OVER whole, 0) AS negatives,
        nullif(sum(label) OVER whole, 0) AS positives
    FROM {_LABELLED_SCORES}
    WINDOW whole AS (PARTITION BY model_name, split_name),
        down AS (PARTITION BY model_name, split_name ORDER BY score DESC)
)"""

ROC_CURVES = f"""
SELECT model_name, split_name, threshold, fp, tp, fp / negatives AS fpr, tp / positives AS tpr
FROM (
    FROM {_CURVE_POINTS}
    UNION SELECT model_name, split_name, NULL, 0, 0, negatives, positives FROM {_CURVE_POINTS}
)
"""

ROC_AREAS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, split_name, score) - 1) / 2 AS mean_rank
    FROM {_LABELLED_SCORES} WHERE prediction IN (0, 1)
)
SELECT model_name, split_name,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc_hard,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc_score
FROM ranked GROUP BY model_name, split_name
"""

ROC_AREA_INTERVALS = f"""
WITH placed AS (
    SELECT *,
        (sum(1 - label) OVER up - sum(1 - label) OVER tied / 2)
            / nullif(sum(1 - label) OVER whole, 0) AS negatives_below,
        (sum(label) OVER up - sum(label) OVER tied / 2)
            / nullif(sum(label) OVER whole, 0) AS positives_below
    FROM {_LABELLED_SCORES}
    WINDOW whole AS (PARTITION BY model_name, split_name),
        up AS (PARTITION BY model_name, split_name ORDER BY score),
        tied AS (PARTITION BY model_name, split_name, score)
)
SELECT model_name, split_name, avg(negatives_below) FILTER (label = 1) AS auc_score,
    sqrt(
        var_samp(negatives_below) FILTER (label = 1) / sum(label)
        + var_samp(positives_below) FILTER (label = 0) / sum(1 - label)
    ) AS std_error,
    if(std_error IS NULL, NULL, greatest(0, auc_score - 1.959963984540 * std_error)) AS auc_low,
    if(std_error IS NULL, NULL, least(1, auc_score + 1.959963984540 * std_error)) AS auc_high
FROM placed GROUP BY model_name, split_name
"""

PRECISION_RECALL_CURVES = f"""
WITH points AS (
    SELECT model_name, split_name, threshold, tp + fp AS flagged, tp,
        tp / flagged AS precision_1, tp / positives AS recall_1,
        recall_1 - lag(recall_1, 1, 0) OVER (PARTITION BY model_name, split_name ORDER BY flagged)
            AS gain
    FROM {_CURVE_POINTS}
)
SELECT * EXCLUDE (gain),
    sum(precision_1 * gain) OVER (PARTITION BY model_name, split_name) AS average_precision
FROM points
"""

BEST_THRESHOLDS = f"""
WITH best AS (
    SELECT model_name, threshold, 2 * tp / (2 * tp + fp + positives - tp) AS train_f1
    FROM {_CURVE_POINTS} WHERE split_name = 'train' AND positives > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY train_f1 DESC, threshold DESC) = 1
)
SELECT model_name, threshold, train_f1,
    count(*) FILTER (label = 1 AND score >= threshold) AS tp,
    count(*) FILTER (label = 1 AND score < threshold) AS fn,
    count(*) FILTER (label = 0 AND score < threshold) AS tn,
    count(*) FILTER (label = 0 AND score >= threshold) AS fp,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS test_f1
FROM best LEFT JOIN (FROM {_LABELLED_SCORES} WHERE split_name = 'test') USING (model_name)
GROUP BY model_name, threshold, train_f1
"""

DECILE_GAINS = f"""
WITH placed AS (
    SELECT *, nullif(sum(label) OVER whole, 0) AS positives, count(*) OVER whole AS n,
        row_number() OVER (whole ORDER BY score DESC, score_id) - 1 AS place
    FROM {_LABELLED_SCORES} WINDOW whole AS (PARTITION BY model_name, split_name)
), deciles AS (
    SELECT model_name, split_name, (10 * place // n + 1)::int AS decile, positives, n,
        count(*) AS row_count, count(*) FILTER (label = 1) AS churners, min(score) AS min_score
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (positives, n),
    sum(churners) OVER (PARTITION BY model_name, split_name ORDER BY decile) / positives
        AS captured,
    (churners / row_count) / (positives / n) AS lift
FROM deciles
"""

CALIBRATION = f"""
SELECT model_name, split_name, least(9, floor(10 * score))::int AS band, count(*) AS row_count,
    avg(score) AS mean_score, avg(label) AS churn_rate, avg(pow(score - label, 2)) AS squared_error
FROM {_LABELLED_SCORES} GROUP BY ALL
"""
