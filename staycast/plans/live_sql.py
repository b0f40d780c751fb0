"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from staycast.plans.ingestion_sql import ACCEPTED_RECORDS
from staycast.plans.inputs_sql import (
    VALID_OUTCOMES,
    ENCODED_FEATURES,
    FEATURES,
    METRIC_EXPRESSIONS,
    LABEL,
    OUTCOME_COUNTS,
    render_per_column,
    build_examples_query,
)
from staycast.plans.training_sql import build_bayes_scoring_query

PREPARED_RECORDS = f"""
SELECT file_id, line_no, split_name, customer_id, {ENCODED_FEATURES}, {LABEL} AS churn
FROM ({ACCEPTED_RECORDS})
"""

CURRENT_RISK = f"""
SELECT customer_id, update_id, changed_at, score, prediction,
    max(score) OVER (PARTITION BY customer_id) AS peak_score
FROM {build_bayes_scoring_query(build_examples_query("subscriber_updates", "customer_id, update_id, changed_at"))}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

DAILY_METRICS = f"""
WITH days AS (
    SELECT model_name, scored_at::date AS score_date, {OUTCOME_COUNTS}
    FROM (SELECT DISTINCT ON (score_id) * FROM {VALID_OUTCOMES}) GROUP BY ALL
)
SELECT model_name, score_date, tp, fn, tn, fp, accuracy, weighted_f1
FROM (SELECT *, {METRIC_EXPRESSIONS} FROM days)
"""

_FEATURE_VALUES = f"""unnest({FEATURES}) AS feature_name,
        unnest([{render_per_column("if(isfinite({c}::double), {c}::double, NULL)", FEATURES)}]) AS value"""

DAILY_PROFILE = f"""
WITH training AS (
    SELECT feature_name, avg(value) AS centre,
        if(min(value) < max(value), stddev_samp(value), NULL) AS spread
    FROM (SELECT {_FEATURE_VALUES} FROM (SELECT {ENCODED_FEATURES} FROM subscribers_train))
    GROUP BY feature_name
), changes AS (
    SELECT changed_at::date AS change_date, {_FEATURE_VALUES}
    FROM (SELECT DISTINCT ON (update_id) changed_at, {ENCODED_FEATURES} FROM subscriber_updates)
)
SELECT change_date, feature_name, count(value) AS value_count, avg(value) AS mean,
    (avg(value) - centre) / spread AS shift
FROM changes LEFT JOIN training USING (feature_name)
GROUP BY change_date, feature_name, centre, spread
"""
