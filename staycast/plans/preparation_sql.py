"""DuckDB reference queries for the preparation jobs with exact results."""

from staycast.plans.inputs_sql import (
    ALL_SUBSCRIBERS,
    ENCODED_FEATURES,
    FEATURES,
    LABEL,
    PLAN_COLUMNS,
    render_per_column,
    build_examples_query,
    union_per_column,
)

PREPARED_TABLES = f"""
SELECT split_name, customer_id, {ENCODED_FEATURES}, {LABEL} AS churn FROM {ALL_SUBSCRIBERS}
"""

LABELLED_POINTS = f"""
SELECT customer_id, label, [{render_per_column("{c}::double", FEATURES)}] AS features
FROM {build_examples_query("subscribers_train")}
"""

_DISTINCT_VALUES = (
    "(SELECT coalesce(list(DISTINCT {c}::double ORDER BY {c}::double), []) FROM train)"
)

FEATURE_CATALOG = f"""
WITH train AS {build_examples_query("subscribers_train")},
slots (feature_index, feature_name, seen) AS ({union_per_column("SELECT {i}, '{c}', " + _DISTINCT_VALUES, FEATURES)})
SELECT feature_index, feature_name, if(len(seen) <= 2, 'categorical', 'continuous') AS kind,
    if(len(seen) <= 2, seen, NULL) AS categories
FROM slots
"""

_CATEGORIES = "(SELECT categories FROM catalog WHERE feature_index = {i}) AS of_{i}"
_INDEXED_FEATURE = "if(of_{i} IS NULL, {c}, coalesce(list_position(of_{i}, {c}) - 1, len(of_{i})))::double"

VECTORS = f"""
WITH catalog AS ({FEATURE_CATALOG}),
used AS (
    SELECT *, {render_per_column(_CATEGORIES, FEATURES)} FROM {build_examples_query(ALL_SUBSCRIBERS, "split_name, customer_id")}
)
SELECT split_name, customer_id, [{render_per_column("{c}::double", FEATURES)}] AS features, label,
    [{render_per_column(_INDEXED_FEATURE, FEATURES)}] AS indexed_features,
    abs(label - (SELECT (avg(label) > 0.5 IS TRUE)::int FROM used WHERE split_name = 'train'))
        AS indexed_label
FROM used
"""

_VALUE_COUNTS = """
    SELECT '{c}' AS column_name, {c}::varchar AS category, count(*) AS row_count
    FROM subscribers_train WHERE {c} IS NOT NULL GROUP BY {c}"""

FREQUENCY_INDEX = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1)::int
    AS value_index
FROM ({union_per_column(_VALUE_COUNTS, ["churn", "state", *PLAN_COLUMNS])})
"""

BALANCING_FRACTIONS = f"""
SELECT {LABEL} AS label, count(*) AS row_count, min(count(*)) OVER () / count(*) AS fraction
FROM subscribers_train GROUP BY 1
"""

CUSTOMERS_WITH_BEHAVIOUR = """
WITH feed AS (
    SELECT DISTINCT customer_id, changed_at, update_id,
        total_day_minutes AS minutes, customer_service_calls::BIGINT AS calls,
        [international_plan IS NOT DISTINCT FROM 'Yes', voice_mail_plan IS NOT DISTINCT FROM 'Yes']
            AS plans
    FROM subscriber_updates
), steps AS (
    SELECT *, row_number() OVER history AS place, plans <> lag(plans) OVER history AS switched
    FROM feed WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at, update_id)
), histories AS (
    SELECT customer_id, count(*) AS updates, max(changed_at) AS last_changed_at,
        count(*) FILTER (switched) AS switches,
        list(minutes ORDER BY place) FILTER (minutes >= 0 AND isfinite(minutes)) AS minutes,
        list(calls ORDER BY place) FILTER (calls >= 0) AS calls
    FROM steps GROUP BY customer_id
)
SELECT subscribers_train.*, coalesce(updates, 0) AS updates, last_changed_at,
    coalesce(switches, 0) AS plan_changes, minutes[-1] - minutes[1] AS day_minutes_change,
    calls[-1] - calls[1] AS service_calls_change
FROM subscribers_train LEFT JOIN histories USING (customer_id)
"""
