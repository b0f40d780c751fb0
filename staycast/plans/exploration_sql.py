"""DuckDB reference queries for the exploration jobs with exact results."""

from staycast.plans.inputs_sql import (
    ALL_SUBSCRIBERS,
    ENCODED_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
    PLAN_COLUMNS,
    render_per_column,
    build_examples_query,
    union_per_column,
)


def _unpivot_finite_values(
    table: str, columns: list[str], keep: str = "NULL AS nothing"
) -> str:
    return f"""(
    FROM (
        SELECT {keep}, unnest({columns}) AS name, unnest([{render_per_column("{c}::double", columns)}]) AS value
        FROM {table}
    ) WHERE isfinite(value))"""


_NUMERIC_VALUES = _unpivot_finite_values("subscribers_train", NUMERIC_COLUMNS)

_ROW_ARRAY = f"[{render_per_column('{c}::double', NUMERIC_COLUMNS)}] AS whole"

_PAIR_CTES = f"""
pairs AS (
    SELECT i, unnest(range(i + 1, {len(NUMERIC_COLUMNS)} + 1)) AS j FROM range(1, {len(NUMERIC_COLUMNS)}) AS t(i)
), named AS (
    SELECT *, {NUMERIC_COLUMNS}[i] AS column_x, {NUMERIC_COLUMNS}[j] AS column_y FROM pairs
), cells AS (
    FROM {_unpivot_finite_values("subscribers_train", NUMERIC_COLUMNS, _ROW_ARRAY)}
), points AS (
    SELECT column_x, column_y, value AS x, whole[j] AS y
    FROM cells JOIN named ON name = column_x WHERE isfinite(y)
)"""

_BIN = (
    "if({c}s.low = {c}s.high, 0, least(19, floor(20 * ({c} - {c}s.low) / ({c}s.high - {c}s.low))))"
    "::int AS {c}_bin"
)

JOINT_HISTOGRAMS = f"""
WITH {_PAIR_CTES},
ranges AS (SELECT name, min(value) AS low, max(value) AS high FROM cells GROUP BY name)
SELECT column_x, column_y, {render_per_column(_BIN, "xy")}, count(*) AS row_count
FROM points JOIN ranges xs ON xs.name = column_x JOIN ranges ys ON ys.name = column_y
GROUP BY ALL
"""

DENSITY_CURVES = f"""
WITH stats AS (
    SELECT name, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        min(value) - 3 * bandwidth AS low, max(value) + 3 * bandwidth AS high
    FROM {_NUMERIC_VALUES} GROUP BY name HAVING min(value) < max(value)
), grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::int AS point_no FROM stats)
), curves AS (
    SELECT name AS column_name, point_no, x, bandwidth,
        avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM {_NUMERIC_VALUES} JOIN grid USING (name) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""

CORRELATIONS = f"""
WITH {_PAIR_CTES}
SELECT column_x, column_y, count(x) AS pair_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM named LEFT JOIN points USING (column_x, column_y) GROUP BY ALL
"""

REDUNDANT_COLUMNS = f"""
SELECT column_y AS column_name, column_x AS duplicates, correlation
FROM ({CORRELATIONS}) WHERE abs(correlation) >= 0.99
QUALIFY row_number() OVER (PARTITION BY column_y ORDER BY list_position({NUMERIC_COLUMNS}, column_x)) = 1
"""

_SEGMENT_COUNTS = """
    SELECT '{c}' AS column_name, {c}::varchar AS segment, count(*) AS row_count,
        count(*) FILTER (churn) AS churners
    FROM subscribers_train GROUP BY {c}"""

SEGMENT_RATES = f"""
SELECT *, churners / row_count AS churn_rate,
    churn_rate / (SELECT nullif(avg({LABEL}), 0) FROM subscribers_train) AS lift
FROM ({union_per_column(_SEGMENT_COUNTS, ["state", "area_code", *PLAN_COLUMNS, "customer_service_calls"])})
"""

_FEATURE_NAMES = f"(SELECT unnest({FEATURES}) AS name)"

CLASS_SEPARATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY value)
        + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mean_rank
    FROM {_unpivot_finite_values(build_examples_query("subscribers_train"), FEATURES, "label")}
)
SELECT name AS feature_name,
    avg(value) FILTER (label = 0) AS mean_0, avg(value) FILTER (label = 1) AS mean_1,
    if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL)
        AS correlation,
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM {_FEATURE_NAMES} LEFT JOIN ranked USING (name) GROUP BY name
"""

DRIFT = f"""
WITH encoded AS (SELECT split_name = 'train' AS train, {ENCODED_FEATURES} FROM {ALL_SUBSCRIBERS}),
gaps AS (
    SELECT *,
        sum(train::int) OVER so_far / nullif(sum(train::int) OVER whole, 0)
        - sum(1 - train::int) OVER so_far / nullif(sum(1 - train::int) OVER whole, 0) AS gap
    FROM {_unpivot_finite_values("encoded", FEATURES, "train")}
    WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY value)
)
SELECT name AS feature_name,
    count(*) FILTER (train) AS train_values, count(*) FILTER (NOT train) AS test_values,
    avg(value) FILTER (train) AS train_mean, avg(value) FILTER (NOT train) AS test_mean,
    max(abs(gap)) AS distance
FROM {_FEATURE_NAMES} LEFT JOIN gaps USING (name) GROUP BY name
"""
