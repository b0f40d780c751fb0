"""DuckDB reference queries for the profiling jobs with exact results."""

from staycast.plans.inputs_sql import (
    ALL_SUBSCRIBERS,
    COLUMNS,
    ENCODED_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
    PLAN_COLUMNS,
    COLUMN_TYPES,
    render_per_column,
    union_per_column,
)


def _build_profile_query(split: str, column: str) -> str:
    is_numeric = column in NUMERIC_COLUMNS
    value_expr = (
        f"if(isfinite({column}::double), {column}, NULL)" if is_numeric else "NULL"
    )
    return f"""
    SELECT '{split}' AS split_name, '{column}' AS column_name, {COLUMNS.index(column)} AS position,
        '{COLUMN_TYPES[column]}' AS data_type, {is_numeric} AS is_numeric, count(*) AS row_count,
        count({"x" if is_numeric else column}) AS value_count,
        avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, {value_expr}::double AS x FROM subscribers_{split})"""


_SUSPECT_ROWS = {
    "customer_id": "count(*) - count(DISTINCT customer_id)",
    "state": "count(*) FILTER (NOT regexp_full_match(state, '[A-Z][A-Z]'))",
    "churn": "0",
    **{c: f"count(*) FILTER ({c} NOT IN ('Yes', 'No'))" for c in PLAN_COLUMNS},
    **{
        c: f"count(*) FILTER ({c} < 0 OR NOT isfinite({c}::double))"
        for c in NUMERIC_COLUMNS
    },
}


def _build_check_query(split: str, column: str) -> str:
    return f"""
    SELECT '{split}' AS split_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, {_SUSPECT_ROWS[column]} AS suspect_rows
    FROM subscribers_{split}"""


_SPLIT_COLUMN_PAIRS = [
    (split, column) for split in ("train", "test") for column in COLUMNS
]

TABLE_PROFILES = " UNION ALL ".join(
    _build_profile_query(*pair) for pair in _SPLIT_COLUMN_PAIRS
)

VALUE_CHECKS = " UNION ALL ".join(
    _build_check_query(*pair) for pair in _SPLIT_COLUMN_PAIRS
)

FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY {render_per_column("{c} NULLS FIRST", COLUMNS)})::int AS row_no, *
FROM subscribers_train QUALIFY row_no <= 5
"""

_PREPARED_COLUMNS = [*FEATURES, "churn"]
_PIVOT_COLUMNS = ", ".join(
    f"max({{c}}::double) FILTER (n = {n}) AS row_{n}" for n in range(1, 6)
)

FIRST_ROWS_TRANSPOSED = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, {render_per_column("{c} NULLS FIRST", _PREPARED_COLUMNS)}) AS n
    FROM (SELECT customer_id, {ENCODED_FEATURES}, {LABEL} AS churn FROM subscribers_train)
)
{union_per_column("SELECT '{c}' AS column_name, {i} AS position, " + _PIVOT_COLUMNS + " FROM numbered", _PREPARED_COLUMNS)}
"""

CLASS_DISTRIBUTION = f"""
SELECT split_name, {LABEL} AS label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share,
    count(*) FILTER (churn IS NULL) AS null_churn_rows
FROM {ALL_SUBSCRIBERS} GROUP BY 1, 2
"""

CUSTOMER_OVERLAP = f"""
WITH customers AS (
    SELECT if(count(DISTINCT split_name) = 2, 'both', min(split_name)) AS found_in, count(*) AS n,
        count(*) FILTER (split_name = 'train') AS in_train, count(DISTINCT churn) AS labels
    FROM {ALL_SUBSCRIBERS} GROUP BY customer_id
)
SELECT found_in, count(*) AS customers,
    sum(in_train)::bigint AS train_rows, sum(n - in_train)::bigint AS test_rows,
    count(*) FILTER (n > 1) AS repeated_customers,
    count(*) FILTER (labels > 1) AS conflicting_customers
FROM customers GROUP BY found_in
"""
