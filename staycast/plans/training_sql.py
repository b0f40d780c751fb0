"""DuckDB SQL reference queries for Naive Bayes parameters and scores."""

from staycast.plans.inputs_sql import FEATURES, render_per_column, build_examples_query

BAYES_PARAMETERS = f"""
WITH sums AS (
    SELECT label, unnest({FEATURES}) AS feature_name, count(customer_id) AS class_rows,
        unnest([{render_per_column("coalesce(sum({c}::double), 0)", FEATURES)}]) AS feature_sum
    FROM (VALUES (0::double), (1::double)) AS labels(label)
    LEFT JOIN {build_examples_query("subscribers_train")} USING (label)
    GROUP BY label
)
SELECT *,
    ln((class_rows + 1) / (sum(class_rows) OVER (PARTITION BY feature_name) + 2)) AS log_prior,
    ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY label) + 13)) AS log_weight
FROM sums
"""


def _build_log_likelihood(label: int) -> str:
    weights = f"list(log_weight ORDER BY list_position({FEATURES}, feature_name))"
    return f"""
        (SELECT min(log_prior) FROM model WHERE label = {label}) + list_dot_product(
            (SELECT {weights} FROM model WHERE label = {label}),
            [{render_per_column("{c}::double", FEATURES)}])"""


def build_bayes_scoring_query(rows: str) -> str:
    """Build a query that adds Naive Bayes ``score`` and ``prediction`` to valid, encoded rows."""
    return f"""(
    WITH model AS ({BAYES_PARAMETERS}),
    logs AS (SELECT *, {_build_log_likelihood(0)} AS l0, {_build_log_likelihood(1)} AS l1 FROM {rows})
    SELECT *, greatest(l0, l1) AS top, exp(l1 - top) / (exp(l0 - top) + exp(l1 - top)) AS score,
        (score > 0.5)::double AS prediction
    FROM logs)"""


BAYES_TEST_SCORES = f"""
SELECT customer_id, label, score, prediction FROM {build_bayes_scoring_query(build_examples_query("subscribers_test"))}
"""
