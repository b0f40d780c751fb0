"""DuckDB reference queries for the campaign jobs."""

from staycast.plans.inputs_sql import ALL_SUBSCRIBERS, VALID_SCORES

_LATEST_ENTRY_FILTER = """QUALIFY row_number() OVER (
    PARTITION BY customer_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1"""

MAJORITY_VOTES = f"""
SELECT customer_id, count(*) AS models, count(*) FILTER (prediction = 1) AS votes,
    avg(score) AS mean_score, (votes > models / 2)::double AS prediction
FROM (FROM {VALID_SCORES} WHERE customer_id IS NOT NULL AND prediction IN (0, 1) {_LATEST_ENTRY_FILTER})
GROUP BY customer_id
"""

MODEL_AGREEMENT = f"""
WITH verdicts AS (FROM score_log WHERE prediction IN (0, 1) {_LATEST_ENTRY_FILTER})
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_1,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS only_a,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS only_b,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS both_0,
    (both_1 + both_0) / count(*) AS agreement
FROM verdicts a JOIN verdicts b ON a.customer_id = b.customer_id AND a.model_name < b.model_name
GROUP BY 1, 2
"""

RETENTION_LIST = f"""
WITH remaining AS (
    SELECT customer_id, min(state) AS state FROM {ALL_SUBSCRIBERS}
    GROUP BY customer_id HAVING bool_or(churn) IS NOT TRUE
)
SELECT model_name, state,
    row_number() OVER (PARTITION BY model_name, state ORDER BY score DESC, customer_id)::int
        AS place,
    customer_id, score
FROM (FROM {VALID_SCORES} {_LATEST_ENTRY_FILTER}) JOIN remaining USING (customer_id)
QUALIFY place <= 25
"""

CHURN_SPELLS = """
WITH entries AS (
    SELECT DISTINCT model_name, customer_id, scored_at, score_id, prediction FROM score_log
    WHERE customer_id IS NOT NULL AND prediction IN (0, 1)
), turns AS (
    SELECT *, row_number() OVER history AS place,
        count(*) OVER (PARTITION BY model_name, customer_id) AS places
    FROM entries
    WINDOW history AS (PARTITION BY model_name, customer_id ORDER BY scored_at, score_id)
    QUALIFY prediction IS DISTINCT FROM lag(prediction) OVER history
)
SELECT model_name, customer_id, score_id, scored_at AS opened_at,
    lead(scored_at) OVER later AS closed_at,
    coalesce(lead(place) OVER later, places + 1) - place AS entries
FROM turns WINDOW later AS (PARTITION BY model_name, customer_id ORDER BY place)
QUALIFY prediction = 1
"""
