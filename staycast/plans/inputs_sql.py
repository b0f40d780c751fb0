"""Column lists and DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours readability over performance. It shares no code with the Spark jobs, so a single
bug cannot affect both implementations.
"""

from collections.abc import Iterable

COLUMN_TYPES = {
    "customer_id": "bigint",
    "state": "string",
    "account_length": "int",
    "area_code": "int",
    "international_plan": "string",
    "voice_mail_plan": "string",
    "number_vmail_messages": "int",
    **{
        f"total_{period}_{measure}": data_type
        for period in ("day", "eve", "night", "intl")
        for measure, data_type in (
            ("minutes", "double"),
            ("calls", "int"),
            ("charge", "double"),
        )
    },
    "customer_service_calls": "int",
    "churn": "boolean",
}
COLUMNS = list(COLUMN_TYPES)
NUMERIC_COLUMNS = [
    name for name, data_type in COLUMN_TYPES.items() if data_type in ("int", "double")
]
PLAN_COLUMNS = ["international_plan", "voice_mail_plan"]
FEATURES = [c for c in COLUMNS[2:-1] if c != "area_code" and not c.endswith("_charge")]


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template per column, with ``{c}`` as its name and ``{i}`` as its 0-based index."""
    return separator.join(
        template.format(c=name, i=index) for index, name in enumerate(columns)
    )


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render one query per column with ``render_per_column`` and combine them with UNION ALL."""
    return render_per_column(template, columns, "\nUNION ALL ")


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


LABEL = "(churn IS TRUE)::double"

ALL_SUBSCRIBERS = """(
    SELECT 'train' AS split_name, * FROM subscribers_train
    UNION ALL SELECT 'test', * FROM subscribers_test
)"""

ENCODED_FEATURES = ", ".join(
    f"({c} IS NOT DISTINCT FROM 'Yes')::double AS {c}" if c in PLAN_COLUMNS else c
    for c in FEATURES
)

_VALID_FEATURES_FILTER = render_per_column(
    "{c} >= 0 AND isfinite({c}::double)",
    (c for c in FEATURES if c in NUMERIC_COLUMNS),
    " AND ",
)


def build_examples_query(table: str, keep: str = "customer_id") -> str:
    """Build a subquery that selects a table's valid rows with encoded features and ``label``."""
    return f"(SELECT {keep}, {ENCODED_FEATURES}, {LABEL} AS label FROM {table} WHERE {_VALID_FEATURES_FILTER})"


VALID_OUTCOMES = "(FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1))"

VALID_SCORES = "(SELECT *, probability[2] AS score FROM score_log WHERE probability[2] BETWEEN 0 AND 1)"

OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp"""


def _build_weighted_metric(metric: str) -> str:
    return f"({metric}_1 * (tp + fn) + {metric}_0 * (tn + fp)) / (tp + fn + tn + fp)"


METRIC_EXPRESSIONS = f"""
    {safe_divide("tp", "tp + fp")} AS precision_1,
    {safe_divide("tn", "tn + fn")} AS precision_0,
    {_build_weighted_metric("precision")} AS weighted_precision,
    {safe_divide("tp", "tp + fn")} AS recall_1,
    {safe_divide("tn", "tn + fp")} AS recall_0,
    {_build_weighted_metric("recall")} AS weighted_recall,
    {safe_divide("2 * precision_1 * recall_1", "precision_1 + recall_1")} AS f1_1,
    {safe_divide("2 * precision_0 * recall_0", "precision_0 + recall_0")} AS f1_0,
    {_build_weighted_metric("f1")} AS weighted_f1,
    (tp + tn) / (tp + fn + tn + fp) AS accuracy"""
