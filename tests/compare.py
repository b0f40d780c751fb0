"""Helpers for comparing Spark results against DuckDB and NumPy references."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from staycast.telecom import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(
                "loaded", pq.read_table(Path(data_dir, f"{name}.parquet"))
            )
            connection.execute(f"CREATE TABLE {name} AS FROM loaded")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so rounding errors cannot reorder rows that differ in them."""
    exact_values = [
        "" if isinstance(value, float | list) else repr(value) for value in row
    ]
    flat_values = [
        x for value in row for x in (value if isinstance(value, list) else [value])
    ]
    return exact_values, [
        (x != x, 0 if x != x else x) for x in flat_values if isinstance(x, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            list(actual_row), list(expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    dtypes = [
        (f.name, from_arrow_type(f.type, True).simpleString()) for f in expected.schema
    ]
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_same_rows(
        df.collect(), [tuple(row.values()) for row in expected.to_pylist()]
    )


def compute_pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def weighted_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for label in (0, 1):
        tp = np.sum((labels == label) & (predictions == label))
        if tp:
            precision = tp / np.sum(predictions == label)
            recall = tp / np.sum(labels == label)
            total += (
                np.mean(labels == label) * 2 * precision * recall / (precision + recall)
            )
    return total


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
