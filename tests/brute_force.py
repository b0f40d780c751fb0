"""Single-machine reference implementations of model inputs, Naive Bayes and Gini gain."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from staycast.plans import inputs_sql
from tests.compare import run_sql

FEATURES = inputs_sql.FEATURES


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pandas()


def read_valid_rows(
    data_dir: str, table: str, keep: str = "customer_id"
) -> pd.DataFrame:
    return run_sql(
        f"FROM {inputs_sql.build_examples_query(table, keep)}", data_dir
    ).to_pandas()


def compute_bayes_log_probabilities(
    train_df: pd.DataFrame,
    rows: pd.DataFrame,
    features: list[str] = FEATURES,
    smoothing: float = 1,
) -> np.ndarray:
    """Return each row's log probabilities for classes 0 and 1."""
    log_scores = []
    for label in (0, 1):
        class_rows = train_df.loc[train_df.label == label, features].astype(float)
        sums = class_rows.sum().to_numpy() + smoothing
        log_scores.append(
            np.log(len(class_rows) + smoothing)
            + rows[features] @ np.log(sums / sums.sum())
        )
    return np.column_stack(log_scores) - np.logaddexp(*log_scores).to_numpy()[:, None]


def find_best_gini_gain(rows: pd.DataFrame) -> float:
    """Return the Gini gain of the best split of ``rows`` over all features and thresholds."""
    best_gain = 0.0
    for feature in FEATURES:
        left = rows.groupby(feature).label.agg(["size", "sum"]).cumsum().iloc[:-1]
        gains = compute_gini_gain(
            len(rows), rows.label.sum(), left["size"], left["sum"]
        )
        best_gain = max([best_gain, *gains])
    return best_gain


def compute_gini_gain(rows, churners, left_rows, left_churners):
    def weighted_impurity(size, positives):
        return 2 * positives * (size - positives) / size

    child_impurity = weighted_impurity(left_rows, left_churners) + weighted_impurity(
        rows - left_rows, churners - left_churners
    )
    return (weighted_impurity(rows, churners) - child_impurity) / rows
