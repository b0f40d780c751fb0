import numpy as np
import pandas as pd
import pytest

from staycast.operators import sketched_curves, sketches
from staycast.plans import inputs_sql, profiling, ranking
from tests.brute_force import read_pandas
from tests.compare import compute_pairwise_auc, run_sql

BOTH_DATA_SETS = pytest.mark.parametrize("tables", ["telecom_dir", "awkward_dir"])


def _read_labelled_scores(data_dir):
    return run_sql(
        f"FROM {inputs_sql.VALID_SCORES} WHERE label IN (0, 1)", data_dir
    ).to_pandas()


def _assert_cuts_are_close(cuts_pdf, values):
    cuts_pdf, values, n = cuts_pdf.sort_values("cut_no"), np.sort(values), len(values)
    quantile_levels = cuts_pdf.cut_no.to_numpy() / 32
    assert list(cuts_pdf.cut_no) == list(range(1, 32))
    assert set(cuts_pdf.value_count) == {n}
    assert np.isin(cuts_pdf.cut_value, values).all()
    assert cuts_pdf.cut_value.is_monotonic_increasing
    assert (
        np.searchsorted(values, cuts_pdf.cut_value, "left")
        <= (quantile_levels + 0.001) * n + 1
    ).all()
    assert (
        np.searchsorted(values, cuts_pdf.cut_value, "right")
        >= (quantile_levels - 0.001) * n - 1
    ).all()


def _assert_near_true_curve(grid, rows):
    grid = grid.sort_values("point_no")
    assert list(grid.fpr) == [point / 100 for point in range(101)]
    assert grid.tpr.is_monotonic_increasing
    assert grid.tpr.iloc[0] >= 0 and grid.tpr.iloc[-1] == 1

    counts = pd.crosstab(rows.score + 0.0, rows.label).iloc[::-1]
    fpr, tpr = np.vstack([[0, 0], counts.cumsum() / counts.sum()]).T
    # On a non-decreasing curve, the point with the same fpr + tpr is the nearest by Chebyshev distance.
    nearest_fpr = np.interp(grid.fpr + grid.tpr, fpr + tpr, fpr)
    assert np.abs(nearest_fpr - grid.fpr).max() <= 0.005


@pytest.fixture(scope="module")
def many_scores(spark):
    """Generate far more scores than a sketch can hold: a third are tied, and all lie within 1e-9."""
    rng = np.random.default_rng(0)
    rank = rng.random(150_000)
    score = 0.5 + np.where((rank > 0.3) & (rank < 0.63), 0.5, rank) * 1e-9
    scores_pdf = pd.DataFrame(
        {"label": (rng.random(len(rank)) < rank**3) * 1.0, "score": score}
    )
    return scores_pdf, spark.createDataFrame(scores_pdf).repartition(13).cache()


@BOTH_DATA_SETS
def test_quantile_cuts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf = read_pandas(data_dir, "subscribers_train")[inputs_sql.NUMERIC_COLUMNS]
    finite_values = {
        name: column[np.isfinite(column)] for name, column in train_pdf.items()
    }
    cuts_by_column = (
        profiling.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .groupby("column_name")
    )
    assert set(cuts_by_column.groups) == {
        name for name in finite_values if len(finite_values[name])
    }
    for name, cuts_pdf in cuts_by_column:
        _assert_cuts_are_close(cuts_pdf, finite_values[name])


@pytest.mark.parametrize("tables", ["telecom_dir", "awkward_dir", "empty_dir"])
def test_distinct_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = "SELECT '{c}' AS c, count({c}) AS n, count(DISTINCT {c}) AS d FROM subscribers_train"
    expected = run_sql(
        inputs_sql.union_per_column(counts_sql, inputs_sql.COLUMNS), data_dir
    ).to_pylist()
    actual = {
        r.column_name: r
        for r in profiling.approx_distinct_values(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for column in expected:
        assert actual[column["c"]].value_count == column["n"]
        assert actual[column["c"]].distinct_estimate == pytest.approx(
            column["d"], rel=0.05
        )


@pytest.mark.parametrize("values", [2_500, 4_000, 200_000])
def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark, values):
    unique_df = spark.range(values, numPartitions=1)
    duplicated_df = unique_df.union(unique_df).repartition(11)
    first, second = (
        sketches.estimate_distinct_counts(df).first()
        for df in (unique_df, duplicated_df)
    )
    assert first.distinct_estimate == second.distinct_estimate
    assert first.distinct_estimate == pytest.approx(values, rel=0.03)


@BOTH_DATA_SETS
def test_weekly_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = _read_labelled_scores(data_dir)
    weeks = scores_pdf.groupby(
        ["model_name", scores_pdf.scored_at.dt.to_period("W-SUN").dt.start_time.dt.date]
    )
    actual = {
        (r.model_name, r.week_start): r
        for r in ranking.approx_auc(spark, data_dir).collect()
    }
    assert set(actual) == set(weeks.groups)
    for key, week in weeks:
        assert actual[key].positives == week.label.sum()
        assert actual[key].negatives == len(week) - week.label.sum()
        exact_auc = (
            compute_pairwise_auc(week.label, week.score)
            if week.label.nunique() == 2
            else None
        )
        assert actual[key].auc_estimate == pytest.approx(exact_auc, abs=0.005)


@BOTH_DATA_SETS
def test_roc_grid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    group_columns = ["model_name", "split_name"]
    groups = _read_labelled_scores(data_dir).groupby(group_columns)
    grids = ranking.approx_roc_grid(spark, data_dir).toPandas().groupby(group_columns)
    assert set(grids.groups) == {key for key, pdf in groups if pdf.label.nunique() == 2}
    for key, grid in grids:
        _assert_near_true_curve(grid, groups.get_group(key))


def test_error_bounds_hold_for_clustered_scores_exceeding_sketch_capacity(many_scores):
    pdf, df = many_scores
    estimate = sketched_curves.estimate_auc(df).first().auc_estimate
    assert estimate == pytest.approx(
        compute_pairwise_auc(pdf.label, pdf.score), abs=0.005
    )
    _assert_near_true_curve(sketched_curves.estimate_roc(df).toPandas(), pdf)
    _assert_cuts_are_close(
        sketches.estimate_equal_frequency_cuts(df, ["score"]).toPandas(), pdf.score
    )


@pytest.mark.parametrize(
    "job",
    [profiling.approx_feature_quantiles, ranking.approx_auc, ranking.approx_roc_grid],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
