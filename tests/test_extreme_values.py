"""Tests for statistics on finite values whose squares overflow or underflow a double."""

import random

import numpy as np
import pandas as pd
import pytest

from staycast.plans import exploration, profiling
from tests import tables

# Divisors that bring each extreme column into a numerically safe range for NumPy.
SCALE_FACTORS = {
    "total_day_minutes": 1e160,
    "total_day_charge": 1e160,
    "total_eve_minutes": 1e-200,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    customers = [tables.make_random_customer(rng, n) for n in range(300)]
    customers[200] |= {"total_day_minutes": 1e160, "total_intl_charge": None}
    for row in customers:
        row["total_day_charge"] = 0.17 * row["total_day_minutes"]
        row["total_eve_minutes"] *= 1e-200
    return customers


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("extreme"), {"subscribers_train": rows}, 3
    )


@pytest.fixture(scope="module")
def scaled(rows):
    pdf = pd.DataFrame(rows).select_dtypes(["number", "bool"]).astype(float)
    return pdf / pd.Series(SCALE_FACTORS).reindex(pdf.columns, fill_value=1.0)


def test_summary_statistics(spark, data_dir, scaled):
    profile = (
        profiling.profile_tables(spark, data_dir)
        .where("split_name = 'train'")
        .collect()
    )
    stats_by_column = {row.column_name: row for row in profile}
    for name, scale in SCALE_FACTORS.items():
        assert stats_by_column[name].mean / scale == pytest.approx(scaled[name].mean())
        assert stats_by_column[name].stddev / scale == pytest.approx(scaled[name].std())


def test_correlations(spark, data_dir, rows, scaled):
    expected = scaled.corr()
    # Dropping the row with a null international charge also removes the day columns' outlier.
    for name in ("total_day_minutes", "total_day_charge"):
        pair = pd.DataFrame(rows)[[name, "total_intl_charge"]].dropna()
        expected.loc[name, "total_intl_charge"] = pair.corr().iloc[0, 1]
    for pair in exploration.correlation_matrix(spark, data_dir).collect():
        assert pair.correlation == pytest.approx(
            expected.loc[pair.column_x, pair.column_y]
        ), pair
    (redundant,) = exploration.redundant_columns(spark, data_dir).collect()
    assert redundant[:2] == ("total_day_charge", "total_day_minutes")


def test_label_correlations(spark, data_dir, scaled):
    for row in exploration.churn_drivers(spark, data_dir).collect():
        if row.feature_name in scaled:
            assert row.correlation == pytest.approx(
                scaled[row.feature_name].corr(scaled.churn)
            )


def test_kernel_density_is_computed_for_every_column(spark, data_dir, scaled):
    curves = (
        exploration.kernel_density(spark, data_dir).toPandas().groupby("column_name")
    )
    assert len(curves) == 16
    for name, scale in SCALE_FACTORS.items():
        curve = curves.get_group(name)
        values = scaled[name].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        z = (curve.x.to_numpy()[:, None] / scale - values) / bandwidth
        density = (
            np.exp(-z * z / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi)) / scale
        )
        assert curve.bandwidth.to_numpy() / scale == pytest.approx(bandwidth)
        assert curve.density.to_numpy() == pytest.approx(
            np.where(density < 1e-12, 0, density)
        )
