import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staycast.operators import sampling
from staycast.plans import exploration, preparation
from staycast.plans.inputs import load_training_table
from staycast.sources.store import read_published
from tests import tables


def _count_rows(df):
    return Counter(map(repr, df.collect()))


def _is_within_tolerance(count, rows, fraction):
    return abs(count - rows * fraction) < 5 * math.sqrt(
        rows * fraction * (1 - fraction)
    )


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(20_000).withColumn(
        "label", (F.col("id") % 8 == 0).cast("double")
    )


def test_sample_is_uniform_across_key_ranges(ids):
    bucket_counts = (
        sampling.sample_by_key(ids, ["id"])
        .groupBy(F.floor(F.col("id") / 5000))
        .count()
        .collect()
    )
    assert len(bucket_counts) == 4
    assert all(_is_within_tolerance(row["count"], 5000, 0.1) for row in bucket_counts)


def test_sampling_is_independent_across_seeds_and_operations(ids):
    sample_df = sampling.sample_by_key(ids, ["id"], 0.5)
    assert _is_within_tolerance(
        sampling.sample_by_key(sample_df, ["id"], 0.5, seed=1).count(), 20_000, 0.25
    )
    assert _is_within_tolerance(
        sampling.split(sample_df, ["id"], 0.5)[0].count(), 20_000, 0.25
    )


def test_split_is_disjoint_and_complete(ids):
    train_ids, test_ids = (
        {row.id for row in split_df.collect()}
        for split_df in sampling.split(ids, ["id"])
    )
    assert not train_ids & test_ids
    assert len(train_ids | test_ids) == 20_000
    assert _is_within_tolerance(len(train_ids), 20_000, 0.8)


def test_fold_assignment_is_uniform(ids):
    sizes = dict(sampling.with_fold(ids, ["id"]).groupBy("fold").count().collect())
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(_is_within_tolerance(size, 20_000, 0.2) for size in sizes.values())


@pytest.mark.parametrize("smaller", [0.0, 1.0])
def test_undersampling_preserves_minority_class_for_either_label(ids, smaller):
    labelled_df = ids if smaller else ids.withColumn("label", 1 - F.col("label"))
    class_counts = sampling.count_by_class(sampling.undersample(labelled_df, ["id"]))
    assert class_counts[smaller] == 2500
    assert _is_within_tolerance(class_counts[1 - smaller], 17_500, 1 / 7)


@pytest.mark.parametrize("label", ["double(id % 2)", "1d", "0d"])
def test_undersampling_keeps_all_rows_of_balanced_or_single_class_data(ids, label):
    assert (
        sampling.undersample(ids.withColumn("label", F.expr(label)), ["id"]).count()
        == 20_000
    )


def test_class_weights_have_equal_totals(ids):
    totals = sampling.with_class_weight(ids).groupBy("label").sum("weight").collect()
    assert dict(totals) == pytest.approx({0.0: 10_000, 1.0: 10_000})


def test_invalid_arguments_raise_value_error(ids):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_by_key(ids, ["id"], 1.5)
    with pytest.raises(ValueError, match="key column"):
        sampling.sample_by_key(ids, [])
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_fold(ids, ["id"], folds=1)


@pytest.mark.parametrize(
    "job",
    [
        preparation.bernoulli_sample,
        preparation.train_test_split,
        preparation.stratified_undersample,
    ],
)
def test_sample_is_layout_independent_subset_of_input(
    spark, awkward_dir, tmp_path, job
):
    reordered = {
        "subscribers_train": tables.make_edge_case_tables()["subscribers_train"][::-1]
    }
    sample_df = job(spark, awkward_dir)
    assert _count_rows(sample_df) == _count_rows(
        job(spark, tables.write_tables(tmp_path, reordered, parts=5))
    )

    projected_df = sample_df.drop("side", "label")
    source_df = load_training_table(spark, awkward_dir).select(projected_df.columns)
    assert _count_rows(projected_df) <= _count_rows(source_df)


def test_each_customer_is_assigned_to_one_split(spark, telecom_dir):
    split_pdf = preparation.train_test_split(spark, telecom_dir).toPandas()
    assert len(split_pdf) == load_training_table(spark, telecom_dir).count()
    assert split_pdf.groupby("customer_id").side.nunique().max() == 1
    assert _is_within_tolerance((split_pdf.side == "train").sum(), len(split_pdf), 0.8)


def test_duplicates_are_sampled_independently_by_row_id(spark, tmp_path):
    data_dir = tables.write_tables(
        tmp_path, {"subscribers_train": [tables.make_customer(1)] * 6000}, 3
    )
    indexed_df = sampling.with_row_id(load_training_table(spark, data_dir))
    sample_df = sampling.sample_by_key(indexed_df, [sampling.ROW_ID])
    assert _is_within_tolerance(sample_df.count(), 6000, 0.1)


def test_pair_plot_statistics_match_published_sample(spark, telecom_dir, tmp_path):
    pairs = exploration.explore_sample(spark, telecom_dir, str(tmp_path)).collect()
    points_pdf = read_published(spark, str(tmp_path), "points").toPandas()
    row_count = load_training_table(spark, telecom_dir).count()
    assert len(pairs) == 120
    assert _is_within_tolerance(len(points_pdf), row_count, 0.1)

    expected = points_pdf.corr()
    for pair in pairs:
        assert (pair.table_rows, pair.sample_rows) == (row_count, len(points_pdf))
        assert pair.pair_rows == len(
            points_pdf[[pair.column_x, pair.column_y]].dropna()
        )
        assert pair.correlation == pytest.approx(expected[pair.column_x][pair.column_y])

    curves = (
        read_published(spark, str(tmp_path), "densities")
        .toPandas()
        .groupby("column_name")
    )
    assert set(curves.groups) == set(points_pdf.columns)
    for name, curve in curves:
        values = points_pdf[name].dropna()
        assert curve.bandwidth.max() == pytest.approx(
            values.std() * len(values) ** -0.2
        )
        area = curve.density.sum() * (curve.x.max() - curve.x.min()) / 199
        assert area == pytest.approx(1, abs=0.01)
