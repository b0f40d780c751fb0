"""Sampling and model fitting depend only on the data, not on file layout or cluster configuration."""

import math
import threading
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycast.models import classifiers, passes
from staycast.operators.sampling import ROW_ID, with_row_id
from staycast.plans import exploration, selection, training
from staycast.plans.inputs import load_examples
from staycast.session import get_cache_capacity_bytes, run_concurrently
from tests import tables
from tests.compare import assert_same_rows


def _rewrite_subscribers(data_dir: str, output_dir: Path, num_files: int) -> str:
    """Rewrite each subscriber table in reverse row order across `num_files` newly named files."""
    for name in ("subscribers_train", "subscribers_test"):
        rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()[::-1]
        for part in range(num_files):
            tables.add_part_file(output_dir, name, rows[part::num_files])
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Configure Spark to read one file per task, and restore the shuffle partition count on teardown."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    yield spark.conf
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)


def _results(spark, jobs, data_dirs):
    runs = {
        (j, d): lambda j=j, d=d: j(spark, d).collect() for j in jobs for d in data_dirs
    }
    return run_concurrently(spark, runs)


@pytest.mark.slow
def test_tree_models_are_independent_of_partitioning(
    spark, telecom_dir, tmp_path, settings
):
    jobs = [
        training.tree_rules,
        training.random_forest_scores,
        training.boosted_trees_scores,
    ]
    data_dirs = {
        n: _rewrite_subscribers(telecom_dir, tmp_path / str(n), n) for n in (16, 17, 40)
    }
    assert [
        load_examples(spark, path).rdd.getNumPartitions() for path in data_dirs.values()
    ] == [*data_dirs]
    results = _results(spark, jobs, [telecom_dir, data_dirs[16]])
    settings.set("spark.sql.shuffle.partitions", 3)
    results |= _results(spark, jobs, [data_dirs[17], data_dirs[40]])
    for (job, _), rows in results.items():
        assert_same_rows(rows, results[job, telecom_dir])


@pytest.mark.slow
def test_row_sampling_is_independent_of_file_layout_and_row_order(
    spark, tiny_dir, tmp_path
):
    jobs = [
        training.decision_tree_baseline,
        training.balanced_forest_baseline,
        training.training_report,
        exploration.explore_sample,
        selection.holdout_accuracy,
        selection.holdout_roc,
        selection.compare_balancing,
    ]
    results = _results(
        spark, jobs, [tiny_dir, _rewrite_subscribers(tiny_dir, tmp_path, 5)]
    )
    for (job, _), rows in results.items():
        assert_same_rows(rows, results[job, tiny_dir])


def test_with_row_id_spreads_heavily_duplicated_row_across_partitions(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("value")
    )
    indexed_df = with_row_id(df).withColumn("task", F.spark_partition_id())
    assert indexed_df.agg(F.count("*"), F.count_distinct(ROW_ID)).first() == (
        600_000,
        600_000,
    )
    duplicate_counts = (
        indexed_df.filter(F.col("value").isNull()).groupBy("task").count().collect()
    )
    assert max(count for _, count in duplicate_counts) < 200_000 / 3


def test_duplicates_are_partitioned_evenly_and_sampled_independently(spark, tmp_path):
    rows = [
        tables.make_customer(n, account_length=n, churn=n % 5 == 0)
        for n in range(10_000)
    ]
    data_dir = tables.write_tables(
        tmp_path, {"subscribers_train": rows + rows[1:2] * 5_000}
    )
    repartitioned_df = passes.repartition_for_training(load_examples(spark, data_dir))
    sizes = [
        count
        for _, count in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == passes.MIN_PARTITIONS and max(sizes) < 1.2 * min(sizes)
    report = training.decision_tree_baseline(spark, data_dir).first()
    assert abs(report.train_rows - 0.8 * 15_000) < 3 * math.sqrt(15_000)


def test_partition_count_scales_with_row_count_unless_overridden(
    spark, tiny_dir, monkeypatch
):
    df = load_examples(spark, tiny_dir)
    monkeypatch.setattr(passes, "ROWS_PER_PARTITION", 100)
    assert passes.repartition_for_training(df).rdd.getNumPartitions() == math.ceil(
        df.count() / 100
    )
    assert passes.repartition_for_training(df, partitions=3).rdd.getNumPartitions() == 3


def test_fit_concurrency_limit_is_shared_across_nested_thread_pools(spark):
    large_df = spark.range(
        10, numPartitions=12 * spark.sparkContext.defaultParallelism
    ).toDF("label")
    active_fits, active_counts = [], []

    class ConcurrencyTrackingEstimator:
        def fit(self, df):
            active_fits.append(self)
            df.first()
            active_counts.append(len(active_fits))
            active_fits.pop()

    def run_two_fits():
        fit = partial(
            classifiers.fit_as_laid_out, ConcurrencyTrackingEstimator(), large_df
        )
        run_concurrently(spark, dict.fromkeys("ab", fit))

    run_concurrently(spark, dict.fromkeys("ab", run_two_fits))
    assert active_counts == [1] * 4


def test_concurrent_forest_fits_are_limited_by_cache_capacity(
    spark, tmp_path, monkeypatch
):
    data_dir = tables.write_tables(
        tmp_path, {"subscribers_train": [tables.make_customer(1)]}
    )
    forest = classifiers.random_forest()
    active_fits = []
    active_counts = []
    barrier = threading.Barrier(2, timeout=60)

    def record_concurrency(estimator, df):
        active_fits.append(estimator)
        df.first()
        active_counts.append(len(active_fits))
        barrier.wait()
        active_fits.pop()

    monkeypatch.setattr(type(forest), "fit", record_concurrency)
    rows_per_fifth_of_cache = get_cache_capacity_bytes(spark) // 5 // 236
    df = load_examples(spark, data_dir)
    fit = partial(classifiers.fit_as_laid_out, forest, df, rows_per_fifth_of_cache)
    run_concurrently(spark, dict.fromkeys("abcdef", fit))
    assert len(active_counts) == 6 and max(active_counts) == 2
