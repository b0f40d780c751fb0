"""Test the query plan properties that jobs need to scale to very large, skewed tables."""

import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staycast.models.bayes import NaiveBayes
from staycast.models.classifiers import decision_tree
from staycast.models.selection import CrossValidationConfig, compare
from staycast.operators import ordering
from staycast.operators.lookup import lookup_join, measure_bytes
from staycast.operators.records import validate_records
from staycast.plans import (
    campaigns,
    evaluation,
    ingestion,
    preparation,
    ranking,
    training,
)
from staycast.plans.inputs import load_examples
from staycast.sources import intake
from staycast.sources.tables import read_table
from staycast.telecom import CHURN, CUSTOMER_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.test_exact_jobs import SQL_BY_JOB

ROW_COUNT = 60_000


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a key and score, and a third have a null group."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(ROW_COUNT).select(
        "id",
        F.when(is_hot_key, -1)
        .when(F.col("id") % 100 != 1, F.col("id") % 5000)
        .alias("key"),
        F.when(is_hot_key, 0.5)
        .otherwise(0.5 + (F.col("id") - ROW_COUNT / 2) * 1e-15)
        .alias("score"),
        F.when(F.col("id") >= ROW_COUNT / 3, F.col("id") % 2).alias("group"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("key", ["key", "struct(key, group)"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(skewed, key, how):
    df = skewed.select("id", F.expr(key).alias("on"))
    lookup_df = df.where("id % 7 = 0").groupBy("on").agg(F.min("id").alias("first"))
    joined_df = lookup_join(df, lookup_df, "on", how, broadcast_bytes=0)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(
        joined_df.drop("on").collect(),
        df.join(lookup_df, "on", how).drop("on").collect(),
    )


def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 5000).toDF("key")
    joined_df = lookup_join(skewed, lookup_df, "key", broadcast_bytes=0)
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 5


@pytest.mark.parametrize(
    "job",
    [
        ingestion.infer_file_schemas,
        ingestion.rejected_lines,
        ingestion.merge_updates,
        ranking.gains_by_decile,
    ],
)
def test_jobs_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, no_automatic_broadcast, monkeypatch, job
):
    monkeypatch.setattr(
        "staycast.operators.lookup.measure_bytes", lambda lookup: math.inf
    )
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "job", [preparation.index_strings, ranking.roc_points, ranking.gains_by_decile]
)
def test_results_are_recomputed_after_shuffle_output_and_cache_loss(
    spark, awkward_dir, job
):
    result_df = job(spark, awkward_dir)
    result_df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir)


def test_measure_bytes_includes_string_data(spark):
    assert measure_bytes(spark.range(10).select(F.repeat(F.lit("x"), 5000))) > 50_000


def test_slices_are_balanced_despite_clustered_and_tied_scores(skewed):
    sliced_pdf = ordering.slice_by_score(skewed, "score", tiebreak="id").toPandas()
    slice_ids = sliced_pdf.sort_values(["score", "id"], ascending=[False, True])[
        ordering.SLICE_COLUMN
    ]
    assert slice_ids.is_monotonic_increasing
    assert slice_ids.value_counts().max() < ROW_COUNT / 40


@pytest.mark.parametrize("by_score", [True, False])
def test_running_totals_match_window_function(skewed, no_automatic_broadcast, by_score):
    order_by = [F.desc("score"), "id"]
    if by_score:
        sliced_df = ordering.slice_by_score(skewed, "score", tiebreak="id")
    else:
        sliced_df = ordering.slice_by_order(skewed, ["group", *order_by])
    assert sliced_df.select(ordering.SLICE_COLUMN).distinct().count() > 3

    totals_df = ordering.with_running_totals(sliced_df, ["group"], order_by, ["id"])
    window = Window.partitionBy("group")
    expected_df = skewed.select(
        "id", F.sum("id").over(window.orderBy(*order_by)), F.sum("id").over(window)
    )
    actual_df = totals_df.select("id", "running_id", "total_id")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_model_comparison_is_independent_of_partition_count(spark, tiny_dir):
    train_df = load_examples(spark, tiny_dir)
    test_df = load_examples(spark, tiny_dir, "test")
    candidates = {"NB": NaiveBayes(CHURN.features), "DT": decision_tree()}
    expected, actual = (
        compare(candidates, df, test_df, CrossValidationConfig([CHURN.key], folds=2))
        .table()
        .collect()
        for df in (train_df, train_df.repartition(20))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        ranking.roc_points,
        ranking.auc_by_model,
        ranking.auc_intervals,
        ranking.precision_recall_points,
        ranking.best_threshold,
    ],
)
def test_curve_jobs_scan_score_log_once(spark, telecom_dir, job):
    plan = get_executed_plan(job(spark, telecom_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.bernoulli_sample,
        preparation.train_test_split,
        preparation.stratified_undersample,
        training.naive_bayes_scores,
        evaluation.missed_churners,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_udfs(spark, tiny_dir, job):
    assert not re.search("Exchange|Python|UDF", get_executed_plan(job(spark, tiny_dir)))


def test_reports_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_executed_plan(evaluation.class_metrics(spark, tiny_dir))
    assert (
        "ReadSchema: struct<model_name:string,label:double,prediction:double>" in plan
    )
    assert "PushedFilters: [In(label" in plan


def test_top_customers_are_limited_before_the_shuffle(spark, tiny_dir):
    plan = get_executed_plan(campaigns.retention_list(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*25, Partial", plan)


def test_csv_validation_codegen_stays_within_jit_limit(spark, tiny_dir, capsys):
    lines_df = read_table(spark, tiny_dir, "export_lines")
    validated_df = validate_records(lines_df, CUSTOMER_SCHEMA, CHURN.key)
    storage_df = intake.to_storage_layout(validated_df)
    storage_df.collect()
    storage_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert 1000 < max(map(int, method_sizes)) <= 8000


def test_lookup_join_spreads_hot_key_when_table_far_exceeds_sample_size(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(300_000, numPartitions=8).select(join_key.alias("key"))
    joined_df = lookup_join(
        df, spark.range(300_000).toDF("key"), "key", broadcast_bytes=0
    )
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 300_000 and max(sizes) < 100_000
