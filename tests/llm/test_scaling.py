"""Tests that simulate cluster-only conditions: lookups too large to broadcast and executor loss."""

import math

import pytest

from staycast.llm import jobs
from staycast.session import run_concurrently

JOBS = [
    jobs.near_dedup,
    jobs.secret_scan,
    jobs.source_mix,
    jobs.neighbour_search,
    jobs.embedding_dedup,
    jobs.sequence_packing,
    jobs.chat_segments,
]


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    dfs_by_job = run_concurrently(
        spark, {job: lambda job=job: job(spark, tiny_dir) for job in JOBS}
    )
    return {job: (df, sorted(df.collect())) for job, df in dfs_by_job.items()}


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, tiny_dir, results, monkeypatch, job
):
    monkeypatch.setattr(
        "staycast.operators.lookup.measure_bytes", lambda lookup: math.inf
    )
    assert sorted(job(spark, tiny_dir).collect()) == results[job][1]


def test_results_are_recomputed_after_shuffle_output_and_cache_loss(spark, results):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    for df, expected in results.values():
        assert sorted(df.collect()) == expected
