"""Random forests trained on shared blocks match Spark ML's models at a lower cost."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from staycast.models import bagging, binned, blocks, boosting, classifiers, passes
from staycast.models.bagging import BlockForest
from staycast.models.batch_trees import in_batches
from staycast.models.binned import SharedBlocks
from staycast.models.experiments import balanced_rows
from staycast.models.selection import CrossValidationConfig, compare
from staycast.models.stacking import Stack
from staycast.operators.evaluation import count_outcomes
from staycast.operators.features import assemble_features
from staycast.session import checkpointed, run_concurrently

TWO_FOLDS = CrossValidationConfig(["signed"], folds=2, partitions=2)


def _examples(spark, rows, partitions=2):
    """Generate rows with signed, sparse, low-cardinality, constant and categorical features."""
    kind_metadata = {"ml_attr": {"type": "nominal", "vals": ["a", "b", "c", "unseen"]}}
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    features = spark.range(rows, numPartitions=partitions).select(
        F.randn(10).alias("signed"),
        F.greatest(F.lit(0.0), F.round(400 * F.rand(20) - 300)).alias("mostly_zero"),
        F.floor(6 * F.rand(30)).cast("double").alias("few"),
        F.lit(0.0).alias("constant"),
        (F.col("id") % 3).cast("double").alias("kind", metadata=kind_metadata),
    )
    risk = F.expr(
        "signed + mostly_zero / 50 - few / 3 + if(kind = 1, 1.5, 0)"
    ) + F.randn(40)
    label = (risk > 0.5).cast("double").alias("label", metadata=label_metadata)
    return checkpointed(
        assemble_features(features.select("*", label), features.columns)
    )


def _collect_scores(model, rows):
    return classifiers.score(model, rows).select("score").toArrow()[0].to_numpy()


def _forbid_vectors(monkeypatch):
    """Require columnar fold storage and batch scoring of tree ensembles from this point on."""
    monkeypatch.setattr(passes, "FEWEST_ROWS_IN_COLUMNS", 1)
    monkeypatch.setattr(
        passes, "checkpointed", lambda *_: pytest.fail("stored row by row")
    )
    for model_cls in (RandomForestClassificationModel, GBTClassificationModel):
        monkeypatch.setattr(
            model_cls, "transform", lambda *_: pytest.fail("scored row by row")
        )


@pytest.fixture
def made():
    """Names of the expensive functions recorded by ``both_ways``, one entry per call."""
    return []


@pytest.fixture
def both_ways(spark, monkeypatch, made):
    """Run a job with Spark ML training, then again with the block-based path for large tables."""

    def spy_on(name):
        original = getattr(binned, name)
        monkeypatch.setattr(
            binned, name, lambda *args: made.append(name) or original(*args)
        )

    def run(job):
        expected = job()
        cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
        for module, estimator in (
            (bagging, RandomForestClassifier),
            (boosting, GBTClassifier),
        ):
            monkeypatch.setattr(module, "FEWEST_ROWS", 1)
            monkeypatch.setattr(
                estimator, "fit", lambda *_: pytest.fail("fitted row by row")
            )
        spy_on("in_blocks")
        spy_on("_resampled")
        actual = job()
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
        return actual, expected

    return run


@pytest.mark.parametrize(
    ("size", "partitions", "trees", "depth"),
    [(170_000, 2, 3, 3), (600, 2, 20, 8), (5, 6, 2, 2)],
)
def test_block_forest_matches_spark_ml(spark, size, partitions, trees, depth):
    df = _examples(spark, size, partitions)
    train_df = df.filter("hash(signed) % 5 != 0")
    estimator = classifiers.random_forest(trees, depth, seed=7)
    with SharedBlocks(df) as shared:
        model = BlockForest(estimator, train_df.count(), shared).fit(train_df)
    expected = estimator.fit(train_df)
    assert (
        model.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert model.featureImportances == expected.featureImportances
    np.testing.assert_array_equal(
        _collect_scores(model, df), _collect_scores(expected, df)
    )


def test_unsupported_forests_fall_back_to_spark_ml(spark):
    df = _examples(spark, 1)
    forest = classifiers.random_forest
    assert BlockForest.suits(forest(), df, 10**9)
    assert not BlockForest.suits(forest(), df, bagging.FEWEST_ROWS - 1)
    assert not BlockForest.suits(forest(), df.withMetadata("label", {}), 10**9)
    unsupported = (
        forest(depth=20),
        forest().setSubsamplingRate(0.5),
        forest().setImpurity("entropy"),
    )
    assert not any(BlockForest.suits(estimator, df, 10**9) for estimator in unsupported)


def test_block_size_is_independent_of_input_batch_sizes():
    sizes = 10, 0, 2 * blocks.BLOCK_ROWS, 5
    batch = pa.record_batch(
        {"label": [1.0] * max(sizes), "values": [[1.0]] * max(sizes)}
    )
    packed = blocks.pack([[0.5]], (batch.slice(0, size) for size in sizes))
    assert [len(block["signs"][0].as_py()) for block in packed] == [
        blocks.BLOCK_ROWS
    ] * 2 + [15]


def test_tuning_resamples_once_and_bins_each_fold_once(spark, both_ways, made):
    df = _examples(spark, 4_000)
    grids = {
        "RF": {depth: classifiers.random_forest(2, depth) for depth in (1, 2)},
        "GBT": {depth: classifiers.boosted_trees(1, depth) for depth in (1, 2)},
    }
    actual, expected = both_ways(
        lambda: compare(grids, df, df, TWO_FOLDS).outcomes.collect()
    )
    assert actual == expected
    assert (made.count("_resampled"), made.count("in_blocks")) == (1, 3)


def test_boosted_node_variances_match_spark_ml(spark, both_ways):
    df = _examples(spark, 4_000)
    estimator = classifiers.boosted_trees(2, 1)

    def compute_variances():
        roots = [
            t._java_obj.rootNode()
            for t in classifiers.fit_as_laid_out(estimator, df).trees
        ]
        return [
            node.impurity()
            for r in roots
            for node in (r, r.leftChild(), r.rightChild())
        ]

    np.testing.assert_allclose(*both_ways(compute_variances))


@pytest.mark.parametrize(
    "ensemble", [classifiers.random_forest, classifiers.boosted_trees]
)
def test_outcomes_are_counted_without_score_vectors(spark, monkeypatch, ensemble):
    df = _examples(spark, 2_000)
    model = ensemble(2, 2).fit(df)
    added_columns = set()
    expected = count_outcomes(model.transform(df)).first()
    transform = type(model).transform

    def transform_spy(*args):
        output = transform(*args)
        added_columns.update(set(output.columns) - set(df.columns))
        return output

    monkeypatch.setattr(type(model), "transform", transform_spy)
    assert classifiers.outcomes_of_all({"only": model}, df) == {"only": list(expected)}
    assert added_columns == {"prediction"}
    assert "probability" in model.transform(df).columns


def test_concurrent_full_and_balanced_runs_resample_once_each(spark, both_ways, made):
    df = _examples(spark, 2_000)
    candidates = {"RF": classifiers.random_forest(2, 2)}

    def evaluate(train_df):
        return compare(candidates, train_df, df, TWO_FOLDS).outcomes.collect()

    runs = {
        "all": partial(evaluate, df),
        "balanced": partial(evaluate, balanced_rows(df)),
    }
    actual, expected = both_ways(lambda: run_concurrently(spark, runs))
    assert actual == expected
    assert made.count("_resampled") == 2


def test_stacked_tree_models_share_blocks(spark, both_ways, made):
    df = _examples(spark, 4_000)
    learners = {
        "RF": classifiers.random_forest(2, 2),
        "GBT": classifiers.boosted_trees(1, 2),
    }

    def fit_and_score():
        return (
            Stack.fit(learners, df, TWO_FOLDS)
            .score(df)
            .select(*learners, "score")
            .collect()
        )

    np.testing.assert_allclose(*both_ways(fit_and_score), atol=1e-6)
    assert (made.count("_resampled"), made.count("in_blocks")) == (1, 3)


def test_importances_use_compact_blocks_and_survive_cache_loss(
    spark, monkeypatch, both_ways, made
):
    df = _examples(spark, 60_000)
    candidates = {
        "RF": classifiers.random_forest(2, 2),
        "GBT": classifiers.boosted_trees(1, 2),
    }
    jsc = spark.sparkContext._jsc
    original_grow = BlockForest._grow
    sizes = []

    def evict_and_grow(forest, session, bagged, bins):
        for rdd in jsc.getPersistentRDDs().values():
            if not rdd.getStorageLevel().useMemory():
                rdd.unpersist(True)
        trees = original_grow(forest, session, bagged, bins)
        sizes.extend(
            i.memSize() for i in jsc.sc().getRDDStorageInfo() if i.id() == bagged.id()
        )
        return trees

    def compute_importances():
        models = classifiers.fit_all(candidates, df, partitions=2)
        return [model.featureImportances.toArray() for model in models.values()]

    monkeypatch.setattr(BlockForest, "_grow", evict_and_grow)
    np.testing.assert_allclose(*both_ways(compute_importances))
    assert made.count("in_blocks") == 1 and 0 < max(sizes) < 20 * 60_000


def test_columnar_folds_preserve_rows_after_cache_loss(spark, monkeypatch):
    df = _examples(spark, 2_000)
    jsc = spark.sparkContext._jsc
    expected = TWO_FOLDS.hold_folds(df.union(df))
    cached_before = set(jsc.getPersistentRDDs())
    expected_partitions = expected.rdd.glom().collect()
    monkeypatch.setattr(passes, "FEWEST_ROWS_IN_COLUMNS", 1)
    with TWO_FOLDS.holding_folds(df.union(df)) as folds_df:
        assert (
            folds_df.schema["features"].metadata == expected.schema["features"].metadata
        )
        assert folds_df.rdd.glom().collect() == expected_partitions
        (rdd_id,) = set(jsc.getPersistentRDDs()) - cached_before
        jsc.getPersistentRDDs()[rdd_id].unpersist(True)
        assert folds_df.rdd.glom().collect() == expected_partitions


def test_large_comparison_uses_columnar_folds_and_batch_scoring(
    spark, monkeypatch, both_ways
):
    df = _examples(spark, 2_000)
    train_df = balanced_rows(df)
    candidates = {
        "RF": classifiers.random_forest(2, 2),
        "GBT": classifiers.boosted_trees(1, 2),
    }

    def evaluate():
        outcomes = compare(candidates, train_df, df, TWO_FOLDS).outcomes.collect()
        _forbid_vectors(monkeypatch)
        return outcomes

    actual, expected = both_ways(evaluate)
    assert actual == expected


@pytest.mark.parametrize("most_bins", [32, 300])
def test_batch_scoring_matches_spark_ml(spark, most_bins):
    df = _examples(spark, 3_000)
    forest = classifiers.random_forest(3, 9).setMaxBins(most_bins)
    gbt = classifiers.boosted_trees(2, 3).setMaxBins(most_bins)
    with SharedBlocks(df) as shared:
        estimators = BlockForest(forest, 3_000, shared), boosting.BlockBoosting(
            gbt, 3_000, shared
        )
        models = [estimator.fit(df) for estimator in estimators]
    np.testing.assert_array_equal(
        _collect_scores(models[0], df), _collect_scores(forest.fit(df), df)
    )
    for model in models:
        batched, features_df = in_batches(model), df.select("features")
        assert batched is not model
        np.testing.assert_allclose(
            _collect_scores(batched, df), _collect_scores(model, df), rtol=1e-14
        )
        actual, expected = (
            m.transform(features_df).select("prediction") for m in (batched, model)
        )
        assert actual.collect() == expected.collect()
        assert in_batches(model.setThresholds([0.9, 0.1])) is model


def test_large_stack_uses_columnar_folds_and_batch_scoring(
    spark, monkeypatch, both_ways
):
    df = _examples(spark, 2_000)
    learners = {
        "RF": classifiers.random_forest(2, 2),
        "GBT": classifiers.boosted_trees(1, 2),
        "SVM": classifiers.LinearSvm(),
    }

    def fit_and_score():
        scores = (
            Stack.fit(learners, df, TWO_FOLDS)
            .score(df)
            .select(*learners, "score")
            .collect()
        )
        _forbid_vectors(monkeypatch)
        return scores

    np.testing.assert_allclose(*both_ways(fit_and_score), atol=1e-9)
