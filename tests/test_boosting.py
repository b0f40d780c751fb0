"""Block-based gradient boosting produces the same models as Spark ML."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import functions as F

from staycast.models import boosting, classifiers, explain
from staycast.models.boosting import BlockBoosting
from staycast.models.selection import CrossValidationConfig, compare
from staycast.operators.features import assemble_features
from staycast.session import checkpointed


def _examples(spark, rows, partitions=4):
    """Generate rows with signed, sparse, low-cardinality, constant and categorical features."""
    kind_metadata = {"ml_attr": {"type": "nominal", "vals": ["a", "b", "c", "unseen"]}}
    features = spark.range(rows, numPartitions=partitions).select(
        F.randn(1).alias("signed"),
        F.greatest(F.lit(0.0), F.round(400 * F.rand(2) - 300)).alias("mostly_zero"),
        F.floor(6 * F.rand(3)).alias("few"),
        F.lit(0.0).alias("constant"),
        (F.col("id") % 3).cast("double").alias("kind", metadata=kind_metadata),
    )
    risk = F.expr(
        "signed + mostly_zero / 50 - few / 3 + if(kind = 1, 1.5, 0)"
    ) + F.randn(40)
    labelled_df = features.withColumn("label", (risk > 0).cast("double"))
    return checkpointed(assemble_features(labelled_df, features.columns))


def _collect_scores(model, rows):
    return classifiers.score(model, rows).select("score").toPandas().score.to_numpy()


@pytest.mark.parametrize(("size", "depth"), [(4_000, 2), (40_000, 5)])
def test_block_boosting_matches_spark_ml(spark, tmp_path, monkeypatch, size, depth):
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_MERGE", 3)
    df = _examples(spark, size, partitions=8).where("hash(signed) % 5 != 0")
    estimator = classifiers.boosted_trees(trees=3, depth=depth, step=0.3, seed=7)
    expected = estimator.fit(df)
    BlockBoosting(estimator, df.count()).fit(df).save(f"{tmp_path}/model")
    model = GBTClassificationModel.load(f"{tmp_path}/model")

    assert (model.getMaxDepth(), model.treeWeights) == (depth, expected.treeWeights)
    np.testing.assert_allclose(
        _collect_scores(model, df), _collect_scores(expected, df), atol=1e-10
    )
    assert list(model.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )
    assert model.evaluateEachIteration(df) == pytest.approx(
        expected.evaluateEachIteration(df)
    )


def test_large_table_uses_block_boosting_and_unpersists_blocks(spark, monkeypatch):
    df = _examples(spark, boosting.FEWEST_ROWS)
    estimator = classifiers.boosted_trees(2, 2)
    expected = _collect_scores(estimator.fit(df), df)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    model = classifiers.fit_as_laid_out(estimator, df)
    np.testing.assert_allclose(_collect_scores(model, df), expected, atol=1e-10)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_unsupported_estimators_fall_back_to_spark_ml(spark):
    assert not BlockBoosting.suits(
        classifiers.boosted_trees().setSubsamplingRate(0.5), 10**9
    )
    assert not BlockBoosting.suits(classifiers.random_forest(), 10**9)


def test_single_class_with_empty_partitions_yields_single_leaf_trees(spark):
    df = _examples(spark, 4, partitions=6).withColumn("label", F.lit(1.0))
    estimator = classifiers.boosted_trees(trees=2)
    model = BlockBoosting(estimator, 4).fit(df)
    assert model.totalNumNodes == 2
    np.testing.assert_allclose(
        _collect_scores(model, df), _collect_scores(estimator.fit(df), df)
    )


@pytest.fixture
def both_ways(monkeypatch):
    """Run a job with Spark ML boosting, then again with the block-based path for large tables."""

    def run(job):
        expected = job()
        monkeypatch.setattr(boosting, "FEWEST_ROWS", 1)
        monkeypatch.setattr(
            GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
        )
        return job(), expected

    return run


def test_tuned_comparison_matches_spark_ml(spark, both_ways):
    df = _examples(spark, 24_000)
    cv_config = CrossValidationConfig(["signed"], folds=2)
    grids = {"GBT": {depth: classifiers.boosted_trees(2, depth) for depth in (1, 2)}}
    actual, expected = both_ways(
        lambda: compare(grids, df, df, cv_config).table().collect()
    )
    assert actual == expected


def test_blocks_are_compact_and_recomputed_after_cache_loss(
    spark, monkeypatch, both_ways
):
    df = _examples(spark, 20_000)
    estimator = classifiers.boosted_trees(3, 2)
    context = spark.sparkContext._jsc.sc()
    original_grow = boosting._Tree.grow
    sizes = []

    def grow_and_evict(tree, cached, depth):
        original_grow(tree, cached, depth)
        sizes.extend(
            i.memSize() for i in context.getRDDStorageInfo() if i.id() == cached.id()
        )
        cached.unpersist(blocking=True)

    monkeypatch.setattr(boosting._Tree, "grow", grow_and_evict)
    actual, expected = both_ways(
        lambda: _collect_scores(classifiers.fit_as_laid_out(estimator, df), df)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)
    assert 0 < max(sizes) < 20 * 20_000


def test_learning_curve_matches_spark_ml(spark, both_ways):
    df = _examples(spark, 4_000)
    estimator = classifiers.boosted_trees(2, 2)

    def compute_learning_curve():
        model = classifiers.fit_as_laid_out(estimator, df)
        return explain.learning_curve(model, df, df.where("few = 1")).collect()

    np.testing.assert_allclose(*both_ways(compute_learning_curve))


def test_feature_importances_match_spark_ml(spark, both_ways):
    df = _examples(spark, 4_000)
    candidates = {
        "RF": classifiers.random_forest(2, 2),
        "GBT": classifiers.boosted_trees(2, 2),
    }

    def compute_importances():
        models = classifiers.fit_all(candidates, df)
        return [model.featureImportances.toArray() for model in models.values()]

    np.testing.assert_allclose(*both_ways(compute_importances))
