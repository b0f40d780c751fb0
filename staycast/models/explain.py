"""Decision rules, feature importances and learning curves of fitted tree models, as DataFrames."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from staycast.session import run_concurrently, create_small_df

_FLAG_THRESHOLD = 0.5


def _java_class_name(java_object: JavaObject) -> str:
    return java_object.getClass().getSimpleName()


def _root_node(model: DecisionTreeClassificationModel) -> JavaObject:
    # PySpark does not wrap a tree's nodes, so they are read from the JVM model.
    return model._java_obj.rootNode()


def _class_counts(node: JavaObject) -> list[int]:
    return [int(count) for count in node.impurityStats().stats()]


def count_training_rows(model: DecisionTreeClassificationModel) -> int:
    """Return the number of rows the tree was fitted on."""
    return sum(_class_counts(_root_node(model)))


def _walk_nodes(
    node: JavaObject, node_id: int, feature_names: Sequence[str]
) -> Iterator[tuple]:
    rows_0, rows_1 = _class_counts(node)
    node_stats = rows_0, rows_1, float(rows_1 > rows_0)
    if _java_class_name(node) == "LeafNode":
        yield node_id, None, None, *node_stats
        return

    split = node.split()
    left = node.leftChild()
    right = node.rightChild()
    if _java_class_name(split) == "ContinuousSplit":
        threshold = split.threshold()
    else:
        threshold = _FLAG_THRESHOLD
        if split.leftCategories()[0] > threshold:
            left, right = right, left
    yield node_id, feature_names[split.featureIndex()], threshold, *node_stats
    yield from _walk_nodes(left, 2 * node_id, feature_names)
    yield from _walk_nodes(right, 2 * node_id + 1, feature_names)


def tree_table(
    spark: SparkSession,
    model: DecisionTreeClassificationModel,
    feature_names: Sequence[str],
) -> DataFrame:
    """Return one row per tree node, with its training row count for each label.

    The root is node 1. Node ``k`` sends rows whose ``feature_name`` is at most ``threshold`` to
    ``2k``, and the others to ``2k + 1``. Both columns are null for leaves.
    """
    return create_small_df(
        spark,
        _walk_nodes(_root_node(model), 1, feature_names),
        "node_id int, feature_name string, threshold double, "
        "rows_0 bigint, rows_1 bigint, prediction double",
    )


def importance_table(
    spark: SparkSession,
    models: Mapping[str, RandomForestClassificationModel | GBTClassificationModel],
    feature_names: Sequence[str],
) -> DataFrame:
    """Return each feature's share of each model's impurity gain, and its 1-based rank as ``place``."""
    rows = []
    for model_name, model in models.items():
        importances = dict(
            zip(feature_names, model.featureImportances.toArray().tolist(), strict=True)
        )
        ranked = sorted(feature_names, key=importances.get, reverse=True)
        rows += [
            (model_name, name, importances[name], rank)
            for rank, name in enumerate(ranked, 1)
        ]
    schema = "model_name string, feature_name string, importance double, place int"
    return create_small_df(spark, rows, schema)


def _evaluate_iteration_losses(
    model: GBTClassificationModel, examples: DataFrame
) -> tuple[int, list[float | None]]:
    num_rows = examples.count()
    if not num_rows:
        return num_rows, [None] * model.getNumTrees
    # Spark's logistic loss is twice the standard log loss (negative log-likelihood).
    return num_rows, [loss / 2 for loss in model.evaluateEachIteration(examples)]


def learning_curve(
    model: GBTClassificationModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return the mean train and test log loss per boosting round, from one pass over each set.

    ``is_best`` marks the earliest round with the lowest test loss.
    """
    spark = train.sparkSession
    results = run_concurrently(
        spark,
        {
            "train": partial(_evaluate_iteration_losses, model, train),
            "test": partial(_evaluate_iteration_losses, model, test),
        },
    )
    (train_rows, train_losses), (test_rows, test_losses) = results.values()
    best_index = test_losses.index(min(test_losses)) if test_rows else None
    return create_small_df(
        spark,
        (
            (
                i + 1,
                train_rows,
                test_rows,
                train_losses[i],
                test_losses[i],
                i == best_index,
            )
            for i in range(len(train_losses))
        ),
        "round_no int, train_rows bigint, test_rows bigint, "
        "train_loss double, test_loss double, is_best boolean",
    )
