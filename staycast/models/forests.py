"""Derive shallower random forests by truncating a deeper one.

Forests are trained level by level with seeded sampling, so truncating one gives the same model as
training with a smaller depth. A grid search over depth therefore only needs to fit the deepest.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from staycast.session import resolve_output_folder, create_small_df

_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
LEAF_DEFAULTS = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def _params_except_depth(forest: RandomForestClassifier) -> dict:
    return {
        p.name: value
        for p, value in forest.extractParamMap().items()
        if p.name != "maxDepth"
    }


def is_deeper_forest(deep: object, shallow: object) -> bool:
    """Return whether both estimators are random forests, identical except that the first is deeper."""
    return (
        isinstance(deep, RandomForestClassifier)
        and isinstance(shallow, RandomForestClassifier)
        and deep.getMaxDepth() > shallow.getMaxDepth()
        and _params_except_depth(deep) == _params_except_depth(shallow)
    )


def truncate_tree(
    nodes: Mapping[int, dict], root_id: int, depth: int, first_id: int
) -> list[dict]:
    """Return the nodes up to ``depth`` levels below ``root_id``, renumbered in preorder."""
    node = nodes[root_id] | {"id": first_id}
    if not depth or node["leftChild"] < 0:
        return [node | LEAF_DEFAULTS]
    left = truncate_tree(nodes, node["leftChild"], depth - 1, first_id + 1)
    right = truncate_tree(
        nodes, node["rightChild"], depth - 1, first_id + 1 + len(left)
    )
    # Merge sibling leaves that predict the same class, as Spark does when fitting a tree.
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | LEAF_DEFAULTS]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]


def cut(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Truncate the forest to ``depth``. Fitted trees are immutable, so this edits a saved copy."""
    folder = resolve_output_folder(spark, None, "forest")
    forest.copy({forest.maxDepth: depth}).save(folder)
    nodes_df = spark.read.parquet(f"{folder}/data")
    truncated_nodes = []
    sorted_rows = sorted(nodes_df.collect(), key=lambda row: row.treeID)
    for tree_id, rows in groupby(sorted_rows, key=lambda row: row.treeID):
        nodes = {row.nodeData.id: row.nodeData.asDict(recursive=True) for row in rows}
        truncated_nodes += [
            (tree_id, node) for node in truncate_tree(nodes, 0, depth, 0)
        ]
    truncated_df = create_small_df(
        spark, truncated_nodes, nodes_df.schema.simpleString()
    )
    truncated_df.coalesce(1).write.parquet(f"{folder}/data", mode="overwrite")
    return RandomForestClassificationModel.load(folder)
