"""Spark ML models from trees that were grown here."""

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from staycast.session import resolve_output_folder, create_small_df
from staycast.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def build_ensemble_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    trees: Sequence[tuple[float, Iterable[tuple | dict]]],
    features: int,
) -> GBTClassificationModel | RandomForestClassificationModel:
    """The estimator's model of these ``trees``, each a weight and the ``nodeData`` of its nodes.

    Spark ML builds a model from given trees only by loading them, so they are stored first.
    """

    def metadata(kind: str, settings: dict, **more: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{kind}",
            "uid": estimator.uid,
            "timestamp": 0,
        }
        params = {
            "sparkVersion": spark.version,
            "paramMap": settings,
            "defaultParamMap": {},
        }
        return json.dumps(origin | params | more)

    if isinstance(estimator, GBTClassifier):
        model = GBTClassificationModel
        member = "regression.DecisionTreeRegressionModel"
    else:
        model = RandomForestClassificationModel
        member = "classification.DecisionTreeClassificationModel"
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(trees)}
    whole = metadata(f"classification.{model.__name__}", settings, **sizes)
    each = metadata(
        member, {name: settings[name] for name in ("maxDepth", "maxBins", "seed")}
    )
    weights = ((place, each, weight) for place, (weight, _) in enumerate(trees))
    nodes = ((place, node) for place, (_, own) in enumerate(trees) for node in own)

    folder = resolve_output_folder(spark, None, "trees")
    files.write_text(spark, f"{folder}/metadata/part-00000", whole)
    create_small_df(spark, weights, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_small_df(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    return model.load(folder)
