"""Bundle a fitted classifier with its feature preparation for saving, loading and scoring."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.encoding import verdict
from staycast.models import classifiers
from staycast.models.bayes import BayesModel
from staycast.models.classifiers import Classifier, Estimator
from staycast.models.experiments import balanced_rows
from staycast.operators.features import VectorIndex, prepare_features, to_examples
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.store import Versions
from staycast.spec import FeatureSpec


@dataclass(frozen=True)
class Scorer:
    """Scores raw customer rows, reusing the training preprocessing to avoid training-serving skew.

    ``index`` is set if the model was fitted on indexed categories and labels.
    """

    spec: FeatureSpec
    model: Classifier
    index: VectorIndex | None = None

    @classmethod
    def fit(
        cls, estimator: Estimator, customers: DataFrame, spec: FeatureSpec
    ) -> "Scorer":
        """Fit ``estimator`` on the usable rows of a raw, labelled table."""
        return cls(
            spec,
            classifiers.fit(
                estimator, to_examples(prepare_features(customers, spec), spec)
            ),
        )

    @classmethod
    def fit_balanced(
        cls,
        candidates: Mapping[str, Estimator],
        customers: DataFrame,
        spec: FeatureSpec,
    ) -> dict[str, "Scorer"]:
        """Balance and index the usable rows once, then fit every candidate on the result."""
        balanced = balanced_rows(to_examples(prepare_features(customers, spec), spec))
        index = VectorIndex.fit(balanced, spec.features)
        models = classifiers.fit_all(
            candidates, index.index_label(index.index_features(balanced))
        )
        return {name: cls(spec, model, index) for name, model in models.items()}

    def score(self, customers: DataFrame) -> DataFrame:
        """Return the usable rows after preprocessing, with ``score`` and ``prediction`` added.

        Both refer to the original label 1, regardless of its index. The input needs no label.
        """
        examples = to_examples(prepare_features(customers, self.spec), self.spec)
        if self.index is None:
            return classifiers.score(self.model, examples)
        scored = classifiers.score(self.model, self.index.index_features(examples))
        score = 1 - F.col("score") if self.index.frequent_label else F.col("score")
        return scored.withColumns({"score": score, "prediction": verdict(score)})

    def save(self, spark: SparkSession, root: str) -> None:
        """Save this scorer as a new model version under ``root``."""
        manifest = {"spec": asdict(self.spec), "model_type": type(self.model).__name__}
        if self.index is not None:
            manifest["index"] = asdict(self.index)
        with Versions(spark, root).new() as folder:
            if isinstance(self.model, BayesModel):
                manifest["model"] = asdict(self.model)
            else:
                self.model.save(f"{folder}/model")
            files.write_text(
                spark, f"{folder}/scorer.json", json.dumps(manifest, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Scorer":
        """Load the latest complete model version from ``root``."""
        folder = Versions(spark, root).latest()
        if folder is None:
            raise FileNotFoundError(f"no saved model in {root}")
        manifest = json.loads(files.read_text(spark, f"{folder}/scorer.json"))
        fields = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in manifest["spec"].items()
        }
        if manifest["model_type"] == BayesModel.__name__:
            model = BayesModel(**manifest["model"])
        else:
            model = getattr(classification, manifest["model_type"]).load(
                f"{folder}/model"
            )
        index = VectorIndex(**manifest["index"]) if "index" in manifest else None
        return cls(FeatureSpec(**fields), model, index)


def save_all(spark: SparkSession, scorers: Mapping[str, Scorer], root: str) -> None:
    """Save each scorer to ``<root>/<name>``."""
    save_tasks = {
        name: partial(scorer.save, spark, f"{root}/{name}")
        for name, scorer in scorers.items()
    }
    run_concurrently(spark, save_tasks)
