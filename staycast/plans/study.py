"""End-to-end churn study pipeline, from raw CSV lines to a results folder.

Each stage commits its tables to its own subfolder. Rerunning on the same folder skips completed
stages, so an interrupted study resumes without repeating work or duplicating output.

=========  ==========================================================================
Stage      Tables
=========  ==========================================================================
load       customers (accepted and quarantined records)
prepare    train, test
profile    columns, and the pair plot's points, densities and correlations
tree       rules, confusion_matrix, metrics
forest     class_counts, confusion_matrix, metrics
training   confusion_matrix, metrics
all        comparison, confusion_matrix, metrics
balanced   the same for balanced training data, plus holdout_roc, holdout_accuracy
summary    outcomes
scores     scores (on demand)
=========  ==========================================================================

The models fitted on balanced data are saved in ``models/NB``, ``models/RF`` and ``models/GBT``.
"""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import metrics
from staycast.models import classifiers, experiments
from staycast.models.scorer import Scorer, save_all
from staycast.models.selection import ComparisonResult, CrossValidationConfig
from staycast.operators.evaluation import (
    to_confusion_matrix,
    with_classification_metrics,
)
from staycast.operators.features import prepare_features, to_examples
from staycast.operators.profile import profile_columns
from staycast.operators.records import ORIGIN_COLUMNS, validate_records
from staycast.plans.exploration import write_pair_plot
from staycast.plans.selection import compare_standard
from staycast.session import resolve_output_folder, run_concurrently
from staycast.sources import files
from staycast.sources.csv_files import number_lines
from staycast.sources.intake import Intake
from staycast.sources.store import Versions, read_published, write_tables
from staycast.sources.tables import SPLITS, read_table, union_tables
from staycast.spec import FeatureSpec
from staycast.telecom import CHURN, CHURN_WITHOUT_ID, get_record_schema

logger = logging.getLogger(__name__)

_LINE_KEY = ("file_id", "line_no")
_SINGLE_MODEL_STAGES = {"tree": "DT", "forest": "RF", "training": "NB"}


class Study:
    """A resumable churn study that writes its output to the ``results`` folder.

    ``lines`` holds the CSV input, as numbered lines or as returned by ``csv_files.read_text``. With
    the ``CHURN_WITHOUT_ID`` spec, no customer id is required and identical records share a fold.
    """

    def __init__(
        self, lines: DataFrame, results: str, spec: FeatureSpec = CHURN
    ) -> None:
        self._spark = lines.sparkSession
        self._lines = lines
        self._results = results
        self._spec = spec
        self._validation = CrossValidationConfig(key=spec.keys or spec.features)

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the summary."""
        self._run_stage("load", self._load)
        self._require_same_files()
        self._run_stage("prepare", self._prepare)
        parallel_stages = {
            "profile": self._profile,
            "tree": self._tree,
            "forest": self._forest,
            "training": self._training,
            "all": self._compare_all,
            "balanced": self._compare_balanced,
        }
        run_concurrently(
            self._spark,
            {
                name: partial(self._run_stage, name, fn)
                for name, fn in parallel_stages.items()
            },
        )
        self._run_stage("summary", self._summarise)
        return self.table("summary", "outcomes")

    def scores(self) -> DataFrame:
        """Score the valid records of every split with each saved model. Call ``run`` first."""
        self._run_stage("scores", self._score)
        return self.table("scores", "scores")

    def table(self, stage: str, name: str) -> DataFrame:
        """Read a table from a completed stage."""
        return read_published(self._spark, f"{self._results}/{stage}", name)

    def _run_stage(self, stage: str, stage_fn: Callable[[str], None]) -> None:
        store = Versions(self._spark, f"{self._results}/{stage}")
        if store.latest():
            logger.info("stage %s is already complete", stage)
            return
        with store.new() as folder:
            stage_fn(folder)
        logger.info("stage %s is complete", stage)

    def _fingerprint(self) -> str:
        file_metadata = files.get_file_metadata(
            self._spark, sorted(self._lines.inputFiles())
        )
        return hashlib.sha256(repr((file_metadata, self._spec)).encode()).hexdigest()

    def _require_same_files(self) -> None:
        load_folder = Versions(self._spark, f"{self._results}/load").latest()
        if (
            files.read_text(self._spark, f"{load_folder}/input_files.sha256")
            != self._fingerprint()
        ):
            raise ValueError(
                f"{self._results} holds a study of other files, or of files that have changed "
                "since; use a new folder"
            )

    def _examples(self, split: str) -> DataFrame:
        return to_examples(self.table("prepare", split).drop(*_LINE_KEY), self._spec)

    def _accepted(self) -> dict[str, DataFrame]:
        intake = Intake(self.table("load", "customers"))
        return {split: intake.accepted_in(split).drop("split_name") for split in SPLITS}

    def _load(self, folder: str) -> None:
        fingerprint = self._fingerprint()
        schema = get_record_schema(self._spec)
        validated = validate_records(number_lines(self._lines), schema, self._spec.key)
        if (
            Intake.write(validated, f"{folder}/customers")
            .accepted_in("train")
            .isEmpty()
        ):
            raise ValueError(
                f"no training record was accepted; see the quarantine in {folder}"
            )
        files.write_text(self._spark, f"{folder}/input_files.sha256", fingerprint)

    def _prepare(self, folder: str) -> None:
        prepared = {
            split: prepare_features(df, self._spec)
            for split, df in self._accepted().items()
        }
        write_tables(self._spark, folder, prepared)

    def _profile(self, folder: str) -> None:
        accepted = self._accepted()
        profiles = {
            s: profile_columns(df.drop(*_LINE_KEY), self._spec.keys)
            for s, df in accepted.items()
        }
        write_tables(
            self._spark, folder, {"columns": union_tables(profiles, "split_name")}
        )
        write_pair_plot(accepted["train"], folder)

    def _tree(self, folder: str) -> None:
        report = experiments.run_tree_baseline(self._examples("train"), self._spec)
        write_tables(self._spark, folder, report)

    def _forest(self, folder: str) -> None:
        report = experiments.forest_baseline(self._examples("train"))
        write_tables(self._spark, folder, report)

    def _training(self, folder: str) -> None:
        report = experiments.evaluate_bayes_in_sample(
            self._examples("train"), self._spec
        )
        write_tables(self._spark, folder, report)

    def _compare_all(self, folder: str) -> None:
        train, test = map(self._examples, SPLITS)
        comparison = compare_standard(train, test, self._validation)
        write_tables(self._spark, folder, _build_comparison_report(comparison))

    def _compare_balanced(self, folder: str) -> None:
        # The comparison already refits on balanced data, so reuse its models for holdout metrics.
        train, test = map(self._examples, SPLITS)
        comparison = compare_standard(
            experiments.balanced_rows(train), test, self._validation
        )
        scorers = {
            name: Scorer(self._spec, model) for name, model in comparison.models.items()
        }
        save_all(self._spark, scorers, f"{self._results}/models")
        report = _build_comparison_report(comparison)
        report["holdout_accuracy"] = experiments.accuracy_table(report["metrics"])
        report["holdout_roc"] = experiments.roc_table(comparison.models, test)
        write_tables(self._spark, folder, report)

    def _score(self, folder: str) -> None:
        models = {
            name: Scorer.load(self._spark, f"{self._results}/models/{name}").model
            for name in classifiers.standard_candidates(self._spec)
        }
        records = prepare_features(
            Intake(self.table("load", "customers")).accepted(), self._spec
        )
        scored = classifiers.score_all(
            models, to_examples(records, self._spec), ORIGIN_COLUMNS
        )
        scores = scored.select(
            "model_name", *ORIGIN_COLUMNS, "label", "score", "prediction"
        )
        write_tables(self._spark, folder, {"scores": scores})

    def _summarise(self, folder: str) -> None:
        stage_metrics = {
            stage: self.table(stage, "metrics").withColumn(
                "model_name", F.lit(model_name)
            )
            for stage, model_name in _SINGLE_MODEL_STAGES.items()
        }
        stage_metrics |= {
            stage: self.table(stage, "metrics") for stage in ("all", "balanced")
        }
        stage_metrics["holdout"] = self.table("balanced", "holdout_accuracy")
        outcomes = {
            s: df.select("model_name", *metrics.OUTCOMES)
            for s, df in stage_metrics.items()
        }

        row_counts = (
            self.table("all", "comparison")
            .select("train_rows", "test_rows")
            .first()
            .asDict()
        )
        summary = union_tables(outcomes, "stage").select(
            "stage",
            "model_name",
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
            *metrics.OUTCOMES,
            metrics.accuracy().alias("accuracy"),
        )
        write_tables(self._spark, folder, {"outcomes": summary})


def _build_comparison_report(comparison: ComparisonResult) -> dict[str, DataFrame]:
    test_outcomes = comparison.outcomes.filter(F.col("split_name") == "test")
    outcomes = test_outcomes.select("model_name", *metrics.OUTCOMES)
    return {
        "comparison": comparison.table(),
        "confusion_matrix": to_confusion_matrix(outcomes),
        "metrics": with_classification_metrics(outcomes),
    }


def churn_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the CSV files and summarise each stage's results."""
    lines = read_table(spark, data_dir, "export_lines")
    return Study(lines, resolve_output_folder(spark, output, "churn_study")).run()


def study_without_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study without requiring customer ids; return scores keyed by file and line."""
    lines = read_table(spark, data_dir, "export_lines")
    study = Study(
        lines,
        resolve_output_folder(spark, output, "study_without_ids"),
        CHURN_WITHOUT_ID,
    )
    study.run()
    return study.scores()
