"""Streaming jobs for the telecom tables.

Each job processes all available data and returns its output table. Rerunning with the same
``output`` resumes from the checkpoint. ``pace`` can limit the micro-batch size or keep the job running.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.models import classifiers
from staycast.models.bayes import NaiveBayes
from staycast.models.scorer import Scorer
from staycast.plans.inputs import load_training_table
from staycast.session import resolve_output_folder
from staycast.sources.store import Versions
from staycast.sources.tables import stream_table
from staycast.streaming import jobs
from staycast.streaming.jobs import AVAILABLE_NOW, Pace
from staycast.telecom import CHURN, CUSTOMER_SCHEMA


def _load_or_fit_scorer(
    spark: SparkSession, data_dir: str, estimator: classifiers.Estimator, folder: str
) -> Scorer:
    """Fit a scorer on a job's first run and reload it afterwards, so all scores use one model."""
    model_root = f"{folder}/model"
    if Versions(spark, model_root).latest():
        return Scorer.load(spark, model_root)
    scorer = Scorer.fit(estimator, load_training_table(spark, data_dir), CHURN)
    scorer.save(spark, model_root)
    return scorer


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load CSV files into a prepared table as they land, and quarantine bad records."""
    if pace.files_per_batch:
        raise ValueError(
            "files_per_batch would count the Parquet parts of export_lines and could part records "
            "from their header; only 'watch' can limit its batches by CSV files"
        )
    folder = resolve_output_folder(spark, output, "stream_load_files")
    lines = stream_table(spark, data_dir, "export_lines")
    return (
        jobs.load_files(lines, CUSTOMER_SCHEMA, CHURN, folder)
        .run(pace.every)
        .accepted()
    )


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming customer update with gradient-boosted trees and write it exactly once."""
    folder = resolve_output_folder(spark, output, "stream_score_updates")
    scorer = _load_or_fit_scorer(spark, data_dir, classifiers.boosted_trees(), folder)
    updates = stream_table(spark, data_dir, "subscriber_updates", pace.files_per_batch)
    return jobs.score_updates(updates, scorer, folder).run(pace.every)


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each customer's current and peak churn risk from the change feed."""
    folder = resolve_output_folder(spark, output, "stream_current_risk")
    scorer = _load_or_fit_scorer(spark, data_dir, NaiveBayes(CHURN.features), folder)
    updates = stream_table(spark, data_dir, "subscriber_updates", pace.files_per_batch)
    return jobs.track_current_risk(updates, scorer, folder).run(pace.every)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each model's daily outcome counts, accuracy and weighted F1 from the score log stream."""
    folder = resolve_output_folder(spark, output, "stream_daily_metrics")
    score_log = stream_table(spark, data_dir, "score_log", pace.files_per_batch)
    return jobs.track_daily_metrics(score_log, folder).run(pace.every)


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the change feed's daily feature means for drift from the training table."""
    folder = resolve_output_folder(spark, output, "stream_daily_profile")
    updates = stream_table(spark, data_dir, "subscriber_updates", pace.files_per_batch)
    job = jobs.track_daily_profile(
        updates, load_training_table(spark, data_dir), CHURN, folder
    )
    return job.run(pace.every).drop("value_sum")
