"""Streaming jobs. Each stores its tables and checkpoint in one directory and resumes from it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staycast.functions import metrics
from staycast.functions.numeric import finite
from staycast.models.scorer import Scorer
from staycast.operators.evaluation import count_outcomes, filter_valid_outcomes
from staycast.operators.features import prepare_features
from staycast.operators.history import get_latest_rows
from staycast.operators.profile import profile_columns
from staycast.operators.records import validate_records, build_validated_schema
from staycast.session import create_small_df
from staycast.sources import intake
from staycast.sources.csv_files import number_lines
from staycast.spec import FeatureSpec
from staycast.streaming.sinks import AppendTable, DeduplicatedTable, UpsertTable
from staycast.telecom import UPDATE_ORDER


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, all available input is processed in one batch.

    Attributes:
        every: Keep running and trigger a micro-batch at this interval, such as '5 minutes'.
        files_per_batch: Maximum number of files per micro-batch when processing a backlog.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamingJob[R]:
    """A streaming DataFrame, its micro-batch handler and a reader for the current result."""

    stream: DataFrame
    folder: str
    on_batch: Callable[[DataFrame, int], None]
    result: Callable[[], R]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self.on_batch).trigger(**trigger).start()

    def run(self, every: str | None = None) -> R:
        """Run until the stream ends or is stopped, and return the stored result."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def load_files(
    lines: DataFrame, schema: StructType, spec: FeatureSpec, output_dir: str
) -> StreamingJob[intake.Intake]:
    """Validate and prepare CSV files as they arrive, quarantining invalid records.

    ``lines`` must have line numbers or come from ``csv_files.stream_text``. Each file must be
    complete on arrival. The result contains the accepted and quarantined records.
    """
    spark = lines.sparkSession

    def prepare_output(validated: DataFrame) -> DataFrame:
        return intake.to_storage_layout(prepare_features(validated, spec))

    empty_df = spark.createDataFrame(
        [], build_validated_schema(lines.schema["file_id"], schema)
    )
    table = AppendTable(
        spark,
        f"{output_dir}/customers",
        prepare_output(empty_df).schema,
        intake.PARTITION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            prepare_output(validate_records(number_lines(batch_df), schema, spec.key)),
            batch_id,
        )

    return StreamingJob(
        lines, output_dir, process_batch, lambda: intake.Intake(table.read())
    )


def _compute_scores(updates: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer.score(updates).select(
        "update_id", scorer.spec.key, "changed_at", "score", "prediction"
    )


def score_updates(
    updates: DataFrame, scorer: Scorer, output_dir: str
) -> StreamingJob[DataFrame]:
    """Score valid updates and store the results, deduplicated by ``update_id``."""
    scores = _compute_scores(updates, scorer)
    table = DeduplicatedTable(
        updates.sparkSession,
        f"{output_dir}/scores",
        scores.schema,
        "update_id",
        "changed_at",
    )
    return StreamingJob(scores, output_dir, table.append, table.read)


def track_current_risk(
    updates: DataFrame, scorer: Scorer, output_dir: str
) -> StreamingJob[DataFrame]:
    """Track the score of each customer's latest valid update and their running ``peak_score``.

    Both aggregations are idempotent and order-independent, so no deduplication is needed.
    """
    key = scorer.spec.key
    scores = _compute_scores(updates, scorer)
    risks = scores.select(
        key, *scores.drop(key).columns, F.col("score").alias("peak_score")
    )

    def merge(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df, [key], UPDATE_ORDER, {"peak_score": F.max("peak_score")}
        )

    table = UpsertTable(updates.sparkSession, f"{output_dir}/risk", risks.schema, merge)
    return StreamingJob(risks, output_dir, table.upsert, table.read)


def _build_daily_summary_job(
    events: DataFrame,
    dedup_columns: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> StreamingJob[DataFrame]:
    """Aggregate new events incrementally. ``dedup_columns`` is (ID column, event time column)."""
    spark = events.sparkSession
    event_table = DeduplicatedTable(
        spark, f"{output_dir}/events", events.schema, *dedup_columns
    )
    # Daily aggregates are small, so rewrite the whole table on every batch.
    schema = merge(summarise(events)).schema
    daily_table = UpsertTable(
        spark, f"{output_dir}/daily", schema, merge, compact_every=1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_table.append(batch_df, batch_id)
        daily_table.upsert(summarise(event_table.last_added()), batch_id)

    return StreamingJob(events, output_dir, process_batch, daily_table.read)


def track_daily_metrics(
    score_log: DataFrame, output_dir: str
) -> StreamingJob[DataFrame]:
    """Track each model's daily outcome counts, accuracy and weighted F1.

    Late-arriving entries update the metrics for their event date.
    """

    def summarise(entries: DataFrame) -> DataFrame:
        score_date = F.col("scored_at").cast("date").alias("score_date")
        return count_outcomes(entries, ["model_name", score_date])

    def merge(outcomes: DataFrame) -> DataFrame:
        totals = outcomes.groupBy("model_name", "score_date").agg(
            *metrics.outcome_sum_aggs()
        )
        return totals.withColumns(
            {"accuracy": metrics.accuracy(), "weighted_f1": metrics.weighted_f1()}
        )

    entries = filter_valid_outcomes(score_log).select(
        "score_id", "scored_at", "model_name", "label", "prediction"
    )
    return _build_daily_summary_job(
        entries, ["score_id", "scored_at"], summarise, merge, output_dir
    )


def track_daily_profile(
    updates: DataFrame, train_df: DataFrame, spec: FeatureSpec, output_dir: str
) -> StreamingJob[DataFrame]:
    """Track each feature's daily count, sum and mean, and its ``shift`` from the training mean.

    The shift is in training standard deviations. Late-arriving updates count towards their event
    date.
    """
    feature_names = F.lit(list(spec.features))
    stats = profile_columns(prepare_features(train_df, spec).select(*spec.features))
    baseline = create_small_df(
        updates.sparkSession,
        stats.select("column_name", "mean", "stddev").collect(),
        "feature_name string, training_mean double, training_stddev double",
    )

    def summarise(changes: DataFrame) -> DataFrame:
        change_date = F.col("changed_at").cast("date").alias("change_date")
        values = F.posexplode(F.array(*map(finite, spec.features))).alias(
            "slot", "value"
        )
        return (
            changes.select(change_date, values)
            .groupBy("change_date", "slot")
            .agg(
                F.count("value").alias("value_count"), F.sum("value").alias("value_sum")
            )
            .withColumn("feature_name", F.get(feature_names, "slot"))
        )

    def merge(partial_sums: DataFrame) -> DataFrame:
        mean = F.try_divide("value_sum", "value_count")
        shift = F.try_divide(mean - F.col("training_mean"), "training_stddev")
        totals = partial_sums.groupBy("change_date", "feature_name").agg(
            F.sum("value_count").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
        )
        # Broadcast the baseline, which has only one row per feature.
        return totals.join(F.broadcast(baseline), "feature_name").select(
            *totals.columns, mean.alias("mean"), shift.alias("shift")
        )

    changes = prepare_features(updates, spec).select(
        "update_id", "changed_at", *spec.features
    )
    return _build_daily_summary_job(
        changes, ["update_id", "changed_at"], summarise, merge, output_dir
    )
