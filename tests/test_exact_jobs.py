"""Check each exact-result job against reference SQL on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from staycast.plans import (
    campaigns,
    campaigns_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    ranking,
    ranking_sql,
    training,
    training_sql,
)
from staycast.session import run_concurrently
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    ingestion.infer_file_schemas: ingestion_sql.FILE_SCHEMAS,
    ingestion.check_file_headers: ingestion_sql.HEADER_CHECKS,
    ingestion.rejected_lines: ingestion_sql.REJECTED_LINES,
    ingestion.load_customer_files: ingestion_sql.ACCEPTED_RECORDS,
    ingestion.merge_updates: ingestion_sql.MERGED_CUSTOMERS,
    profiling.profile_tables: profiling_sql.TABLE_PROFILES,
    profiling.value_checks: profiling_sql.VALUE_CHECKS,
    profiling.preview_rows: profiling_sql.FIRST_ROWS,
    profiling.preview_transposed: profiling_sql.FIRST_ROWS_TRANSPOSED,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.customer_overlap: profiling_sql.CUSTOMER_OVERLAP,
    exploration.pairwise_histogram: exploration_sql.JOINT_HISTOGRAMS,
    exploration.kernel_density: exploration_sql.DENSITY_CURVES,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.redundant_columns: exploration_sql.REDUNDANT_COLUMNS,
    exploration.churn_by_segment: exploration_sql.SEGMENT_RATES,
    exploration.churn_drivers: exploration_sql.CLASS_SEPARATION,
    exploration.train_test_drift: exploration_sql.DRIFT,
    preparation.prepare_tables: preparation_sql.PREPARED_TABLES,
    preparation.vectorize_tables: preparation_sql.VECTORS,
    preparation.enrich_with_behaviour: preparation_sql.CUSTOMERS_WITH_BEHAVIOUR,
    preparation.labeled_points: preparation_sql.LABELLED_POINTS,
    preparation.index_strings: preparation_sql.FREQUENCY_INDEX,
    preparation.feature_catalog: preparation_sql.FEATURE_CATALOG,
    preparation.balance_fractions: preparation_sql.BALANCING_FRACTIONS,
    training.naive_bayes_model: training_sql.BAYES_PARAMETERS,
    training.naive_bayes_scores: training_sql.BAYES_TEST_SCORES,
    evaluation.missed_churners: evaluation_sql.MISSED_CHURNERS,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.comparison_table: evaluation_sql.MODEL_COMPARISON,
    evaluation.metrics_by_state: evaluation_sql.STATE_METRICS,
    ranking.roc_points: ranking_sql.ROC_CURVES,
    ranking.auc_by_model: ranking_sql.ROC_AREAS,
    ranking.auc_intervals: ranking_sql.ROC_AREA_INTERVALS,
    ranking.precision_recall_points: ranking_sql.PRECISION_RECALL_CURVES,
    ranking.best_threshold: ranking_sql.BEST_THRESHOLDS,
    ranking.gains_by_decile: ranking_sql.DECILE_GAINS,
    ranking.score_calibration: ranking_sql.CALIBRATION,
    campaigns.majority_vote: campaigns_sql.MAJORITY_VOTES,
    campaigns.model_agreement: campaigns_sql.MODEL_AGREEMENT,
    campaigns.retention_list: campaigns_sql.RETENTION_LIST,
    campaigns.campaign_triggers: campaigns_sql.CHURN_SPELLS,
    live.stream_load_files: live_sql.PREPARED_RECORDS,
    live.stream_current_risk: live_sql.CURRENT_RISK,
    live.stream_daily_metrics: live_sql.DAILY_METRICS,
    live.stream_daily_profile: live_sql.DAILY_PROFILE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, telecom_dir, awkward_dir, empty_dir):
    def check(data_dir):
        try:
            assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, {d: partial(check, d) for d in (telecom_dir, awkward_dir, empty_dir)}
    )
