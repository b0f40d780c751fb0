import pytest
from pyspark.sql import functions as F

from staycast import session
from staycast.models.scorer import Scorer
from staycast.plans import ingestion, ingestion_sql
from staycast.sources.intake import Intake
from staycast.sources.store import Versions, publish, read_published
from tests import tables
from tests.compare import assert_matches_sql


def test_readers_see_only_committed_versions(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).filter(F.raise_error("stopped by the test").isNull())
    with pytest.raises(Exception, match="stopped by the test"):
        publish(spark, root, {"a": spark.range(2), "b": failing_df})
    assert read_published(spark, root, "a").count() == 1

    publish(spark, root, {"a": spark.range(3)})
    assert read_published(spark, root, "a").count() == 3
    assert list(Versions(spark, root).committed()) == [1, 2]


def test_missing_result_or_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete result"):
        read_published(spark, str(tmp_path), "a")
    with pytest.raises(FileNotFoundError, match="no saved model"):
        Scorer.load(spark, str(tmp_path))


def test_reload_is_idempotent_and_preserves_existing_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    ingestion.load_customer_files(spark, awkward_dir, str(tmp_path))
    existing_paths = set(tmp_path.rglob("*"))
    ingestion.load_customer_files(spark, awkward_dir, str(tmp_path))
    assert existing_paths < set(tmp_path.rglob("*"))
    assert list(tmp_path.glob("*/customers/outcome=accepted/split_name=train"))

    intake = Intake(read_published(spark, str(tmp_path), "customers"))
    accepted_df = intake.accepted().select(
        "file_id", "line_no", "split_name", *tables.make_customer(1)
    )
    assert_matches_sql(accepted_df, ingestion_sql.ACCEPTED_RECORDS, awkward_dir)
    quarantine_df = intake.quarantine().drop("split_name")
    assert_matches_sql(quarantine_df, ingestion_sql.REJECTED_LINES, awkward_dir)


def test_incremental_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    rows_by_table = tables.make_edge_case_tables()
    updates = sorted(
        rows_by_table["subscriber_updates"], key=lambda update: update["changed_at"]
    )
    for batch_id, batch in enumerate(
        [updates[300:], updates[:150], updates[100:350], updates[:150]]
    ):
        batch_tables = {
            "subscribers_train": rows_by_table["subscribers_train"],
            "subscriber_updates": batch,
        }
        data_dir = tables.write_tables(tmp_path / str(batch_id), batch_tables)
        merged_df = ingestion.merge_updates(spark, data_dir, str(tmp_path / "merged"))
    assert_matches_sql(merged_df, ingestion_sql.MERGED_CUSTOMERS, awkward_dir)


def test_default_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (
        session.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)
