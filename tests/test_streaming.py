"""Streaming jobs must produce the same tables regardless of batching, replays or interruptions."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staycast.plans import ingestion_sql, live, live_sql
from staycast.session import create_small_df
from staycast.sources import files
from staycast.sources.store import Versions
from staycast.sources.tables import stream_table
from staycast.streaming import jobs
from staycast.streaming.sinks import AppendTable, DeduplicatedTable, UpsertTable
from tests import tables
from tests.brute_force import read_valid_rows
from tests.compare import assert_matches_sql, compute_pairwise_auc, run_sql

FEEDS = ("subscriber_updates", "score_log", "export_lines")


def _write_feed_batch(
    folder: Path, rows: dict[str, list[dict]], batch_index: int
) -> None:
    """Write a third of each feed. Duplicates and late rows span batches; CSV files do not."""
    for name in ("subscriber_updates", "score_log"):
        tables.add_part_file(folder, name, rows[name][batch_index::3])
    batch_lines = [
        line for line in rows["export_lines"] if line["file_id"] % 3 == batch_index
    ]
    tables.add_part_file(folder, "export_lines", batch_lines)


@contextmanager
def _interrupt_at_commit(committed: bool):
    """Fail the stream just before, or just after, a batch's first table is committed."""
    write_text = files.write_text

    def failing_write(*args):
        if committed:
            write_text(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", failing_write)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def _run_with_interruptions(spark, job, folder: Path):
    rows = tables.make_edge_case_tables()
    data_dir = tables.write_tables(
        folder, {"subscribers_train": rows["subscribers_train"]}
    )
    output_dir = str(folder / "out")
    _write_feed_batch(folder, rows, 0)
    job(spark, data_dir, output_dir)
    _write_feed_batch(folder, rows, 1)
    for committed in (False, True):
        with _interrupt_at_commit(committed):
            job(spark, data_dir, output_dir)
    _write_feed_batch(folder, rows, 2)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (live.stream_current_risk, live_sql.CURRENT_RISK),
        (live.stream_daily_metrics, live_sql.DAILY_METRICS),
        (live.stream_daily_profile, live_sql.DAILY_PROFILE),
    ],
    ids=["risk", "metrics", "profile"],
)
def test_output_matches_sql_across_batches_and_restarts(spark, tmp_path, job, sql):
    assert_matches_sql(
        _run_with_interruptions(spark, job, tmp_path), sql, str(tmp_path)
    )


def test_every_record_is_loaded_or_quarantined_once(spark, tmp_path):
    loaded_df = _run_with_interruptions(spark, live.stream_load_files, tmp_path)
    assert_matches_sql(loaded_df, live_sql.PREPARED_RECORDS, str(tmp_path))

    batches = Versions(spark, f"{tmp_path}/out/customers").committed().values()
    quarantined_count = sum(
        spark.read.parquet(f"{b}/outcome=quarantine").count() for b in batches
    )
    assert (
        quarantined_count
        == run_sql(ingestion_sql.REJECTED_LINES, str(tmp_path)).num_rows
    )


def test_each_update_is_scored_once_and_by_one_model(spark, tmp_path):
    scores = _run_with_interruptions(
        spark, live.stream_score_updates, tmp_path
    ).toPandas()
    cols = "update_id, customer_id, changed_at"
    updates = read_valid_rows(
        str(tmp_path), "subscriber_updates", cols
    ).drop_duplicates("update_id")
    joined = scores.merge(updates, validate="one_to_one")
    assert len(joined) == len(scores) == len(updates)
    assert compute_pairwise_auc(joined.label, joined.score) > 0.8
    assert len(Versions(spark, f"{tmp_path}/out/model").committed()) == 1


def test_processes_backlog_one_file_per_batch(spark, awkward_dir, tmp_path):
    trigger = jobs.Pace(files_per_batch=1)
    metrics_df = live.stream_daily_metrics(spark, awkward_dir, str(tmp_path), trigger)
    assert_matches_sql(metrics_df, live_sql.DAILY_METRICS, awkward_dir)
    assert list(Versions(spark, f"{tmp_path}/events").committed()) == [0, 1, 2]


def test_running_job_updates_daily_metrics_on_late_event(spark, tmp_path):
    true_positive = tables.make_log_entry(1, 0, 1.0, 0.9)
    later_entry = tables.make_log_entry(2, 2400, 0.0, 0.1)
    data_dir = tables.write_tables(
        tmp_path, {"score_log": [true_positive, later_entry]}
    )
    job = jobs.track_daily_metrics(
        stream_table(spark, data_dir, "score_log"), f"{tmp_path}/out"
    )

    def get_first_day_metrics():
        query.processAllAvailable()
        row = min(job.result().collect())
        return row.tp, row.fn, row.accuracy

    query = job.start(every="1 second")
    try:
        assert get_first_day_metrics() == (1, 0, 1.0)
        tables.add_part_file(
            tmp_path,
            "score_log",
            [true_positive, tables.make_log_entry(3, 1, 1.0, 0.2)],
        )
        assert get_first_day_metrics() == (1, 1, 0.5)
    finally:
        query.stop()


def test_empty_feed_returns_empty_table(spark, tmp_path):
    for name in FEEDS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert live.stream_daily_metrics(spark, str(tmp_path)).collect() == []
    assert live.stream_load_files(spark, str(tmp_path)).collect() == []


def test_upsert_table_compacts_and_ignores_replayed_batches(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    batches = [
        create_small_df(spark, [(0, 1), (n + 1, 1)], "key int, n bigint")
        for n in range(5)
    ]
    table = UpsertTable(spark, str(tmp_path), batches[0].schema, merge, compact_every=3)
    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
    assert dict(table.read().collect()) == {0: 5, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    assert list(Versions(spark, f"{tmp_path}/full").committed()) == [0, 3]
    assert list(Versions(spark, f"{tmp_path}/changes").committed()) == [1, 2, 4]


def test_deduplicated_table_prunes_week_partitions_outside_batch(spark, tmp_path):
    def make_events(*hours):
        rows = [(hour, tables.update(hour, hour, {})["changed_at"]) for hour in hours]
        return create_small_df(spark, rows, "id bigint, time timestamp_ntz")

    table = DeduplicatedTable(spark, str(tmp_path), make_events().schema, "id", "time")
    table.append(make_events(0, 500, 500), 0)
    # The first week's files are deliberately corrupted, so reading them would fail the batch.
    for part_file in tmp_path.glob("*/week=2025-01-27/*.parquet"):
        part_file.write_bytes(random.Random(0).randbytes(64))
    table.append(make_events(500, 501), 1)
    assert [row.id for row in table.last_added().collect()] == [501]


def test_rejects_batching_that_could_split_records_from_header(spark, awkward_dir):
    with pytest.raises(ValueError, match="from their header"):
        live.stream_load_files(spark, awkward_dir, pace=jobs.Pace(files_per_batch=1))


def test_compacts_and_deduplicates_across_many_batches(spark, tmp_path, monkeypatch):
    def make_events(*days):
        rows = [(day, tables.update(day, 24 * day, {})["changed_at"]) for day in days]
        return create_small_df(spark, rows, "id bigint, time timestamp_ntz")

    def reopen_table():
        return DeduplicatedTable(
            spark, str(tmp_path), make_events().schema, "id", "time", merge_every=3
        )

    listed_dirs, list_names = set(), files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda s, f: listed_dirs.add(f) or list_names(s, f)
    )
    for batch_id in range(30):
        listed_dirs.clear()
        for _ in range(2):
            reopen_table().append(make_events(batch_id, batch_id // 2), batch_id)
        # Worst case: two 9-batch segments, two 3-batch segments, three single batches
        # and the new batch.
        assert len(listed_dirs) <= 8

    stored_df = reopen_table().read()
    assert sorted(row.id for row in stored_df.collect()) == list(range(30))
    # The first 27 batches have been compacted into one segment.
    assert len({Path(file).parents[1] for file in stored_df.inputFiles()}) == 4


def test_compaction_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    batches = [
        create_small_df(spark, [(n, "ab"[n % 2])], "n int, kind string")
        for n in range(3)
    ]
    table = AppendTable(
        spark, str(tmp_path), batches[0].schema, ["kind"], merge_every=2
    )
    table.append(batches[0], 0)
    table.append(batches[1], 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *args: 1 / 0)
        table.append(batches[2], 2)
    assert sorted(table.read().collect()) == [(0, "a"), (1, "b")]
    table.append(batches[2], 2)
    assert sorted(table.read().collect()) == [(0, "a"), (1, "b"), (2, "a")]
