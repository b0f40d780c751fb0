from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staycast.llm import jobs
from staycast.sources.store import read_published
from tests.llm import test_near_duplicates, test_secret_ledger
from tests.llm.corpus import read_rows, write_documents
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_packing import count_gapless_sequences, compute_expected_chunks


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, tmp_path_factory):
    """Return the input corpus with added edge cases, followed by each stage's output rows."""
    rows = [tuple(doc.values())[:4] for doc in read_rows(corpus_dir, "documents")]
    rows[:3] = [(*rows[0][:2], None, None), rows[1], rows[1]]
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    data_dir = write_documents(
        spark, tmp_dir, [*rows, (-1, None), (-2, ""), (-3, "12 34")]
    )
    corpus_pipeline.run(spark, data_dir, f"{tmp_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_outputs = [
        read_published(spark, f"{tmp_dir}/out/{name}", name) for name in stage_names
    ]
    documents = jobs.read(spark, data_dir, "documents")
    assert all(df.dtypes == documents.dtypes for df in stage_outputs[:-1])
    return [df.collect() for df in (documents, *stage_outputs)]


def test_drops_only_documents_without_detected_language(stages):
    dropped_ids = {row.doc_id for row in set(stages[0]) - set(stages[1])}
    assert {-1, -2, -3} <= dropped_ids and len(dropped_ids) <= 3 + 0.01 * len(stages[0])


def test_keeps_first_document_per_duplicate_cluster(stages):
    clusters = test_near_duplicates.deduplicate_brute_force(
        row[:2] for row in stages[1]
    )
    assert sorted(row.doc_id for row in stages[2]) == [
        doc_id for doc_id, *_, is_kept in clusters if is_kept
    ]


def test_drops_exactly_the_documents_with_secrets(stages):
    clean_rows = [
        row
        for row in stages[2]
        if not test_secret_ledger.scan_brute_force(row.text)[-1]
    ]
    assert Counter(stages[3]) == Counter(clean_rows) and len(clean_rows) < len(
        stages[2]
    )


def test_mix_meets_source_targets_for_filtered_corpus(stages):
    words_before, words_after = Counter(), Counter()
    for word_counts, rows in ((words_before, stages[3]), (words_after, stages[4])):
        for row in rows:
            word_counts[row.source] += len(row.text.split())
    assert set(stages[4]) <= set(stages[3]) and max(Counter(stages[4]).values()) == 3
    for source, target in compute_expected_targets(words_before).items():
        max_doc_words = max(
            len(row.text.split()) for row in stages[3] if row.source == source
        )
        assert abs(words_after[source] - target) <= max_doc_words / 2


def test_packs_every_document_copy(stages):
    assert sorted(row[:5] for row in stages[5]) == sorted(
        compute_expected_chunks(r[:2] for r in stages[4])
    )
    assert (
        count_gapless_sequences(stages[5])
        < 1.02 * sum(row.length for row in stages[5]) / 2048
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_failed_run_resumes_and_rejects_different_input(spark, tmp_path, monkeypatch):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        should_fail = F.lit(stage_calls.count("second") == 1) & (F.col("doc_id") == 3)
        return docs.filter(F.assert_true(~should_fail, "stopped on purpose").isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    data_dir = write_documents(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    output_dir = f"{tmp_path}/out"
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    resumed_rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    assert sorted(row.doc_id for row in resumed_rows) == [2, 3]
    assert stage_calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(
            spark, write_documents(spark, tmp_path / "other", [(4, "d")]), output_dir
        )
