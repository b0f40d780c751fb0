import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs, jobs_sql
from staycast.llm.license_templates import TEMPLATES, Template
from staycast.llm.licenses import build_index, scan_licenses
from tests.compare import get_executed_plan
from tests.llm.corpus import query_rows, create_texts_df, write_documents

MIT_TEXT = next(t.wording for t in TEMPLATES if t.label == "mit" and t.key_phrases)


def collect_matches(spark, *texts):
    rows = (
        scan_licenses(create_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [row.matches for row in rows]


def assert_mentions_match_sql(spark, data_dir):
    actual = jobs.license_scan(spark, data_dir).collect()
    expected = query_rows(jobs_sql.LICENSE_MENTIONS, data_dir, "documents")
    assert sorted(tuple(row)[:6] for row in actual) == sorted(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.6 <= row.score <= 1) if row.labels else row.score == 0
    return actual


def test_mentions_match_sql_and_notices_add_labels(spark, corpus_dir):
    actual = assert_mentions_match_sql(spark, corpus_dir)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in actual
    }


def test_edge_case_texts_match_sql(spark, tmp_path):
    texts = [
        None,
        "",
        " ,.\n",
        "CC",
        "by cc",
        "CC_BY cc cc-by\tALL\nRights, reserved",
        "all rights reservedé; éall rights reserved; all\u00a0rights reserved",
        "ALL RİGHTS RESERVED general public licence",
        "rights reserved",
        "word " * 200_000 + "general public license",
        "cc by " * 5_000,
    ]
    assert_mentions_match_sql(spark, write_documents(spark, tmp_path, enumerate(texts)))


def test_every_template_matches_its_own_text(spark):
    matches_per_doc = collect_matches(
        spark, *(f"One two. {template.wording}" for template in TEMPLATES)
    )
    for template_index, matches in enumerate(matches_per_doc):
        assert [m.score for m in matches if m.template == template_index] == [1.0]


def test_matching_tolerates_edits_but_requires_key_phrases_and_alignment(spark):
    edited = MIT_TEXT.replace("any person", "any kind person or firm").replace(
        "sublicense,", ""
    )
    missing_phrase = MIT_TEXT.replace("without restriction", "with restriction")
    with_gap = MIT_TEXT.replace("to deal", "filler " * 40 + "to deal")
    phrases_only = "Permission is hereby granted " + "x " * 24 + "without restriction"
    (match,), *others = collect_matches(
        spark, edited, missing_phrase, with_gap, phrases_only
    )
    assert (match.label, match.start) == ("mit", 0) and 0.8 < match.score < 1
    assert others == [[], [], []]


def test_handles_duplicate_rows_null_keys_and_column_name_collisions(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "no terms here"), (None, "x cc by")]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["word", "file", "label"], F.lit(1))
    )
    actual = map(
        tuple,
        scan_licenses(docs_df).select("doc_id", "n_words", "matches.start").collect(),
    )
    assert sorted(actual, key=repr) == [(1, 2, [0]), (1, 3, []), (None, 3, [1])]
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_build_index_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="key phrase"):
        build_index([Template("own", "use it freely", ("at your risk",))])


def test_plan_has_one_split_one_shuffle_and_no_python_udfs(spark, corpus_dir):
    plan = get_executed_plan(jobs.license_scan(spark, corpus_dir))
    assert plan.count("split(") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
