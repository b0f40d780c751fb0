import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from staycast.llm import jobs
from staycast.llm.secret_ledger import drop_leaking, read_ledger, scan_secrets
from staycast.llm.secret_rules import FORMAT_RULES, GENERIC_RULES, Rule
from staycast.session import create_small_df
from tests.llm.corpus import read_rows, create_texts_df, write_documents

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "X7" * 8
HEX_KEY = "0123456789abcdef" * 2
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z" * 12,
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Z" * 16,
    "jwt": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
    "url_password": "https://someone:made-up@example.com",
}
SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
SECRET_RULES = [
    (
        "assign",
        rf"""(?ai){SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def scan_brute_force(text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind, *_ in SECRET_RULES]
    return (
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def assert_matches_brute_force(spark, data_dir):
    expected = [
        (d["doc_id"], *scan_brute_force(d["text"]))
        for d in read_rows(data_dir, "documents")
    ]
    assert sorted(map(tuple, jobs.secret_scan(spark, data_dir).collect())) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_corpus_matches_brute_force(spark, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir)


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        HEX_KEY,
        HEX_KEY,
        HEX_KEY[:23],
        f'🙂é {ACCESS_KEY} 🙂 API_KEY\' : "{HEX_KEY}" {ACCESS_KEY[:19]}',
        "token=token: abcdefgh",
        "token=abc passwd=abcdef ſecret=abcdefgh toKen=abcdefgh",
        "filler " * 200_000 + "password=madeup",
        f"{HEX_KEY} " * 5_000,
    ]
    assert_matches_brute_force(
        spark, write_documents(spark, tmp_path, enumerate(texts))
    )


def test_detects_each_known_secret_format(spark, tmp_path):
    docs_df = create_texts_df(
        spark, enumerate(f"see {SAMPLE_SECRETS[rule.kind]} ." for rule in FORMAT_RULES)
    )
    actual = scan_secrets(docs_df, str(tmp_path / "ledger")).orderBy("doc_id").collect()
    assert [[s.kind for s in row.spans] for row in actual] == [
        [r.kind] for r in FORMAT_RULES
    ]


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    pin_rule = Rule("pin", r"pin \d{4}")
    history = [("a", 1, HEX_KEY), ("a", 2, "pin 1234"), ("b", 1, HEX_KEY)]

    def scan(rows, rules):
        versions_df = create_small_df(
            spark, rows, "path string, commit int, text string"
        )
        actual = scan_secrets(
            versions_df, ledger_path, rules, keys=["path", "commit"]
        ).collect()
        pair_count = read_ledger(spark, ledger_path).select(F.explode("rules")).count()
        return {
            (r.path, r.commit): [s.kind for s in r.spans] for r in actual if r.spans
        }, pair_count

    expected = {("a", 1): ["hex"], ("b", 1): ["hex"]}
    assert scan(history, GENERIC_RULES) == (expected, 6)
    assert scan(history, GENERIC_RULES) == (expected, 6)
    history += [("c", 3, HEX_KEY), ("c", 4, "clean")]
    expected[("c", 3)] = ["hex"]
    assert scan(history, GENERIC_RULES) == (expected, 9)
    assert scan(history, [*GENERIC_RULES, pin_rule]) == (
        expected | {("a", 2): ["pin"]},
        12,
    )
    assert scan(history, [*GENERIC_RULES, Rule("pin", r"pin \d{6}")]) == (expected, 15)


def test_handles_duplicate_rows_null_keys_and_column_name_collisions(spark, tmp_path):
    docs_df = create_texts_df(spark, [(1, f"x {HEX_KEY}")] * 2 + [(None, ACCESS_KEY)])
    docs_df = docs_df.withColumns(dict.fromkeys(["blob", "spans", "rules"], F.lit(1)))
    actual = scan_secrets(docs_df, str(tmp_path / "ledger")).orderBy("doc_id").collect()
    assert [(r.doc_id, *map(tuple, r.spans)) for r in actual] == [
        (None, ("access", 0, 20)),
        (1, ("hex", 2, 34)),
        (1, ("hex", 2, 34)),
    ]
    assert scan_secrets(docs_df.limit(0), str(tmp_path / "other")).collect() == []


def test_keeps_clean_rows_that_share_a_key_with_rows_containing_secrets(
    spark, tmp_path
):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean"), (2, None), (3, "")]
    docs_df = create_texts_df(
        spark, [*clean_rows, (1, HEX_KEY), (None, ACCESS_KEY), (4, HEX_KEY)]
    )
    filtered_df = drop_leaking(
        docs_df.withColumn("blob", F.lit("own")), str(tmp_path / "ledger")
    )
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "own") for row in clean_rows
    )
