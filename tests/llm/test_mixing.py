import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs
from staycast.llm.mixing import Mixture
from staycast.session import create_small_df
from tests.llm.corpus import read_rows, write_documents

SIZED = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def compute_expected_targets(sizes):
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            w for source, w in weights.items() if source not in capped
        )
        targets = {
            s: remaining_budget * w / uncapped_weight
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {s: 3 * sizes[s] for s in targets if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(spark, data_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(data_dir, "documents")}
    rows = jobs.source_mix(spark, data_dir).collect()
    rows_by_source = defaultdict(list)
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert row.size == len((docs[row.doc_id]["text"] or "").encode().split())
        assert row.taken == row.copies * row.size and abs(row.copies - row.rate) <= 1
        assert 0 <= row.copies <= 3
        rows_by_source[docs[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_corpus_meets_targets_with_exponentially_tilted_rates(spark, corpus_dir):
    assert_meets_targets(spark, corpus_dir)


def test_capped_empty_skewed_and_null_sources_meet_targets(spark, tmp_path):
    rng = random.Random(1)
    sources = (
        ["B"] * 2
        + ["a"] * 300
        + ["é"] * 40
        + ["\uffff"] * 50
        + ["🙂"] * 9
        + [None] * 20
    )
    rows = [
        (n, "w\u00a0w\x0b" * rng.randint(1, 90), None, s) for n, s in enumerate(sources)
    ]
    rows += [(-1, None, None, ""), (-2, " ", None, "a"), (-3, "w " * 9_000, None, "a")]
    assert_meets_targets(spark, write_documents(spark, tmp_path, rows))


def test_resampling_preserves_row_values_and_is_independent_of_partitioning(spark):
    rows = [(n, "ab"[n % 4 == 0], 5 + n % 17) for n in range(200)] + [(None, "a", None)]
    rows += [(7, "a", 12), (900, "unweighted", 50)]
    docs_df = create_small_df(spark, rows, SIZED).withColumns(
        dict.fromkeys(["copies", "row"], F.lit("x"))
    )
    weights_df = create_small_df(
        spark, [("a", 1.0), ("b", 1.0), ("absent", 9.0)], WEIGHTS
    )
    samples = [
        Mixture.fit(docs_df.repartition(n), weights_df).apply(docs_df).collect()
        for n in (1, 7)
    ]
    assert Counter(samples[0]) == Counter(samples[1])
    assert (
        set(samples[0]) <= set(docs_df.collect())
        and samples[0].count((None, "a", None, "x", "x")) == 1
    )
    half_size = sum(row[2] or 0 for row in rows) / 2
    for source, target in {"a": half_size, "b": half_size, "unweighted": 0}.items():
        assert (
            abs(
                sum(row.size or 0 for row in samples[0] if row.source == source)
                - target
            )
            <= 12
        )


def test_max_copies_of_one_downsamples_without_replacement(spark):
    docs_df = create_small_df(spark, [(n, "a", 10 + n % 5) for n in range(100)], SIZED)
    mixture = Mixture.fit(
        docs_df, create_small_df(spark, [("a", 1.0)], WEIGHTS), share=0.25, max_copies=1
    )
    sample = mixture.apply(docs_df).collect()
    assert (
        len(set(sample)) == len(sample)
        and abs(sum(row.size for row in sample) - 300) <= 7
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jobs.source_mix(spark, write_documents(spark, tmp_path, [])).collect() == []
