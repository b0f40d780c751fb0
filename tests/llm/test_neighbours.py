from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs, neighbours
from staycast.llm.cross_polytope import CrossPolytopeHash
from staycast.llm.neighbours import nearest_neighbours
from staycast.llm.vectors import normalise_rows
from staycast.session import create_small_df
from tests.llm.corpus import read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1)) and len(
            {query_id, *ids}
        ) == k + 1
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(rows_by_query))


def test_corpus_recall(spark, corpus_dir):
    rows = sorted(read_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = jobs.neighbour_search(spark, corpus_dir)
    assert (
        check_and_compute_recall(result_df, vectors, range(0, len(rows), 20), 20)
        >= 0.95
    )


def test_recall_beyond_tuning_sample_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = df.filter("vec_id % 5 = 0")
    result_df = nearest_neighbours(
        queries_df, df, 10, bucket_rows=32, tuning_queries=100
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 3000, 5), 10) >= 0.92


def test_duplicate_vectors_share_one_search_and_exclude_self_matches(
    spark, monkeypatch
):
    search_counts = []
    original_search = neighbours._search

    def search_spy(searches_df, *args):
        search_counts.append(searches_df.count())
        return original_search(searches_df, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    df = create_small_df(spark, [(n, [3.0, 4.0]) for n in range(2000)], VECTOR_SCHEMA)
    result_df = nearest_neighbours(df, df, 2, bucket_rows=128)
    neighbour_ids = {
        query_id: [n for n in range(3) if n != query_id] for query_id in range(2000)
    }
    expected = [
        (q, rank, ids[rank - 1], 25.0)
        for q, ids in neighbour_ids.items()
        for rank in (1, 2)
    ]
    assert sorted(result_df.collect()) == expected and search_counts == [1]


def test_duplicate_query_key_merges_results_without_affecting_other_keys(spark):
    corpus_df = create_small_df(
        spark, [(10, [2.0, 0.0]), (11, [0.0, 3.0])], VECTOR_SCHEMA
    )
    queries_df = create_small_df(
        spark, [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], VECTOR_SCHEMA
    )
    actual = sorted(nearest_neighbours(queries_df, corpus_df, 2).collect())
    assert actual == [
        (1, 1, 11, 3.0),
        (1, 2, 10, 2.0),
        (2, 1, 10, 2.0),
        (2, 2, 11, 0.0),
    ]


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]], 10
    )
    df = create_small_df(spark, [*rows, (None, [1.0, 0.0])], VECTOR_SCHEMA)
    df = df.withColumns(dict.fromkeys(["id", "score", "rank"], F.lit("own")))
    result_df = nearest_neighbours(df.filter("vec_id = 0 or vec_id > 9"), df, 20)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    single_row_df = df.filter("vec_id = 0")
    for queries_df, corpus_df in [
        (df, df.limit(0)),
        (df.limit(0), df),
        (single_row_df, single_row_df),
    ]:
        empty_df = nearest_neighbours(queries_df, corpus_df, 20)
        assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_rotations_preserve_angles_and_probes_are_sorted_by_score():
    hasher = CrossPolytopeHash.sized_for(7, buckets=90, tables=2, seed=0)
    assert (hasher.axes, hasher.buckets) == ((8, 3), 96)
    unit_vectors = normalise_rows(np.random.default_rng(1).normal(size=(30, 8)))
    first = hasher.rotate(unit_vectors, 1, 0)
    second = hasher.rotate(unit_vectors, 1, 1)[:, :3]
    assert first @ first.T == pytest.approx(unit_vectors @ unit_vectors.T)
    bucket_scores = (
        np.hstack([first, -first])[:, :, None] + np.hstack([second, -second])[:, None]
    )
    for num_probes in (1, 10, 500):
        for scores, buckets in zip(
            bucket_scores.reshape(30, -1),
            hasher.probe(unit_vectors, num_probes)[:, 1] - 96,
        ):
            assert len(set(buckets)) == min(num_probes, 96)
            assert scores[buckets] == pytest.approx(
                sorted(scores, reverse=True)[:num_probes]
            )
