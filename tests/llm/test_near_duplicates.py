import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs
from staycast.llm.components import connected_components
from staycast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from staycast.llm.superminhash import compute_signatures
from staycast.session import create_small_df
from tests.llm.corpus import (
    generate_text,
    find_connected_components,
    read_rows,
    create_texts_df,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def deduplicate_brute_force(rows):
    shingles = {key: get_shingles(text) for key, text in rows}
    inverted_index = defaultdict(list)
    for key, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(key)
    pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (key, len(shingles[key]), component_ids[key], component_ids[key] == key)
        for key in shingles
    )


def test_corpus_matches_brute_force(spark, corpus_dir):
    expected = deduplicate_brute_force(
        (d["doc_id"], d["text"]) for d in read_rows(corpus_dir, "documents")
    )
    assert sorted(map(tuple, jobs.near_dedup(spark, corpus_dir).collect())) == expected


def test_large_clusters_chains_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 100)
    chain_words = generate_text(rng, 900).split()
    long_text = generate_text(rng, 60_000)
    texts = [f"{prefix} {generate_text(rng, rng.randint(8, 60))}" for _ in range(150)]
    texts += [f"{text} {generate_text(rng, 40)}" for text in texts[:30]]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 800, 12)]
    boundary_words = generate_text(rng, 30).split()
    texts += [
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[:24]),
        " ".join(boundary_words[4:29]),
        long_text,
        f"{long_text} more",
    ]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É x",
        "é x",
        "a b",
        "a\x1cb",
        "z " * 99,
    ]
    texts += ["z z z z z", *["one copy of very many here"] * 100]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    actual = (
        group_near_duplicates(create_texts_df(spark, rows), tile_side=16)
        .drop("n_rows")
        .collect()
    )
    assert sorted(map(tuple, actual)) == deduplicate_brute_force(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(3, "a b"), (3, "a b"), (4, "A B"), (5, None), (6, None), (None, "a b")]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["id", "kept", "row"], F.lit("own"))
    )
    deduplicated_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:3] for row in deduplicated_df.collect()] == [
        (*rows[n], "own") for n in (5, 0, 3, 4)
    ]


def test_empty_table_returns_no_rows(spark):
    assert group_near_duplicates(create_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize("size, most_variance", [(40, 0.65), (4000, 1.15)])
def test_jaccard_estimate_is_unbiased_with_bounded_variance_relative_to_minhash(
    size, most_variance
):
    unions = np.random.default_rng(0).integers(0, 2**63, (600, size)).astype(np.uint64)
    left, right = (
        compute_signatures(list(sets), 200)
        for sets in (unions, unions[:, : size * 3 // 4])
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert jaccard_estimates.var() < most_variance * 0.75 * 0.25 / 200


def test_signatures_are_independent_of_batching():
    sets = [np.arange(size, dtype=np.uint64) + size for size in (0, 1, 7, 300, 5000)]
    assert (
        compute_signatures(sets, 200)
        == [compute_signatures([members], 200)[0] for members in sets]
    ).all()


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(1500)]
        + [(9000, n) for n in range(2000, 3000)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(4000, 7000), rng.randrange(4000, 7000)) for _ in range(1800)
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
