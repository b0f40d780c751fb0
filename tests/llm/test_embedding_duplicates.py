import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import cover_tree, jobs
from staycast.llm.embedding_duplicates import group_similar_vectors
from staycast.llm.vectors import normalise_rows
from staycast.session import create_small_df
from tests.llm.corpus import find_connected_components, read_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, np.nan, 0.0],
    [np.inf, 0.0, 0.0],
]


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (key, n, component_ids[key], component_ids[key] == key)
        for key, n in zip(ids.tolist(), adjacency.sum(1))
    ]


def build_random_tree(rng, size, dimensions):
    points = normalise_rows(rng.normal(size=(size, dimensions)))
    points[-20:] = points[0]
    return cover_tree.build_tree(points, np.arange(size), np.ones(size, int))


@pytest.mark.parametrize(
    "dimensions, threshold", [(2, 0.93), (4, 0.93), (64, 0.3), (3, -0.5)]
)
def test_traversal_finds_each_similar_pair_once(dimensions, threshold):
    rng = np.random.default_rng(0)
    left = build_random_tree(rng, 400, dimensions)
    right = build_random_tree(rng, 300, dimensions)
    pair_counts = np.zeros((400, 300), int)
    for nodes in cover_tree.find_similar_node_pairs(left, right, threshold):
        for a, b in zip(*nodes):
            pair_counts[left.start[a] :, right.start[b] :][
                : left.size[a], : right.size[b]
            ] += 1
    assert (pair_counts == (left.points @ right.points.T >= threshold)).all()


def test_radius_bounds_prune_most_pairs_in_low_dimensions(monkeypatch):
    comparison_counts = []
    original_child_pairs = cover_tree._child_pairs

    def child_pairs_spy(*nodes):
        for block in original_child_pairs(*nodes):
            comparison_counts.append(block[2].size)
            yield block

    monkeypatch.setattr(cover_tree, "_child_pairs", child_pairs_spy)
    tree = build_random_tree(np.random.default_rng(1), 3000, 3)
    list(cover_tree.find_similar_node_pairs(tree, tree, 0.93))
    assert sum(comparison_counts) < 0.1 * 3000**2


def test_tree_serialisation_is_lossless_and_smaller_for_float32_values():
    doubles = np.random.default_rng(3).normal(size=(200, 64))
    sizes = []
    for vectors in (doubles.astype(np.float32).astype(float), doubles, doubles * 1e300):
        tree = cover_tree.build_tree(vectors, np.arange(200), np.ones(200, int))
        assert all(map(np.array_equal, cover_tree.load_tree(tree.to_bytes()), tree))
        sizes.append(len(tree.to_bytes()))
    assert sizes[0] < 0.6 * sizes[1]


def test_corpus_matches_brute_force(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_rows(corpus_dir, "embeddings")]
    assert sorted(jobs.embedding_dedup(spark, corpus_dir).collect()) == sorted(
        deduplicate_brute_force(rows)
    )


def test_split_cells_and_skewed_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [
        *rng.normal(size=(500, 6)),
        *(1 + 0.01 * rng.normal(size=(300, 6))),
        *[np.arange(6.0)] * 100,
        *np.outer(np.arange(1, 151), [1, 0, 0, 0, 0, -1.0]),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (key - 9, vector.tolist(), int(key % 5 == 0))
        for key, vector in zip(ids, vectors)
    ]
    result_df = group_similar_vectors(
        create_small_df(spark, rows, EMBEDDING_SCHEMA), 0.93, cell_size=64
    )
    assert sorted(result_df.collect()) == sorted(deduplicate_brute_force(rows))


def test_handles_invalid_embeddings_and_edge_cases(spark):
    singletons = [(n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    duplicates = [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, 0.0], 1)]
    df = create_small_df(
        spark, [*singletons, *duplicates, (None, [1.0, 0.0], 1)], EMBEDDING_SCHEMA
    )
    df = df.withColumns(dict.fromkeys(["id", "cell", "kept"], F.lit("own")))
    expected = [(row[0], 0, row[0], True) for row in singletons]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert sorted(group_similar_vectors(df, 0.93).collect()) == expected
    assert group_similar_vectors(df.limit(0), 0.93).collect() == []
