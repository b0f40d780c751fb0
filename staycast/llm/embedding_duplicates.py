"""Exact clustering of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are first deduplicated into one weighted point. Spark then builds and traverses
the top levels of each label's tree: a cell too large for one task is split around a few pivots, and
cell pairs are pruned or fully linked based on their covering radii. Each remaining cell becomes a
cover tree, and each remaining cell pair a task that traverses the two trees.

Links are counted and reduced to spanning trees locally, so a cluster of near duplicates is never
expanded into all of its pairs. Pruning depends on the data: for vectors spread uniformly over many
dimensions, any exact method costs about as much as an all-pairs comparison within each label.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import columns_to_numpy
from staycast.llm.components import connected_components, union_sets
from staycast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    find_similar_node_pairs,
    load_tree,
)
from staycast.llm.tiles import assign_tiles, map_tiles, tile_bounds
from staycast.llm.vectors import as_matrix, has_direction, normalise_rows
from staycast.operators.lookup import apply_join_hint, lookup_join
from staycast.session import checkpointed

_POINT_COLUMNS = ("cell", "parent", "distance", "id", "weight", "vector")
_LINK_COUNT_SCHEMA = "id bigint, links bigint, partner bigint"
_MAX_CHILDREN = 32


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    """Compute each cell's size, weight, centre (point nearest its pivot) and covering radius."""
    cells = points.groupBy("cell", "parent").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        (F.min("distance") + F.max("distance")).alias("radius"),
        F.min(F.struct("distance", "id", "vector")).alias("centre"),
    )

    @F.arrow_udf("array<double>")
    def normalise(vectors: pa.Array) -> pa.Array:
        return pa.array(list(normalise_rows(as_matrix(vectors))))

    return cells.withColumns(
        {"id": F.col("centre.id"), "centre": normalise("centre.vector")}
    )


def _find_candidate_cell_pairs(
    parent_pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Find ordered cell pairs ``(a, b)`` that may have links; ``covered`` means all points link."""
    left, right = (cells.select(F.struct("*").alias(name)) for name in ("one", "other"))
    products = F.zip_with(
        "one.centre", "other.centre", lambda x, y: F.coalesce(x * y, F.lit(0.0))
    )
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    distance = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
    max_distance = float(chord_distance(threshold))
    radius_sum = F.col("one.radius") + F.col("other.radius")
    return (
        parent_pairs.join(left, F.col("a") == F.col("one.parent"))
        .join(right, F.col("b") == F.col("other.parent"))
        .filter(distance - radius_sum <= max_distance + DISTANCE_TOLERANCE)
        .select(
            F.col("one.cell").alias("a"),
            F.col("other.cell").alias("b"),
            (distance + radius_sum <= max_distance - DISTANCE_TOLERANCE).alias(
                "covered"
            ),
            "one.size",
            "one.id",
            "other.weight",
            F.col("other.id").alias("partner"),
        )
    )


def _assign_nearest_pivots(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, middle, end in zip(*tile_bounds(tiles)):
        unit_vectors = normalise_rows(as_matrix(tiles["vector"][start:end]))
        members = tiles[middle:end]
        cosines = unit_vectors[middle - start :] @ unit_vectors[: middle - start].T
        # Break ties with jitter so that points differing only in magnitude are still split.
        jitter = np.random.default_rng(0).uniform(0, 1e-12, cosines.shape)
        nearest = (cosines + jitter).argmax(axis=1)
        members = members.append_column("pivot", nearest)
        yield members.append_column(
            "distance", chord_distance(cosines[np.arange(len(nearest)), nearest])
        )


def _split_cells(points: DataFrame, cell_size: int) -> DataFrame:
    """Sample a few pivots per cell and assign each point to its nearest pivot's child cell."""
    sample_hash = F.xxhash64("cell", "vector")
    num_buckets = F.least(F.ceil(2 * F.col("size") / cell_size), F.lit(_MAX_CHILDREN))
    point = F.struct("id", "weight", "vector")
    pivots = points.groupBy("cell", F.pmod(sample_hash, num_buckets)).agg(
        F.min_by(point, sample_hash).alias("point")
    )
    pivots_and_points = pivots.select(
        "cell", F.lit(True).alias("left"), "point.*"
    ).union(points.select("cell", F.lit(False), "id", "weight", "vector"))
    # Give pivots zero weight so that every tile receives all pivots of its cell.
    weight = (~F.col("left")).cast("int")
    tiles = assign_tiles(
        pivots_and_points.withColumn("group", F.col("cell")), cell_size, weight
    )
    schema = StructType(
        [*tiles.schema, *StructType.fromDDL("pivot bigint, distance double")]
    )
    child_columns = {"parent": F.col("cell"), "cell": F.xxhash64("cell", "pivot")}
    return (
        map_tiles(tiles, _assign_nearest_pivots, schema)
        .withColumns(child_columns)
        .select(*_POINT_COLUMNS)
    )


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    """Apply range updates to a difference array, whose prefix sum gives each point's total."""
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)


def _count_tree_links(trees: list[CoverTree], threshold: float) -> pa.Table:
    """Return each linked point's weighted link count and local root, for one or two trees."""
    left, right = trees[0], trees[-1]
    ids = np.concatenate([tree.ids for tree in trees])
    cum_weights = np.r_[0, np.cumsum(np.concatenate([tree.weights for tree in trees]))]
    link_deltas, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))

    for a, b in find_similar_node_pairs(left, right, threshold):
        a_start = left.start[a]
        b_start = right.start[b] + len(ids) - len(right.ids)
        ranges = [(a_start, a_start + left.size[a]), (b_start, b_start + right.size[b])]
        # A self-join yields each pair in both orders, so a single tree updates only one side.
        for (start, end), (other_start, other_end) in zip(
            ranges[: len(trees)], ranges[::-1]
        ):
            _add_to_ranges(
                link_deltas,
                start,
                end,
                cum_weights[other_end] - cum_weights[other_start],
            )
            _add_to_ranges(merge_deltas, start + 1, end, 1)
        union_sets(roots, a_start, b_start)
    merge_indices = np.flatnonzero(np.cumsum(merge_deltas))
    union_sets(roots, merge_indices - 1, merge_indices)
    link_counts = np.cumsum(link_deltas)[:-1]
    return pa.table({"id": ids, "links": link_counts, "partner": ids[roots]}).filter(
        link_counts > 0
    )


def _traverse_cells(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Build each cell's tree once, then run a dual-tree traversal for every cell pair."""

    def build_cell_tree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        vectors = as_matrix(cell["vector"].combine_chunks())
        tree = build_tree(vectors, *columns_to_numpy(cell, "id", "weight"))
        return pa.table({"cell": cell["cell"][:1], "tree": [tree.to_bytes()]})

    def traverse_pair(pair: pa.Table) -> pa.Table:
        return _count_tree_links(
            [load_tree(t) for t in pair.sort_by("cell")["tree"].to_pylist()], threshold
        )

    trees = (
        points.select(*_POINT_COLUMNS)
        .groupBy("cell")
        .applyInArrow(build_cell_tree, "cell bigint, tree binary")
    )
    pair_cells = pairs.filter(F.col("a") <= F.col("b")).select(
        "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("cell")
    )
    return (
        trees.join(apply_join_hint(pair_cells), "cell")
        .groupBy("a", "b")
        .applyInArrow(traverse_pair, _LINK_COUNT_SCHEMA)
    )


def _compute_link_counts(
    points: DataFrame, threshold: float, cell_size: int
) -> Iterator[DataFrame]:
    """Yield partial ``links`` counts that sum to each point's neighbour weight, its own included.

    The ``(id, partner)`` edges have the same connected components as the full similarity graph.
    """
    pairs = points.select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()
    # Root cells use the origin as their pivot, and every unit vector is at distance 1 from it.
    points = points.withColumns({"parent": F.col("cell"), "distance": F.lit(1.0)})
    covered = F.col("covered")
    too_large = F.col("size") > cell_size
    while True:
        pairs = checkpointed(
            _find_candidate_cell_pairs(
                pairs, checkpointed(_compute_cell_stats(points)), threshold
            )
        )
        cell_status = checkpointed(
            pairs.groupBy(F.col("a").alias("cell"), "size").agg(
                F.sum(F.when(covered, F.col("weight"))).alias("links"),
                F.min(F.when(covered, F.col("partner"))).alias("partner"),
                F.bool_or(~covered).alias("undecided"),
            )
        )
        points = lookup_join(points.select(*_POINT_COLUMNS), cell_status, "cell")
        yield points.filter(F.col("links") > 0).select("id", "links", "partner")
        yield pairs.filter(covered).select("id", F.lit(0), "partner")

        points = points.filter("undecided")
        pairs = pairs.filter(~covered).select("a", "b")
        if cell_status.filter(F.col("undecided") & too_large).isEmpty():
            yield _traverse_cells(points, pairs, threshold)
            return
        unsplit = (
            points.filter(~too_large)
            .withColumn("parent", F.col("cell"))
            .select(*_POINT_COLUMNS)
        )
        points = checkpointed(
            _split_cells(points.filter(too_large), cell_size).union(unsplit)
        )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    cell_size: int = 4096,
) -> DataFrame:
    """Cluster vectors, returning ``(key, n_links, component_id, kept)`` per integer-keyed row.

    Vectors with the same ``label`` (or all, with ``label=None``) and dimension are linked if their
    double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the component's smallest key, and ``kept`` flags that key.
    ``cell_size`` limits the number of points per in-memory tree and does not affect the result.

    Rows with a null label, and vectors that are null, empty, zero or have non-finite values, get no
    links. Duplicate rows link to each other, and different vectors sharing a key have their links
    combined. Rows with a null key are dropped, other columns are ignored, and empty input returns
    an empty result.
    """
    if threshold > 1 or cell_size < 2:
        raise ValueError(
            "the threshold is a cosine, and a cell must take at least two points"
        )
    blocking_key = F.col(label) if label else F.lit(0)
    # Use two hashes to keep fingerprint collisions negligible even across trillions of vectors.
    fingerprint = F.array(
        *(F.xxhash64(F.lit(seed), blocking_key, vector) for seed in (1, 2))
    )
    rows = embeddings.select(
        F.col(key).cast("bigint").alias("id"),
        F.when(has_direction(vector) & blocking_key.isNotNull(), fingerprint).alias(
            "fingerprint"
        ),
        F.xxhash64(blocking_key, F.size(vector)).alias("cell"),
        F.col(vector).alias("vector"),
    ).filter(F.col("id").isNotNull())
    points = checkpointed(
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "cell", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    )

    link_counts = reduce(
        DataFrame.union, _compute_link_counts(points, threshold, cell_size)
    )
    link_counts = checkpointed(
        link_counts.groupBy("id", "partner").agg(F.sum("links").alias("links"))
    )
    links = (
        link_counts.filter(F.col("id") != F.col("partner"))
        .select("id", "partner")
        .toDF("a", "b")
    )
    linked_points = checkpointed(
        link_counts.groupBy("id")
        .agg((F.sum("links") - 1).alias("n_links"))
        .filter(F.col("n_links") > 0)
        .join(points.select("id", "fingerprint"), "id")
        .join(connected_components(links), "id", "left")
        .select(
            "fingerprint", "n_links", F.coalesce("component", "id").alias("component")
        )
    )
    component = F.coalesce("component", "id")
    return (
        lookup_join(
            rows.select("id", "fingerprint"), linked_points, "fingerprint", "left"
        )
        .select(
            "id", F.coalesce("n_links", F.lit(0)), component, F.col("id") == component
        )
        .toDF(key, "n_links", "component_id", "kept")
    )
