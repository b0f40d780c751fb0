"""Connected components by distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import columns_to_numpy, rebatch_by_key
from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed

_EDGE_BATCH_SIZE = 1_000_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each ``a[i]`` and ``b[i]`` in place. A set's root is its minimum index."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "id", _EDGE_BATCH_SIZE):
        ids, endpoints = np.unique(
            np.concatenate(columns_to_numpy(edges, "id", "parent")), return_inverse=True
        )
        roots = np.arange(len(ids))
        union_sets(roots, *endpoints.reshape(2, -1))
        non_root = ids[roots] != ids
        yield pa.record_batch({"id": ids[non_root], "parent": ids[roots[non_root]]})


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each non-root vertex of the graph with edges ``(a, b)``.

    The component is the smallest reachable id. Each iteration partitions the edges by their larger
    endpoint, runs a local union-find to build trees of depth one, and then applies pointer jumping
    to halve path lengths. Edges are never partitioned by their smaller endpoint, so even a very
    large component stays distributed across all tasks.
    """
    edges = links.select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent")
    )
    while True:
        partitioned = edges.repartition("id").sortWithinPartitions("id")
        forest = checkpointed(
            partitioned.mapInArrow(_build_local_forests, "id bigint, parent bigint")
        )
        # A vertex has not converged if it has multiple parents, or is both a child and a parent.
        unconverged = checkpointed(
            forest.select(F.explode(F.array("id", "parent")).alias("end"), "parent")
            .groupBy("end")
            .agg(F.min("parent").alias("lowest"), F.max("parent").alias("highest"))
            .filter(F.col("lowest") < F.col("highest"))
            .select(F.col("end").alias("parent"), "lowest")
        )
        if unconverged.isEmpty():
            return checkpointed(forest.distinct().toDF("id", "component"))
        edges = lookup_join(forest, unconverged, "parent", "left").select(
            "id", F.coalesce("lowest", "parent").alias("parent")
        )
