"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its nearest few buckets in
each table. Spark co-locates a bucket's vectors and queries, splitting large buckets into tiles,
and candidates are reranked by exact inner product. Queries with identical vectors share one
search, so the cost of a group of duplicates is linear in its size.

The number of probes needed depends on the data, so it is tuned: a bounded sample of queries is
answered by brute force, and the probe count is increased until it reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import split_by_size
from staycast.llm.cross_polytope import CrossPolytopeHash
from staycast.llm.samples import bounded_sample
from staycast.llm.tiles import assign_tiles, map_tiles, tile_bounds
from staycast.llm.vectors import as_matrix, has_direction
from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed, create_small_df

logger = logging.getLogger(__name__)

_SCORE_SCHEMA = "query bigint, id bigint, score double"
_MAX_BATCH_ELEMENTS = 1 << 17


def _top_k_pairs(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, width: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` as ``(query, id, score, row)``; ``rows`` must be sorted by ID."""
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    query_vectors = as_matrix(queries["vector"], width)
    vectors = as_matrix(rows["vector"], width)
    # Deduplicate vectors first, since a matrix product may round identical columns differently.
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, unique_indices, inverse = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    scores = (query_vectors @ vectors[unique_indices].T)[:, inverse]
    is_duplicate = np.r_[False, (ids[1:] == ids[:-1]) & (inverse[1:] == inverse[:-1])]
    keep_mask = np.tile(~is_duplicate, (len(query_ids), 1))
    if len(ids) > k:
        scores[~keep_mask] = -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_better = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = k - is_better.sum(axis=1, keepdims=True)
        keep_mask &= is_better | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
    query_idx, row_idx = np.nonzero(keep_mask)
    # Sum in a fixed order so that a pair gets the same score in every tile.
    exact_scores = sum(
        x[query_idx] * y[row_idx]
        for x, y in zip(query_vectors.T.copy(), vectors.T.copy())
    )
    return pa.record_batch(
        {
            "query": query_ids[query_idx],
            "id": ids[row_idx],
            "score": exact_scores,
            "row": row_idx,
        }
    )


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _top_k_distinct(scored: DataFrame, k: int) -> DataFrame:
    max_scores = (
        scored.repartition("query")
        .groupBy("query", "id")
        .agg(F.max("score").alias("score"))
    )
    return _top_k(max_scores, k)


def _exclude_self_matches(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("query") != F.col("id"))


def _find_exact_neighbours(
    sample: pa.RecordBatch, rows: DataFrame, k: int, width: int
) -> pa.Table:
    """Return ``(query, vector)`` for the sample's exact neighbours, scanning ``rows`` once."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_rows, top_pairs = [], None
        for batch in batches:
            for block in split_by_size(
                np.full(len(batch), len(sample)), 8 * _MAX_BATCH_ELEMENTS
            ):
                candidates = pa.concat_batches([*top_rows, batch[block]]).sort_by("id")
                top_pairs = _top_k_pairs(sample, candidates, k + 1, width)
                top_rows = [candidates.take(top_pairs["row"].unique())]
        if top_pairs is not None:
            vectors = candidates["vector"].take(top_pairs["row"])
            yield top_pairs.drop_columns("row").append_column("vector", vectors)

    schema = StructType([*StructType.fromDDL(_SCORE_SCHEMA), rows.schema["vector"]])
    return (
        _top_k(_exclude_self_matches(rows.mapInArrow(scan_partition, schema)), k)
        .select("query", "vector")
        .toArrow()
    )


def _tune_probes(
    hasher: CrossPolytopeHash,
    sample: pa.RecordBatch,
    ground_truth: pa.Table,
    recall: float,
) -> int:
    """Estimate the minimum number of probes per table that reaches ``recall`` on the sample."""
    if not len(ground_truth):
        return 1
    neighbour_buckets = hasher.probe(
        as_matrix(ground_truth["vector"].combine_chunks(), hasher.width), 1
    )[..., 0]
    query_ids = ground_truth["query"].to_numpy()
    target_buckets = [
        neighbour_buckets[query_ids == query] for query in sample["id"].to_numpy()
    ]
    vectors = as_matrix(sample["vector"], hasher.width)
    probes = 1
    while True:
        bucket_pairs = zip(target_buckets, hasher.probe(vectors, probes))
        hits = np.concatenate(
            [np.isin(targets, probed).any(axis=1) for targets, probed in bucket_pairs]
        )
        if (sample_recall := hits.mean()) >= recall or probes >= hasher.buckets:
            logger.info(
                "%d of %d buckets give a recall of %.3f",
                probes,
                hasher.buckets,
                sample_recall,
            )
            return probes
        probes = math.ceil(1.15 * probes)


def _probe_buckets(
    rows: DataFrame, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    """Return a ``(group, id, vector)`` row for each of every vector's nearest buckets."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        blocks = split_by_size(
            np.full(len(vectors), hasher.width + probes), _MAX_BATCH_ELEMENTS
        )
        matrices = (as_matrix(vectors[block], hasher.width) for block in blocks)
        buckets = np.concatenate([hasher.probe(matrix, probes) for matrix in matrices])
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * buckets[0].size, buckets.ravel()
        )

    hashed = checkpointed(rows.withColumn("buckets", compute_buckets("vector")))
    return hashed.select(F.explode("buckets").alias("group"), "id", "vector")


def _rerank(
    query_buckets: DataFrame, index: DataFrame, k: int, width: int, tile_side: int
) -> DataFrame:
    def rank_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, split, end in zip(*tile_bounds(tiles)):
            yield _top_k_pairs(
                tiles[start:split], tiles[split:end], k, width
            ).drop_columns("row")

    combined = query_buckets.withColumn("left", F.lit(True)).union(
        index.withColumn("left", F.lit(False))
    )
    return _top_k_distinct(
        map_tiles(assign_tiles(combined, tile_side), rank_tiles, _SCORE_SCHEMA), k
    )


def _search(
    searches: DataFrame,
    rows: DataFrame,
    k: int,
    hasher: CrossPolytopeHash,
    probes: int,
    tile_side: int,
) -> DataFrame:
    """Return the top ``k`` rows per search, retrying with more probes if fewer are found."""
    index = _probe_buckets(rows, hasher, 1)
    pending = checkpointed(searches)
    completed_results = []
    while True:
        query_buckets = _probe_buckets(pending, hasher, probes)
        results = checkpointed(
            _rerank(query_buckets, index, k, hasher.width, tile_side)
        )
        completed_ids = results.filter(F.col("rank") == k).select("query")
        pending = checkpointed(
            pending.join(completed_ids.toDF("id"), "id", "left_anti")
        )
        if probes >= hasher.buckets or pending.isEmpty():
            return reduce(DataFrame.unionByName, completed_results, results)
        completed_results.append(results.join(completed_ids, "query", "left_semi"))
        probes *= 8


def _expand_results_to_queries(
    results: DataFrame, query_to_search: DataFrame, k: int
) -> DataFrame:
    """Join results to ``(query, search)`` rows and keep the top ``k``, excluding self-matches."""
    neighbour_lists = results.groupBy(F.col("query").alias("search")).agg(
        F.collect_list(F.struct("id", "score")).alias("nearest")
    )
    scored = lookup_join(
        query_to_search, checkpointed(neighbour_lists), "search"
    ).select("query", F.inline("nearest"))
    return _top_k_distinct(_exclude_self_matches(scored), k)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.96,
    tables: int = 8,
    bucket_rows: int = 512,
    tuning_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, key, score)`` for each query's approximate top ``k`` neighbours.

    Scores are exact inner products in double precision. Ranks start at 1, with ties broken by the
    smaller integer key. A query never matches its own key. Queries with fewer than ``k`` results
    probe more buckets until they have ``k`` or exhaust the corpus. All of ``corpus`` is indexed, in
    buckets of about ``bucket_rows`` rows; only the probe count is tuned, on a sample of at most
    ``tuning_queries`` queries.

    Rows with a null key and vectors that are null, empty, zero or contain non-finite values are
    excluded. Shorter vectors are zero-padded. Rows sharing a key are deduplicated, keeping the best
    score. Other columns are ignored, and the result is empty if either input is empty.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        projected = df.select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
        )
        return projected.filter(F.col("id").isNotNull() & has_direction("vector"))

    def to_output_schema(df: DataFrame) -> DataFrame:
        return df.select("query", "rank", "id", "score").toDF(
            "query_id", "rank", key, "score"
        )

    rows = select_valid_vectors(corpus)
    valid_queries = checkpointed(select_valid_vectors(queries).distinct())
    corpus_size, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_dimensions = valid_queries.agg(F.max(F.size("vector"))).first()[0]
    if not corpus_size or not query_dimensions:
        return to_output_schema(
            create_small_df(corpus.sparkSession, [], f"{_SCORE_SCHEMA}, rank int")
        )

    dimensions = max(dimensions, query_dimensions)
    hasher = CrossPolytopeHash.sized_for(
        dimensions, corpus_size / bucket_rows, tables, seed
    )
    sample = bounded_sample(valid_queries, ["id"], tuning_queries, seed).toArrow()
    sample = pa.concat_batches(sample.to_batches())
    probes = _tune_probes(
        hasher, sample, _find_exact_neighbours(sample, rows, k, hasher.width), recall
    )

    # Key each search by its vector's hash, and fetch one extra row to allow for a self-match.
    search_id = F.xxhash64("vector")
    searches = valid_queries.select(search_id.alias("id"), "vector").distinct()
    results = _search(searches, rows, k + 1, hasher, probes, 2 * bucket_rows)
    return to_output_schema(
        _expand_results_to_queries(
            results, valid_queries.select("id", search_id).toDF("query", "search"), k
        )
    )
