"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature for each text. Texts with identical shingle sets are linked
   immediately, and only one representative is processed further.
2. Split signatures into LSH bands. Documents that match in a band share a bucket.
3. Compare each bucket member with the bucket's leader (its smallest ID). This resolves groups of
   near-identical documents of any size in linear time.
4. Compare bucket members that are still in different components in tiles, so that no edge is
   missed. Pairs within a component are skipped because they cannot change the result.

Comparisons filter on signatures first. Texts are fetched only for candidate pairs, and every edge
is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    to_binary_array,
    split_by_size,
    to_byte_buffer,
    columns_to_numpy,
    concat_ranges,
    split_by_text_bytes,
)
from staycast.llm.batches import limit_arrow_batch_size
from staycast.llm.columns import ROW_COLUMN, restore_columns, stash_columns
from staycast.llm.components import connected_components
from staycast.llm.superminhash import shingle_sets, compute_signatures
from staycast.llm.tiles import assign_tiles, map_tiles, tile_bounds
from staycast.operators.lookup import apply_join_hint, lookup_join
from staycast.session import checkpointed

_SIGNATURE_SCHEMA = "id bigint, n_shingles bigint, fingerprint binary, signature binary"
_TEXT_BYTES_AT_ONCE = 512 << 10
_PAIR_BATCH_SIZE = 8192
# A document's weight in a tile is 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 2048
# Discard pairs whose signature similarity is over this many standard deviations below threshold.
_MAX_STD_DEVIATIONS = 4.5
_ANY_BAND = -1
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingles reach a Jaccard similarity of ``percent``.

    With the default bands, LSH misses about 1 in 50,000 pairs at exactly 75% similarity and 1 in
    eight million at 80%. A lower ``percent`` needs more or shorter bands.
    """

    percent: int = 75
    words: int = 5
    bands: int = 40
    band_slots: int = 5

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def sets(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield size-bounded chunks of the batch, each with its shingle sets."""
        for block in split_by_text_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
            yield batch[block], shingle_sets(batch["text"][block], self.words)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, 128-bit fingerprint and signature of each text's shingle set."""
        for chunk, sets in (item for batch in batches for item in self.sets(batch)):
            signature = to_binary_array(
                compute_signatures(sets, self.slots), np.full(len(sets), self.slots)
            )
            columns = {
                "id": chunk["id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": signature,
            }
            yield pa.record_batch(columns)

    def _plausible_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of left rows and higher-ranked right rows with similar signatures.

        A pair that shares several buckets is emitted only for its first matching band.
        """
        threshold = self.percent / 100
        min_matches = self.slots * threshold - _MAX_STD_DEVIATIONS * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )
        signatures = (
            to_byte_buffer(tiles["signature"])[0].view("<u2").reshape(-1, self.slots)
        )
        rank, band = columns_to_numpy(tiles, "rank", "band")
        starts, splits, ends = tile_bounds(tiles)
        left_indices = concat_ranges(starts, splits - starts)
        right_starts, right_counts = (
            np.repeat(x, splits - starts) for x in (splits, ends - splits)
        )
        for block in split_by_size(right_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(left_indices[block], right_counts[block])
            b = concat_ranges(right_starts[block], right_counts[block])
            a, b = np.stack([a, b])[:, rank[a] < rank[b]]
            slot_matches = signatures[a] == signatures[b]
            is_similar = slot_matches.sum(axis=1, dtype=np.int16) >= min_matches
            a, b = a[is_similar], b[is_similar]
            band_matches = (
                slot_matches[is_similar]
                .reshape(-1, self.bands, self.band_slots)
                .all(axis=2)
            )
            should_emit = (band[a] == _ANY_BAND) | (
                band[a] == band_matches.argmax(axis=1)
            )
            yield a[should_emit], b[should_emit]

    def screen(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Keep only rows that belong to a candidate pair."""
        is_candidate = np.zeros(len(tiles), bool)
        for a, b in self._plausible_pairs(tiles):
            is_candidate[a] = is_candidate[b] = True
        yield tiles.filter(is_candidate)

    def confirm(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs that pass the exact Jaccard check and are not yet connected."""
        sets = [
            shingles for _, chunk_sets in self.sets(tiles) for shingles in chunk_sets
        ]
        ids, ranks = columns_to_numpy(tiles, "id", "rank")
        # Rows with the same tile and rank are in one component, so they share a union-find node.
        nodes = list(zip(tiles["tile"].to_pylist(), ranks.tolist()))
        parents = {}

        def find_root(node: tuple[int, int]) -> tuple[int, int]:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for left_indices, right_indices in self._plausible_pairs(tiles):
            is_edge = np.zeros(len(left_indices), bool)
            for pair_index, (a, b) in enumerate(
                zip(left_indices.tolist(), right_indices.tolist())
            ):
                if (root_a := find_root(nodes[a])) != (root_b := find_root(nodes[b])):
                    intersection_size = len(
                        np.intersect1d(sets[a], sets[b], assume_unique=True)
                    )
                    union_size = len(sets[a]) + len(sets[b]) - intersection_size
                    if (
                        intersection_size
                        and 100 * intersection_size >= self.percent * union_size
                    ):
                        is_edge[pair_index], parents[root_b] = True, root_a
            yield pa.record_batch(
                {"a": ids[left_indices[is_edge]], "b": ids[right_indices[is_edge]]}
            )


def _assign_lsh_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(bucket, band, id, n_shingles, leader)`` for buckets with multiple documents."""
    band_bytes = 2 * similarity.band_slots
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    buckets = F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    banded = signatures.select(buckets, "id", "n_shingles")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return checkpointed(lookup_join(banded, checkpointed(shared_buckets), "bucket"))


def _build_leader_candidates(members: DataFrame) -> DataFrame:
    """Build comparison groups: a leader on the left, its buckets' other members on the right."""
    return members.select(
        F.col("leader").alias("group"),
        (F.col("id") == F.col("leader")).alias("left"),
        "id",
        "n_shingles",
        F.col("id").alias("rank"),
        F.lit(_ANY_BAND).alias("band"),
    ).distinct()


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; ``strays`` counts those outside ``largest``."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    return lookup_join(
        members, checkpointed(bucket_stats.filter(F.col("strays") > 0)), "bucket"
    )


def _prune_oversized_buckets(
    members: DataFrame,
    is_oversized: Column,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Remove documents from oversized buckets if they cannot match any other component.

    Boilerplate text causes oversized buckets. A match requires ``percent`` of a document's shingles
    to occur in other components, which one aggregation by shingle checks for all documents.
    """
    oversized_members = members.filter(is_oversized).select("id", "component")
    if oversized_members.isEmpty():
        return members

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in (
            item for batch in batches for item in similarity.sets(batch)
        ):
            shingle_lists = pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )
            yield chunk.select(["id", "component"]).append_column(
                "shingles", shingle_lists
            )

    member_texts = texts.join(
        apply_join_hint(checkpointed(oversized_members.distinct())), "id"
    )
    schema = "id bigint, component bigint, shingles array<bigint>"
    shingles = checkpointed(member_texts.mapInArrow(add_shingles, schema)).select(
        "id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("common"))
        .filter("common")
    )
    candidates = (
        lookup_join(shingles, checkpointed(shared_shingles), "shingle")
        .groupBy("id")
        .agg(
            (100 * F.count("*") / F.min("size") >= similarity.percent).alias("hopeful")
        )
        .filter("hopeful")
    )
    flagged = members.join(apply_join_hint(checkpointed(candidates)), "id", "left")
    return flagged.filter(~is_oversized | F.col("hopeful")).drop("hopeful")


def _build_cross_component_candidates(members: DataFrame) -> DataFrame:
    """Group by bucket: all members on the right, those outside the largest component on the left."""
    outside_largest = F.col("component") != F.col("largest")
    sides = F.when(outside_largest, F.lit([True, False])).otherwise(F.lit([False]))
    rank = F.when(outside_largest, F.col("component")).otherwise(_MAX_RANK)
    group = F.col("bucket").alias("group")
    is_left = F.explode(sides).alias("left")
    return members.select(
        group, is_left, "id", "n_shingles", rank.alias("rank"), "band"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(apply_join_hint(components), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_side: int = 512,
) -> DataFrame:
    """Return one ``(key, n_shingles, component_id, kept, n_rows)`` row per integer key.

    ``component_id`` is the smallest key in the document's connected component, and ``kept`` flags
    the document with that key. ``tile_side`` limits how many documents each side of a comparison
    holds in memory and does not affect the result.

    Texts that are null or have no words produce no shingles or edges. Texts are never truncated.
    The ``n_rows`` rows sharing a key are treated as one document, with the edges of all its texts
    and the largest shingle count. Rows with a null key are dropped, other columns are ignored, and
    an empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    signatures = checkpointed(texts.mapInArrow(similarity.sign, _SIGNATURE_SCHEMA))
    deduplicated = checkpointed(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    representatives = deduplicated.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("a")
    )
    exact_edges = lookup_join(signatures, representatives, "fingerprint").select(
        "a", F.col("id").alias("b")
    )

    members = _assign_lsh_buckets(deduplicated, similarity)
    # Scan the corpus once more and checkpoint the bucket members' texts for all later stages.
    member_ids = apply_join_hint(checkpointed(members.select("id").distinct()))
    texts = checkpointed(texts.join(member_ids, "id", "left_semi"))
    sketches = checkpointed(
        deduplicated.select("id", "signature").join(member_ids, "id", "left_semi")
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        weight = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT)
        tiles = (
            assign_tiles(groups, tile_side, weight)
            .drop("n_shingles")
            .join(sketches, "id")
        )
        candidates = checkpointed(map_tiles(tiles, similarity.screen, tiles.schema))
        candidate_texts = texts.join(
            apply_join_hint(candidates.select("id")), "id", "left_semi"
        ).distinct()
        return map_tiles(
            candidates.join(candidate_texts, "id"),
            similarity.confirm,
            "a bigint, b bigint",
        )

    leader_edges = find_edges(checkpointed(_build_leader_candidates(members)))
    components = connected_components(exact_edges.union(leader_edges))

    unresolved = checkpointed(
        _find_multi_component_buckets(_with_component(members, components))
    )
    unresolved = _prune_oversized_buckets(
        unresolved, F.col("strays") > tile_side, texts, similarity
    )
    cross_component_edges = checkpointed(
        find_edges(_build_cross_component_candidates(unresolved))
    )
    if not cross_component_edges.isEmpty():
        components = connected_components(cross_component_edges.union(components))

    sizes = signatures.groupBy("id").agg(
        F.max("n_shingles").alias("size"), F.count("*").alias("rows")
    )
    return (
        _with_component(sizes, components)
        .select("id", "size", "component", F.col("id") == F.col("component"), "rows")
        .toDF(key, "n_shingles", "component_id", "kept", "n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, plus all rows with a null key."""
    groups = group_near_duplicates(docs, similarity, key=key, text=text)
    duplicates = groups.filter(~F.col("kept") | (F.col("n_rows") > 1))
    duplicates = checkpointed(duplicates.select(F.col(key).alias("id"), "kept"))
    rows = stash_columns(docs, id=F.col(key), content=F.xxhash64(text))
    unique_rows = restore_columns(
        rows.join(apply_join_hint(duplicates), "id", "left_anti")
    )
    duplicate_keys = duplicates.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    rows_by_key = rows.join(apply_join_hint(duplicate_keys), "id").groupBy("id")
    return unique_rows.union(
        restore_columns(
            rows_by_key.agg(F.min_by(ROW_COLUMN, "content").alias(ROW_COLUMN))
        )
    )
