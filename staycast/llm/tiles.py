"""Pairwise comparison of each group's left and right rows, in tiles of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import columns_to_numpy, find_runs, rebatch_by_key
from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed


def assign_tiles(
    rows: DataFrame, max_bucket_weight: int, weight: Column | None = None
) -> DataFrame:
    """Replace ``group`` with ``tile`` in rows ``(group, left, id, ...)``. The input is read twice.

    Each side of a group is hashed into buckets with a total weight of up to roughly
    ``max_bucket_weight``; row weight defaults to 1. A tile pairs a left bucket with a right bucket,
    so every left-right pair in a group appears in exactly one tile. Most groups fit in one tile.
    """
    is_left, weight = F.col("left"), F.lit(1) if weight is None else weight

    def count_buckets(side: Column) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(side, weight)) / max_bucket_weight), F.lit(1)
        )

    bucket_counts = rows.groupBy("group").agg(
        count_buckets(is_left).alias("lefts"), count_buckets(~is_left).alias("rights")
    )
    large_groups = checkpointed(
        bucket_counts.filter(F.col("lefts") * F.col("rights") > 1)
    )
    left_buckets, right_buckets = (
        F.coalesce(name, F.lit(1)) for name in ("lefts", "rights")
    )
    bucket_id = F.pmod(
        F.xxhash64("group", "id"),
        F.when(is_left, left_buckets).otherwise(right_buckets),
    )
    other_bucket_ids = F.sequence(
        F.lit(0).cast("bigint"),
        F.when(is_left, right_buckets).otherwise(left_buckets) - 1,
    )
    bucket_pair = F.when(is_left, F.array(bucket_id, "other")).otherwise(
        F.array("other", bucket_id)
    )
    return (
        lookup_join(rows, large_groups, "group", "left")
        .withColumn("other", F.explode(other_bucket_ids))
        .select(
            F.xxhash64("group", bucket_pair).alias("tile"), *rows.drop("group").columns
        )
    )


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted with left rows first, then by id."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from func(batch)

    sorted_rows = tiled.repartition("tile").sortWithinPartitions(
        "tile", F.desc("left"), "id"
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def tile_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, right-side start and end offsets of each tile with rows on both sides."""
    tiles, is_left = columns_to_numpy(batch, "tile", "left")
    starts, sizes = find_runs(tiles)
    left_counts = np.add.reduceat(is_left.astype(np.int64), starts)
    has_both_sides = (left_counts > 0) & (left_counts < sizes)
    return (
        starts[has_both_sides],
        (starts + left_counts)[has_both_sides],
        (starts + sizes)[has_both_sides],
    )
