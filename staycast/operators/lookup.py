"""Skew-tolerant joins against lookup tables of unknown size."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staycast.session import checkpointed, get_shuffle_parallelism

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
_VALUE_BYTES = 16
_SAMPLED_KEYS_PER_PARTITION = 2000


def measure_bytes(df: DataFrame) -> int:
    """Estimate memory use as a fixed size per value plus the string size of non-numeric values."""
    row_bytes = F.lit(_VALUE_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def apply_join_hint(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Mark ``df`` as the build side of a join on evenly distributed keys, such as row IDs.

    Broadcasts ``df`` if its estimated size is at most ``broadcast_bytes``. Otherwise hints a
    shuffle hash join, which shuffles both sides but avoids sorting the wider one.
    """
    return (
        F.broadcast(df)
        if measure_bytes(df) <= broadcast_bytes
        else df.hint("shuffle_hash")
    )


def _find_hot_keys(rows: DataFrame, join_key: str) -> DataFrame:
    """Find keys that would fill over half a shuffle partition (fewer than two per partition).

    Exact counts would need a shuffle as large as the join's. Sampling is sufficient because the
    result only affects the join strategy used for a row, not the join output.
    """
    num_partitions = get_shuffle_parallelism(rows.sparkSession)
    sample_fraction = min(
        1.0, _SAMPLED_KEYS_PER_PARTITION * num_partitions / max(rows.count(), 1)
    )
    sampled_keys_df = rows.select(F.col(join_key).alias("hot_key")).sample(
        sample_fraction, seed=0
    )
    key_counts_df = sampled_keys_df.groupBy("hot_key").agg(F.count("*").alias("rows"))
    skew_threshold = key_counts_df.agg(F.sum("rows")).scalar() / (2 * num_partitions)
    return checkpointed(
        key_counts_df.filter(F.col("rows") > skew_threshold).drop("rows")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: Literal["inner", "left", "left_anti"] = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``join_key``.

    Broadcasts the lookup if its estimated size is at most ``broadcast_bytes``. Otherwise, hot keys
    use a broadcast join against only their lookup entries, and the rest use a sort-merge join.

    Estimating the size scans the lookup an extra time, so checkpoint it if it is costly to compute.
    """
    if measure_bytes(lookup_df) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup_df), join_key, how)

    hot_keys_df = F.broadcast(_find_hot_keys(rows, join_key))
    is_hot_key = F.col(join_key).eqNullSafe(F.col("hot_key"))

    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, is_hot_key, "left_semi"))
    broadcast_joined_df = rows.join(hot_keys_df, is_hot_key, "left_semi").join(
        hot_lookup_df, join_key, how
    )
    merge_joined_df = rows.join(hot_keys_df, is_hot_key, "left_anti").join(
        lookup_df.hint("merge"), join_key, how
    )
    return broadcast_joined_df.unionByName(merge_joined_df)
