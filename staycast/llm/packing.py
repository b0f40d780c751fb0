"""Pack document pieces into training sequences with bounded-space online best-fit bin packing.

Pieces are hash-partitioned into shards, and each shard streams through a packer that keeps a fixed
number of sequences open. Pieces arrive in groups ("waves") of about that size, each sorted by
descending length, so short pieces can fill the space left by long ones before a sequence closes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import columns_to_numpy
from staycast.llm.batches import limit_arrow_batch_size
from staycast.llm.columns import ROW_COLUMN, restore_columns, stash_columns

_WAVES_PER_SHARD = 4


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of ``spaces`` is set if one has exactly ``n`` free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.open, self.started = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, free_space: int) -> int:
        bin_id = self.by_space[free_space].pop()
        if not self.by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits in, and return the bin id and the item's offset.

        Open a new bin if none fits. If that exceeds the limit, permanently close the fullest bin.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"cannot pack a piece of {length} into sequences of {self.capacity}"
            )
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.started
            self.started += 1
        if remaining := free_space - length:
            self.by_space[remaining].append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
            if self.open > self.limit:
                self._take(_lowest_set_bit(self.spaces))
        return bin_id, self.capacity - free_space


def pack(
    pieces: DataFrame,
    num_docs: int,
    *,
    capacity: int = 2048,
    open_bins: int = 2048,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows ``(key, piece, length, ...)``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. ``num_docs`` is the
    approximate number of source documents. The shard count is derived from it, so the result does
    not depend on the cluster, and ``pieces`` is computed and shuffled only once.

    Pieces of equal length are ordered by key. Duplicate rows and rows with null keys are packed,
    while pieces of null or zero length are dropped. Existing ``sequence_id`` and ``offset`` columns
    are replaced. Empty input produces no rows.
    """
    limit_arrow_batch_size(pieces.sparkSession)
    num_shards = max(1, math.ceil(num_docs / (open_bins * _WAVES_PER_SHARD)))
    num_waves = num_shards * max(1, math.ceil(num_docs / (open_bins * num_shards)))
    # Hash the length too, to avoid skew when many documents share a key (especially null).
    wave = F.pmod(F.xxhash64(key, "piece", "length"), F.lit(num_waves))
    sorted_pieces = (
        stash_columns(
            pieces, shard=wave % num_shards, wave=wave, length=F.col("length")
        )
        .filter(F.col("length") > 0)
        .repartition("shard")
        .sortWithinPartitions(
            "shard",
            "wave",
            F.desc("length"),
            F.col(ROW_COLUMN)[key],
            f"{ROW_COLUMN}.piece",
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = bins = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            items = zip(
                *(
                    column.tolist()
                    for column in columns_to_numpy(batch, "shard", "length")
                )
            )
            for row, (shard, length) in enumerate(items):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                placements[:, row] = bin_id * num_shards + shard, offset
            yield batch.append_column("sequence_id", placements[0]).append_column(
                "offset", placements[1]
            )

    new_fields = StructType.fromDDL("sequence_id bigint, offset bigint")
    return restore_columns(
        sorted_pieces.mapInArrow(
            pack_partition, StructType([*sorted_pieces.schema, *new_fields])
        ),
        new_fields.names,
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate packed pieces into one ``(sequence_id, token_ids, keys, offsets)`` row per sequence."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(key).alias("key"), "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.key", "pieces.offset")
        .toDF("sequence_id", "token_ids", "keys", "offsets")
    )
