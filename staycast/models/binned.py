"""Conversion of tables to blocks of binned rows, with a cache shared across tree fits."""

import math
import threading
from collections.abc import Callable, Hashable
from functools import partial
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.models import blocks
from staycast.models.bins import Bins
from staycast.operators.features import get_feature_values


def in_blocks(
    examples: DataFrame, rows: int, most_bins: int, seed: int
) -> tuple[Bins, RDD]:
    """Fit the bins and pack each partition into blocks. ``rows`` is the table's row count."""
    bins = Bins.fit(examples, rows, most_bins, seed)
    values_df = examples.select("label", get_feature_values(examples).alias("values"))
    packed_df = values_df.mapInArrow(
        partial(blocks.pack, bins.cuts), blocks.PACKED_SCHEMA
    )
    return bins, packed_df.rdd.map(partial(blocks.unpack, bins.cuts))


def _resampled(spark: SparkSession, count: int, partitions: int, seed: int) -> RDD:
    """Return a bootstrap sample of ``range(count)`` in ascending order."""
    # The JVM's sampleByKey is the only Spark sampler that matches Spark ML's random forests.
    jvm, sc = spark._jvm, spark.sparkContext
    pairs = sc._jsc.sc().range(0, count, 1, partitions).zipWithUniqueId()
    tag = jvm.scala.reflect.ClassTag.AnyRef()
    keyed = jvm.org.apache.spark.rdd.PairRDDFunctions(pairs, tag, tag, None)
    sample = keyed.sampleByKey(
        True, jvm.PythonUtils.toScalaMap({}).withDefaultValue(1.0), seed + 1
    )
    return RDD(jvm.SerDeUtil.javaToPython(jvm.JavaPairRDD(sample, tag, tag).keys()), sc)


class SharedBlocks:
    """Cache of bins, blocks and bootstrap samples for ``table`` or filters of it, such as folds.

    Each entry is computed on first use, and its RDD is persisted to executor disk until the
    ``with`` block exits. Lost partitions are recomputed.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._locks = {}
        self._made = {}
        self._held = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in self._held:
            rdd.unpersist()

    def in_blocks(
        self, examples: DataFrame, rows: int, most_bins: int, seed: int
    ) -> tuple[Bins, RDD]:
        """Call the module-level ``in_blocks``, memoised across fits with the same arguments."""

        def build_blocks() -> tuple[Bins, RDD]:
            bins, block_rdd = in_blocks(examples, rows, most_bins, seed)
            return bins, self._hold(block_rdd)

        bins, persisted_rdd = self._once(
            ("blocks", examples, most_bins, seed), build_blocks
        )
        # Return a new RDD so that each fit can persist and unpersist it independently.
        return bins, persisted_rdd.mapPartitions(iter)

    def with_bootstrap(self, rows: RDD, trees: int, seed: int) -> RDD:
        """Pair each block with its bootstrap sample counts by tree and row.

        Counts are tied to positions in a partition rather than to rows, so all folds share them.
        """
        max_blocks = self._once("length", self._most_blocks)

        def build_draws() -> RDD:
            partitions = rows.getNumPartitions()
            count = partitions * max_blocks * blocks.BLOCK_ROWS * trees
            sample = _resampled(self._table.sparkSession, count, partitions, seed)
            return self._hold(sample.mapPartitions(partial(blocks.count_draws, trees)))

        draws = self._once(("draws", trees, seed), build_draws)
        return (
            rows.mapPartitions(partial(blocks.padded, max_blocks))
            .zip(draws)
            .filter(blocks.has_rows)
        )

    def _most_blocks(self) -> int:
        partition_sizes = self._table.groupBy(F.spark_partition_id()).count()
        return math.ceil(
            partition_sizes.agg(F.max("count")).first()[0] / blocks.BLOCK_ROWS
        )

    def _hold(self, parts: RDD) -> RDD:
        self._held.append(parts.persist(StorageLevel.DISK_ONLY))
        parts.count()
        return parts

    def _once[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]
