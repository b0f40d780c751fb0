"""Idempotent table sinks for micro-batches.

After a restart, Spark replays the last batch with the same batch ID. Each sink commits by batch ID
and skips batches that are already committed, which gives exactly-once semantics. A table has a
single writer, which loads the list of committed parts once and then tracks it in memory.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.session import cached
from staycast.sources import files
from staycast.sources.store import Versions

_MANIFEST = "_parts.json"


class AppendTable:
    """An append-only table that uses tiered compaction to limit the number of parts.

    Once ``merge_every`` parts hold the same number of batches, they are compacted into one. A row
    is thus rewritten once per power of ``merge_every``, and a million batches produce fewer than
    80 parts. Each batch directory holds a manifest of the table's parts as of that batch, so
    compaction commits atomically with the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        merge_every: int = 16,
    ) -> None:
        if merge_every < 2:
            raise ValueError("a merge takes at least two parts")
        self._batches = Versions(spark, root)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._merge_every = merge_every
        self._last_batch, self._parts = self._committed()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch unless it is already committed."""
        if batch_id <= self._last_batch:
            return
        with self._batches.new(batch_id) as batch_dir:
            self._write(rows, batch_dir)
            parts = self._merged_parts(batch_dir) | {batch_dir: 1}
            batch_counts = {
                path.rpartition("/")[2]: count for path, count in parts.items()
            }
            manifest = json.dumps({"batch": batch_id, "parts": batch_counts})
            files.write_text(self._batches.spark, f"{batch_dir}/{_MANIFEST}", manifest)
        self._last_batch, self._parts = batch_id, parts

    def last_added(self) -> DataFrame:
        """Read the latest committed batch."""
        return self._batches.read(self._schema, list(self._parts)[-1:])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._batches.read(self._schema, self._committed()[1])

    def _committed(self) -> tuple[int, dict[str, int]]:
        """Return the latest batch ID and a mapping of part path to batch count, oldest first."""
        spark = self._batches.spark
        batch_dir = self._batches.latest()
        if batch_dir is None or _MANIFEST not in files.list_names(spark, batch_dir):
            # No manifest means nothing has been compacted.
            batches = self._batches.committed()
            return max(batches, default=-1), dict.fromkeys(batches.values(), 1)
        manifest = json.loads(files.read_text(spark, f"{batch_dir}/{_MANIFEST}"))
        root = self._batches.root
        return manifest["batch"], {
            f"{root}/{name}": n for name, n in manifest["parts"].items()
        }

    def _merged_parts(self, path_prefix: str) -> dict[str, int]:
        parts = list(self._parts.items())
        while (
            len(parts) >= self._merge_every
            and parts[-self._merge_every][1] == parts[-1][1]
        ):
            to_compact = {path: count for path, count in parts if count == parts[-1][1]}
            compacted_dir = f"{path_prefix}-of-{sum(to_compact.values())}"
            self._write(self._batches.read(self._schema, to_compact), compacted_dir)
            parts[-len(to_compact) :] = [(compacted_dir, sum(to_compact.values()))]
        return dict(parts)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy=self._partition_by)


class DeduplicatedTable(AppendTable):
    """An append-only table that deduplicates events, however often or late they are delivered.

    A watermark cannot guarantee this, and without one Spark's streaming deduplication state grows
    unbounded. The table itself serves as the state instead. It is partitioned by event week, and
    since redeliveries keep their event time, a batch is checked only against matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        id_column: str,
        time_column: str,
        merge_every: int = 16,
    ) -> None:
        super().__init__(spark, root, schema, ["week"], merge_every)
        self._id = id_column
        self._week = F.trunc(F.col(time_column).cast("date"), "week").cast("string")
        self._weeks_in: dict[str, set[str]] = {}

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append the events that are not already stored."""
        events = rows.dropDuplicates([self._id])
        if not self._parts:
            super().append(events, batch_id)
        elif batch_id > self._last_batch:
            with cached(events):
                # Running the semi join first puts the batch on the side Spark can broadcast, so
                # a small batch scans the stored IDs without shuffling them.
                event_ids = events.select(self._id)
                duplicate_ids = self._known_ids(events).join(
                    event_ids, self._id, "left_semi"
                )
                super().append(
                    events.join(duplicate_ids, self._id, "left_anti"), batch_id
                )

    def _write(self, rows: DataFrame, path: str) -> None:
        super()._write(rows.withColumn("week", self._week), path)

    def _known_ids(self, events: DataFrame) -> DataFrame:
        """Read the stored IDs, pruned to the week partitions and ID range of ``events``."""
        self._weeks_in = {
            path: self._weeks_in.get(path)
            or set(files.list_names(self._batches.spark, path))
            for path in self._parts
        }
        batch_stats = events.agg(
            F.collect_set(self._week), F.min(self._id), F.max(self._id)
        )
        weeks, min_id, max_id = batch_stats.first()
        partitions = {f"week={week}" for week in weeks}
        paths = (
            f"{path}/{week}"
            for path, stored in self._weeks_in.items()
            for week in stored & partitions
        )
        stored_ids = self._batches.read(self._schema, paths).select(self._id)
        return stored_ids.filter(F.col(self._id).between(min_id, max_id))


@dataclass
class UpsertTable:
    """A merge-on-read table with one row per key.

    ``merge`` must reduce new and stored rows to one row of ``schema`` per key, regardless of how
    they were batched. A batch normally writes a delta with only its own keys, and readers merge
    the deltas with the latest snapshot. A new snapshot is written every ``compact_every`` batches,
    which bounds the number of parts a reader has to merge.
    """

    spark: SparkSession
    root: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the batch unless it is already committed."""
        parts = self._written_parts
        if parts and batch_id <= max(parts):
            return
        should_compact = len(parts) >= self.compact_every
        if should_compact:
            rows = rows.unionByName(self._rows(parts), allowMissingColumns=True)
        with self._versions("full" if should_compact or not parts else "changes").new(
            batch_id
        ) as path:
            self.merge(rows).write.parquet(path)
        if should_compact:
            parts.clear()
        parts[batch_id] = path

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._list_parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self._rows(parts) if len(parts) == 1 else self.merge(self._rows(parts))

    @cached_property
    def _written_parts(self) -> dict[int, str]:
        return self._list_parts()

    def _list_parts(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent deltas, keyed by batch ID."""
        snapshots = self._versions("full").committed()
        if not snapshots:
            return {}
        latest = max(snapshots)
        deltas = self._versions("changes").committed()
        return {latest: snapshots[latest]} | {
            n: path for n, path in deltas.items() if n > latest
        }

    def _versions(self, kind: str) -> Versions:
        return Versions(self.spark, f"{self.root}/{kind}")

    def _rows(self, parts: dict[int, str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts.values())
