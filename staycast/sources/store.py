"""Versioned output directories that are safe against reruns and interrupted writes.

Nothing is overwritten or deleted. Each write goes to a new ``version=<number>-<attempt>``
directory and is committed by an empty marker file of the same name in ``_committed``. Readers
therefore never see partial results, even on object stores without an atomic rename. Each output
directory supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.session import run_concurrently
from staycast.sources import files


@dataclass(frozen=True)
class Versions:
    """A store of numbered, immutable versions under ``root``."""

    spark: SparkSession
    root: str

    def committed(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by ascending version number."""
        names = files.list_names(self.spark, f"{self.root}/_committed")
        return {int(name.partition("-")[0]): self._folder(name) for name in names}

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        name = files.get_last_entry_name(self.spark, f"{self.root}/_committed")
        return name and self._folder(name)

    @contextmanager
    def new(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        if version is None:
            version = max(self.committed(), default=0) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield self._folder(name)
        files.write_text(self.spark, f"{self.root}/_committed/{name}", "")

    def read(self, schema: StructType, directories: Iterable[str]) -> DataFrame:
        """Read zero or more version or partition directories under ``root``."""
        paths = list(directories)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*schema.names)

    def _folder(self, name: str) -> str:
        return f"{self.root}/version={name}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to ``output_dir/<name>`` concurrently and read them back."""
    writes = {
        name: partial(write_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)


def publish(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Commit the tables atomically as the next version of ``root`` and return the stored tables."""
    with Versions(spark, root).new() as version_dir:
        return write_tables(spark, version_dir, tables)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from the latest committed version of ``root``."""
    version_dir = Versions(spark, root).latest()
    if version_dir is None:
        raise FileNotFoundError(f"no complete result in {root}")
    return spark.read.parquet(f"{version_dir}/{name}")
