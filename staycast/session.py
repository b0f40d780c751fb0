"""Spark session setup and helpers for shared storage, caching and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)


def build_session(app_name: str = "staycast") -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="staycast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a unique path for ``job_name`` in the shared folder."""
    folder = output or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    logger.info("%s writes to %s", job_name, folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory across all executors, in bytes."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # The memory status includes the driver, which only caches data in local mode.
    return median_low(capacities) * max(len(capacities) - 1, 1)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with exact size statistics for the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[K, T](
    spark: SparkSession,
    actions: Mapping[K, Callable[[], T]],
    parallelism: int | None = None,
) -> dict[K, T]:
    """Run independent Spark actions concurrently and return their results by key."""
    with ThreadPoolExecutor(parallelism or max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
