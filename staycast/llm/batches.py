"""Arrow batch size limit for sending text and tokens to Python workers."""

from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MiB, unless a limit is already configured.

    Spark's default suits narrow rows. With full documents, the JVM and the Python worker each hold
    several off-heap copies of a large batch and do not release that memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)
