"""Hash-based random numbers that do not depend on row order, partitioning or task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns, seed and salt to a deterministic uniform value in [0, 1).

    Rows with the same key get the same value. Different salts give independent draws, so
    splitting a sample is unbiased even if both steps use the same seed.
    """
    if not key:
        raise ValueError("a repeatable draw needs at least one key column")
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key)
    return F.shiftrightunsigned(key_hash, 11) / 2.0**53
