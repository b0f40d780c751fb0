"""Bounded-size sampling for model fitting and index tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.draws import uniform

_OVERSAMPLING_FACTOR = 1.25


def bounded_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows, independent of partitioning. Return all rows if there are fewer.

    Rows are filtered before the limit; otherwise every task would send a full ``size`` rows.
    """
    random_value = uniform(key, seed, "bounded sample")
    return (
        df.filter(random_value < _OVERSAMPLING_FACTOR * size / max(df.count(), 1))
        .orderBy(random_value)
        .limit(size)
    )
