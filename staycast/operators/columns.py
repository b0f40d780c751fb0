"""Utilities for selecting, validating and reshaping DataFrame columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from staycast.functions.numeric import finite
from staycast.session import create_small_df


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Use ``exclude`` to skip key columns."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def require_same_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless all tables have the same column names and types."""
    (first_name, expected), *others = (
        (name, set(df.dtypes)) for name, df in tables.items()
    )
    for name, actual in others:
        if actual != expected:
            raise ValueError(
                f"{first_name} and {name} differ: only {first_name} has {sorted(expected - actual)}, "
                f"only {name} has {sorted(actual - expected)}"
            )


def round_doubles(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Round every double column using half-up rounding."""
    double_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    )
    return df.withColumns({name: F.round(name, decimals) for name in double_cols})


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block filter pushdown and projection collapsing.

    Without the barrier, filtering on an expensive column duplicates its entire expression, and a
    long chain of projections becomes one generated method that is too large for the JIT compiler.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def aggregate_per_column(
    df: DataFrame,
    agg_names: Sequence[str],
    aggs_by_column: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Compute all aggregates in one pass, returning ``(column_name, *agg_names)`` per column."""
    agg_structs = F.array(
        *(F.struct(F.lit(name), *aggs) for name, aggs in aggs_by_column.items())
    )
    return (
        df.agg(agg_structs.alias("rows"))
        .select(F.inline("rows"))
        .toDF("column_name", *agg_names)
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values to ``(*keep, slot, value)``; ``slot`` is the index in ``columns``."""
    exploded_values = F.posexplode(F.array(*map(finite, columns))).alias(
        "slot", "value"
    )
    return df.select(*keep, exploded_values).filter(F.col("value").isNotNull())


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with ``feature_name``. Features missing from ``df`` get a row of nulls."""
    names_df = create_small_df(
        df.sparkSession, enumerate(columns), "slot int, feature_name string"
    )
    return names_df.join(df, "slot", "left").drop("slot")
