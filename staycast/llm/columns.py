"""Avoid name collisions between input columns and an operator's working columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into one struct and add ``working_cols`` alongside it."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(c.alias(name) for name, c in working_cols.items())
    )


def restore_columns(df: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Unpack the stashed columns and append ``result_cols``, replacing any with the same name."""
    original_cols = (
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in original_cols), *result_cols
    )
