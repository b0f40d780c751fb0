"""Deduplication, upserts, trends and streak detection over per-key change history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numeric import is_finite_non_negative
from staycast.operators.lookup import lookup_join
from staycast.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    slice_by_order,
)
from staycast.session import checkpointed


def get_latest_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``.

    Columns in ``agg_overrides`` are instead aggregated over all rows for the key. Using an
    aggregation rather than a window means each task shuffles only one row per key.
    """
    agg_overrides = agg_overrides or {}
    value_cols = [
        name for name in df.columns if name not in (*key_cols, *agg_overrides)
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        df.groupBy(*key_cols)
        .agg(
            latest_row.alias("latest"),
            *(agg.alias(name) for name, agg in agg_overrides.items()),
        )
        .select(*key_cols, *agg_overrides, "latest.*")
        .select(*df.columns)
    )


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Upsert changes, keeping only the latest row per changed key and leaving other rows as is.

    ``changes_df`` must have all target columns. The target stores ``order_cols``, which are null
    for rows that were never updated. A late-arriving change therefore cannot overwrite a newer one,
    and the merge is idempotent and independent of how the changes are batched or ordered.
    """
    was_changed = F.col(order_cols[0]).isNotNull()
    history_df = target_df.filter(was_changed).unionByName(
        changes_df.select(*target_df.columns)
    )
    changed_keys_df = checkpointed(changes_df.select(key).distinct())
    unchanged_df = lookup_join(
        target_df.filter(~was_changed), changed_keys_df, key, "left_anti"
    )
    return get_latest_rows(history_df, [key], order_cols).unionByName(unchanged_df)


def compute_trends(
    changes_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    state: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Summarize each key's history, sorted by ``order_cols``, after dropping exact duplicates.

    ``rows`` is the row count, ``latest`` is the last value of the first ordering column, and
    ``switches`` counts transitions between consecutive non-null ``state`` values. Each column in
    ``value_cols`` holds its last minus its first finite, non-negative value.

    Long histories are split into slices, aggregated separately and merged at the slice boundaries.
    """
    deduplicated_df = changes_df.select(
        key, *order_cols, state.alias("state"), *value_cols
    ).distinct()
    validity_checks = {name: is_finite_non_negative(name) for name in value_cols} | {
        "state": F.lit(True)
    }
    sortable_values = {
        name: F.when(is_valid, F.struct(*order_cols, name))
        for name, is_valid in validity_checks.items()
    }
    slice_window = Window.partitionBy(SLICE_COLUMN, key).orderBy(*order_cols)
    slice_stats_df = (
        slice_by_order(deduplicated_df, [key, *order_cols])
        .withColumn("switched", F.lag("state").over(slice_window) != F.col("state"))
        .groupBy(SLICE_COLUMN, key)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("switched").alias("switches"),
            *(
                F.min(value).alias(f"first_{name}")
                for name, value in sortable_values.items()
            ),
            *(
                F.max(value).alias(f"last_{name}")
                for name, value in sortable_values.items()
            ),
        )
    )
    previous_state = F.lag("last_state.state").over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN)
    )
    return (
        slice_stats_df.withColumn(
            "switched", previous_state != F.col("first_state.state")
        )
        .groupBy(key)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("last_state")[order_cols[0]].alias("latest"),
            (F.sum("switches") + F.count_if("switched")).alias("switches"),
            *(
                (F.max(f"last_{name}")[name] - F.min(f"first_{name}")[name]).alias(name)
                for name in value_cols
            ),
        )
    )


def find_active_streaks(
    log_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    is_active: Column,
) -> DataFrame:
    """Return ``(*key_cols, first, closing, rows)`` for each streak of consecutive active rows.

    ``first`` holds the ``order_cols`` of the streak's first row, and ``closing`` those of the
    inactive row that ends it, if any. Exact duplicates count once. This is a gaps-and-islands
    query: a streak and its closing row have the same number of preceding inactive rows, so a
    running total groups them without moving all rows for a key into one partition.
    """
    events_df = log_df.select(
        *key_cols, *order_cols, (~is_active).cast("int").alias("breaks")
    ).distinct()
    cumulative_df = with_running_totals(
        slice_by_order(events_df, [*key_cols, *order_cols]),
        key_cols,
        order_cols,
        ["breaks"],
    )
    in_streak = F.col("breaks") == 0
    sort_key = F.struct(*order_cols)
    return (
        cumulative_df.groupBy(
            *key_cols, (F.col("running_breaks") - F.col("breaks")).alias("spell")
        )
        .agg(
            F.min(sort_key).alias("first"),
            F.max(F.when(~in_streak, sort_key)).alias("closing"),
            F.count_if(in_streak).alias("rows"),
        )
        .filter(F.col("rows") > 0)
        .drop("spell")
    )
