"""Data profiling: previews, summary statistics and data quality counts."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.numeric import aggregate_with_scaling, finite
from staycast.operators.columns import numeric_columns, aggregate_per_column
from staycast.session import create_small_df


def _get_first_rows(df: DataFrame, rows: int) -> DataFrame:
    """Collect the first ``rows`` rows, ordered by all columns, into a single ``shown`` array."""
    # Scanning only the first column gives an upper bound that lets the full scan skip nearly all data.
    first_col = F.col(df.columns[0])
    if lowest_rows := df.select(first_col).orderBy(first_col).take(rows):
        df = df.filter(first_col.isNull() | (first_col <= lowest_rows[-1][0]))
    sorted_rows = F.sort_array(F.collect_list(F.struct("*")))
    return df.orderBy(*df.columns).limit(rows).agg(sorted_rows.alias("shown"))


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` rows, ordered by all columns and numbered from 1 in ``row_no``.

    Each task keeps only its local top rows, which avoids a full sort and shuffle.
    """
    return (
        _get_first_rows(df, rows)
        .select(F.posexplode("shown").alias("place", "row"))
        .select((F.col("place") + 1).alias("row_no"), "row.*")
    )


def preview_sideways(df: DataFrame, columns: Sequence[str], rows: int = 5) -> DataFrame:
    """Transpose the preview: one row per name in ``columns`` and one ``row_<n>`` column per row.

    Values are doubles if all ``columns`` are numeric, and strings otherwise.
    """
    array_type = (
        "array<double>" if set(columns) <= set(numeric_columns(df)) else "array<string>"
    )
    values_by_column = F.array(
        *(F.col("shown")[name].cast(array_type) for name in columns)
    )
    return (
        _get_first_rows(df, rows)
        .select(F.posexplode(values_by_column).alias("position", "values"))
        .select(
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            "position",
            *(F.get("values", i).alias(f"row_{i + 1}") for i in range(rows)),
        )
    )


def describe_schema(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Return ``(column_name, position, data_type, is_numeric)``, treating ``keys`` as non-numeric."""
    numeric_cols = numeric_columns(df, exclude=keys)
    return create_small_df(
        df.sparkSession,
        (
            (name, position, dtype, name in numeric_cols)
            for position, (name, dtype) in enumerate(df.dtypes)
        ),
        "column_name string, position int, data_type string, is_numeric boolean",
    )


def profile_columns(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Extend ``describe_schema`` with counts for all columns and summary statistics for numeric ones.

    NaN and infinite values count as missing.
    """
    numeric_cols = numeric_columns(df, exclude=keys)
    # Non-numeric columns are only counted, so their non-null values become a placeholder zero.
    value_exprs = [
        finite(c) if c in numeric_cols else F.when(F.isnotnull(c), 0.0)
        for c in df.columns
    ]
    value = F.col("value")
    min_value = F.min(value)
    max_value = F.max(value)
    value_count = F.count(value)
    stddev = aggregate_with_scaling(
        value, lambda scale: F.stddev_samp(value * scale) / scale
    )
    statistics = {
        "mean": aggregate_with_scaling(
            value, lambda scale: F.avg(value * scale) / scale
        ),
        # Merging partial aggregates can give a constant column a tiny non-zero variance.
        "stddev": F.when(min_value < max_value, stddev).when(value_count > 1, 0.0),
        "min_value": min_value,
        "max_value": max_value,
    }
    stats_df = (
        df.select(F.posexplode(F.array(*value_exprs)).alias("position", "value"))
        .groupBy("position")
        .agg(F.count("*"), value_count, *statistics.values())
        .toDF("position", "row_count", "value_count", *statistics)
    )
    schema_df = describe_schema(df, keys)
    return schema_df.join(stats_df, "position", "left").select(
        *schema_df.columns,
        *(F.zeroifnull(name).alias(name) for name in ("row_count", "value_count")),
        *(F.when(F.col("is_numeric"), F.col(name)).alias(name) for name in statistics),
    )


def check_values(
    df: DataFrame, rules: Mapping[str, Column], key_col: str | None = None
) -> DataFrame:
    """Return ``row_count``, ``null_rows`` and ``suspect_rows`` for each column.

    A non-null value is suspect if it fails its column's condition in ``rules``. For ``key_col``,
    every duplicate after a value's first occurrence is suspect.
    """
    row_count = F.count("*")
    always_false = F.lit(False)
    violations = {name: F.isnotnull(name) & ~rule for name, rule in rules.items()}
    counts = {
        c: (row_count, F.count(c), F.count_if(violations.get(c, always_false)))
        for c in df.columns
    }
    suspect_rows = F.col("suspect_rows")
    if key_col is not None:
        # Count distinct keys separately, so the shuffle carries only keys, not every counter per key.
        duplicate_count = F.col("values") - df.agg(F.count_distinct(key_col)).scalar()
        suspect_rows = F.when(
            F.col("column_name") == key_col, duplicate_count
        ).otherwise(suspect_rows)
    return aggregate_per_column(
        df, ["row_count", "values", "suspect_rows"], counts
    ).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("values")).alias("null_rows"),
        suspect_rows.alias("suspect_rows"),
    )


def count_key_overlap(
    train_df: DataFrame, test_df: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Count the keys that are ``found_in`` only 'train', only 'test' or 'both', and their rows.

    A key is repeated if it has multiple rows across the two inputs, and conflicting if their
    non-null labels differ.
    """
    in_test = F.col("in_test")
    combined_df = train_df.select(
        key_col, label_col, F.lit(False).alias("in_test")
    ).unionByName(test_df.select(key_col, label_col, F.lit(True).alias("in_test")))
    key_stats_df = combined_df.groupBy(key_col).agg(
        F.count_if(~in_test).alias("train_rows"),
        F.count_if(in_test).alias("test_rows"),
        (F.min(label_col) != F.max(label_col)).alias("conflicts"),
    )
    train_rows = F.col("train_rows")
    test_rows = F.col("test_rows")
    found_in = (
        F.when(test_rows == 0, "train").when(train_rows == 0, "test").otherwise("both")
    )
    return key_stats_df.groupBy(found_in.alias("found_in")).agg(
        F.count("*").alias("customers"),
        F.sum(train_rows).alias("train_rows"),
        F.sum(test_rows).alias("test_rows"),
        F.count_if(train_rows + test_rows > 1).alias("repeated_customers"),
        F.count_if("conflicts").alias("conflicting_customers"),
    )
