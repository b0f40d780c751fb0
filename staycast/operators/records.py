"""Validation, parsing and schema inference for CSV files given as numbered lines.

The input is ``(file_id, line_no, split_name, line_text)`` rows, where line 1 is the file's header.
Headers are joined to the records, so a file of any size can be processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staycast.functions import csv_text
from staycast.operators.columns import with_optimizer_barrier
from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed

ORIGIN_COLUMNS = ("file_id", "line_no", "split_name")
REJECTION_COLUMNS = ("reason", "column_name", "line_text")

# Candidate types for schema inference, narrowest first, each with its bit in a type mask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}
_NUMERIC_TYPES = ("int", "bigint", "double")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each ``header`` into its raw fields (``written``) and column ``names``, if it has any."""
    return (
        lines_df.filter(F.col("line_no") == 1)
        .select("file_id", F.col("line_text").alias("header"))
        .withColumn("written", csv_text.header_fields(F.col("header")))
        .withColumn("names", F.transform("written", csv_text.column_name))
    )


def _checkpoint_headers(lines_df: DataFrame) -> DataFrame:
    """Return the parseable headers, checkpointed so that finding them scans the lines only once."""
    return checkpointed(_parse_headers(lines_df).hint("rebalance")).filter(
        F.col("names").isNotNull()
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def _with_fields(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("fields", csv_text.parse_header(F.col("line_text")))


def _count_in_header(name: Column) -> Column:
    return F.size("names") - F.size(F.array_remove("names", name))


def check_headers(lines_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Report the missing, duplicated and extra columns in each file's header.

    ``is_sound`` means each expected column appears exactly once, and ``is_standard`` means the
    header has exactly those columns, in order. A file without a parseable header is reported as
    missing every column.
    """
    expected_names = F.lit(list(expected_cols))
    missing = F.filter(expected_names, lambda name: _count_in_header(name) == 0)
    duplicated = F.filter(expected_names, lambda name: _count_in_header(name) > 1)
    return (
        lines_df.select("file_id")
        .distinct()
        .join(_parse_headers(lines_df), "file_id", "left")
        .withColumn("names", F.coalesce("names", F.array()))
        .select(
            "file_id",
            missing.alias("missing_columns"),
            duplicated.alias("repeated_columns"),
            F.filter("names", lambda name: ~name.isin(*expected_cols)).alias(
                "extra_columns"
            ),
            (F.size(missing) + F.size(duplicated) == 0).alias("is_sound"),
            (F.col("names") == expected_names).alias("is_standard"),
        )
    )


def _get_file_layouts(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each valid header's field count (``width``) and indices of ``columns`` (``places``)."""
    expected_names = F.lit(list(columns))
    field_indices = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return (
        _checkpoint_headers(lines_df)
        .filter(F.forall(expected_names, lambda name: _count_in_header(name) == 1))
        .select(
            "file_id", F.size("names").alias("width"), field_indices.alias("places")
        )
    )


def _map_fields_to_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each record's raw fields to ``columns`` (null if empty), setting ``reason`` on failure."""
    reason = (
        F.when(F.col("width").isNull(), "header")
        .when(F.col("fields").isNull(), "quotes")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    raw_values = (F.get("fields", F.get("places", i)) for i in range(len(columns)))
    mapped_df = with_optimizer_barrier(
        _with_fields(
            lookup_join(
                _filter_data_lines(lines_df),
                _get_file_layouts(lines_df, columns),
                "file_id",
                "left",
            )
        )
        .select(*ORIGIN_COLUMNS, "line_text", reason, *raw_values)
        .toDF(*ORIGIN_COLUMNS, "line_text", "reason", *columns)
    )
    return with_optimizer_barrier(mapped_df.replace("", None, list(columns)))


def validate_records(
    lines_df: DataFrame, schema: StructType, key_col: str | None
) -> DataFrame:
    """Return each record's origin, its values parsed with ``schema``, and any validation error.

    ``reason`` is null for a valid record. Otherwise it is the first failed check among ``header``,
    ``quotes``, ``field_count``, ``no_id`` (``key_col`` is set and its value is empty) and
    ``bad_value``. For ``bad_value``, ``column_name`` is the first column that failed to parse.
    """
    parsed_values = {
        f.name: csv_text.parse_value(F.col(f.name), f.dataType) for f in schema
    }
    presence_flags = {f"given_{name}": F.isnotnull(name) for name in schema.names}
    parse_failures = [
        F.when(F.isnull(name) & F.col(f"given_{name}"), name) for name in schema.names
    ]
    is_key_missing = ~F.col(f"given_{key_col}") if key_col else F.lit(False)
    value_reason = F.when(is_key_missing, "no_id").when(
        F.isnotnull("fault"), "bad_value"
    )
    return with_optimizer_barrier(
        _map_fields_to_columns(lines_df, schema.names)
        .withColumns(parsed_values | presence_flags)
        .withColumn("fault", F.coalesce(*parse_failures))
        .withColumn("reason", F.coalesce("reason", value_reason))
        .withColumn(
            "column_name", F.when(F.col("reason") == "bad_value", F.col("fault"))
        )
        .select(*ORIGIN_COLUMNS, *schema.names, *REJECTION_COLUMNS)
    )


def build_validated_schema(
    file_id_field: StructField, schema: StructType
) -> StructType:
    """Build the output schema of ``validate_records``, for readers that have no input lines yet."""
    origin_schema = (
        StructType([file_id_field])
        .add("line_no", LongType())
        .add("split_name", StringType())
    )
    return StructType(
        [
            *origin_schema,
            *schema,
            *(StructField(name, StringType()) for name in REJECTION_COLUMNS),
        ]
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records rejected by ``validate_records``, with their original line text."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *ORIGIN_COLUMNS, *REJECTION_COLUMNS
    )


def _get_compatible_type_mask(text: Column) -> Column:
    def build_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    bigint_value = text.try_cast("bigint")
    numeric_mask = (
        F.when(text.contains("."), build_mask("double"))
        .when(
            bigint_value.between(-(2**31), 2**31 - 1),
            build_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), build_mask("bigint", "double"))
        .otherwise(build_mask("double"))
    )
    return (
        F.when(text.rlike(csv_text.DECIMAL_PATTERN), numeric_mask)
        .when(text.rlike(csv_text.BOOLEAN_PATTERN), build_mask("boolean"))
        .otherwise(0)
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, returning one row per file and header field.

    Lines that repeat the header or have a different field count are skipped, so that one malformed
    line does not widen every column to string.
    """
    headers_df = _checkpoint_headers(lines_df)
    layouts_df = headers_df.select(
        "file_id", "header", F.size("written").alias("width")
    )
    records_df = lookup_join(_filter_data_lines(lines_df), layouts_df, "file_id")
    field_stats_df = (
        with_optimizer_barrier(
            _with_fields(records_df.filter(F.col("line_text") != F.col("header")))
        )
        .filter(F.size("fields") == F.col("width"))
        .select("file_id", F.posexplode("fields").alias("position", "text"))
        .filter(F.col("text") != "")
        .groupBy("file_id", "position")
        .agg(
            F.bit_and(_get_compatible_type_mask(F.col("text"))).alias("fits"),
            F.count("*").alias("values"),
        )
    )

    compatible_types = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    data_type = F.coalesce(*compatible_types, F.lit("string"))
    return (
        headers_df.select(
            "file_id", F.posexplode("written").alias("position", "column_name")
        )
        .join(field_stats_df, ["file_id", "position"], "left")
        .select(
            "file_id",
            "position",
            "column_name",
            data_type.alias("data_type"),
            data_type.isin(*_NUMERIC_TYPES).alias("is_numeric"),
            F.coalesce("values", F.lit(0)).alias("value_count"),
        )
    )
