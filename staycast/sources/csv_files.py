"""CSV I/O: read trusted files directly, or untrusted files as numbered lines for validation."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed
from staycast.sources import files
from staycast.sources.tables import union_tables

_MULTILINE = "multiline"


def _merge_schemas(dfs: Sequence[DataFrame]) -> StructType:
    """Merge inferred schemas to the narrowest common types. All-null columns match any type."""
    if all(df.schema == dfs[0].schema for df in dfs):
        return dfs[0].schema
    non_null_counts = [
        df.agg(*(F.count(c).alias(c) for c in df.columns)).first() for df in dfs
    ]
    typed_columns = []
    for name in dfs[0].columns:
        dtypes = {
            df.schema[name].dataType
            for df, counts in zip(dfs, non_null_counts)
            if counts[name]
        }
        candidate_types = (
            [StringType()] if not dtypes or StringType() in dtypes else dtypes
        )
        typed_columns.append(
            F.coalesce(*(F.lit(None).cast(dtype) for dtype in candidate_types)).alias(
                name
            )
        )
    return dfs[0].select(*typed_columns).schema


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    multiline_paths: str | list[str] | None = None,
) -> DataFrame:
    """Read well-formed CSV files with a header, failing on the first malformed record.

    If ``schema`` is omitted it is inferred, which costs an extra pass over the files. Every file's
    header must match the schema. Files in ``paths`` can be split across tasks. Files with line
    breaks in quoted fields are not splittable and must be passed in ``multiline_paths``.
    """

    def read_files(read_schema: StructType | None) -> list[DataFrame]:
        options = {
            "header": True,
            "escape": '"',
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        return [
            spark.read.csv(
                input_paths,
                read_schema,
                inferSchema=read_schema is None,
                multiLine=multiline,
                **options,
            )
            for input_paths, multiline in ((paths, False), (multiline_paths, True))
            if input_paths
        ]

    return reduce(
        DataFrame.union, read_files(schema or _merge_schemas(read_files(None)))
    )


def write_csv(df: DataFrame, folder: str) -> tuple[list[str], list[str]]:
    """Write CSV to a new folder and return ``paths`` and ``multiline_paths`` for ``read_csv``.

    Rows with embedded line breaks go to a separate partition so the other files stay splittable.
    """
    options = {"header": True, "escape": '"'}
    options |= dict.fromkeys(
        ["ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], False
    )
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    flagged_df = df.withColumn(
        _MULTILINE, F.concat_ws("", *string_columns).rlike("[\r\n]")
    )
    flagged_df.write.partitionBy(_MULTILINE).csv(folder, **options)
    partition_paths = [f"{folder}/{_MULTILINE}={value}" for value in ("false", "true")]
    paths, multiline_paths = (
        [path] if files.is_folder(df.sparkSession, path) else []
        for path in partition_paths
    )
    if not paths and not multiline_paths:
        df.write.csv(partition_paths[0], **options)
        paths = partition_paths[:1]
    return paths, multiline_paths


def _reject_overlapping_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise if paths overlap. Files are identified by path, so overlaps would duplicate records."""
    path_counts = Counter()
    for path in paths:
        path_counts.update(
            {files.qualify_path(spark, path), *spark.read.text(path).inputFiles()}
        )
    if duplicates := sorted(name for name, count in path_counts.items() if count > 1):
        raise ValueError(
            f"named more than once, in one split or in both: {', '.join(duplicates[:5])}"
        )


def read_text(
    spark: SparkSession, paths_by_split: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read lines from each split's files, folders or glob patterns as input to ``number_lines``.

    Raises ``ValueError`` if two paths match the same file.
    """
    _reject_overlapping_paths(
        spark, (path for paths in paths_by_split.values() for path in paths)
    )
    scans = {
        split: spark.read.text(list(paths)) for split, paths in paths_by_split.items()
    }
    return _with_origin(scans)


def stream_text(
    spark: SparkSession,
    folder_by_split: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new files in the ``read_text`` format. A file is never split across micro-batches."""
    _reject_overlapping_paths(spark, folder_by_split.values())
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    scans = {
        split: spark.readStream.options(**options).text(folder)
        for split, folder in folder_by_split.items()
    }
    return _with_origin(scans)


def _with_origin(scans: Mapping[str, DataFrame]) -> DataFrame:
    columns = [
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    ]
    return union_tables(
        {split: scan.select(*columns) for split, scan in scans.items()}, "split_name"
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Turn a text scan into ``(file_id, line_no, split_name, line_text)``; the id is the path.

    A large file is read by many tasks. Each numbers the lines of its own block, and only the
    blocks' line counts are brought together. The scan is checkpointed so that both steps see the
    same blocks. Lines that already have numbers are returned as they are.
    """
    if "line_no" in text_df.columns:
        return text_df
    block = F.struct("split_name", "file_id", "block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("place")
    lines = checkpointed(text_df.select(block, row_id, "line_text"))

    file_window = Window.partitionBy("block.split_name", "block.file_id").orderBy(
        "block.block_start"
    )
    block_offsets = (
        lines.groupBy("block")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "block",
            (F.sum("lines").over(file_window) - F.col("last_place")).alias("shift"),
        )
    )
    return lookup_join(lines, block_offsets, "block").select(
        "block.file_id",
        (F.col("place") + F.col("shift")).alias("line_no"),
        "block.split_name",
        "line_text",
    )
