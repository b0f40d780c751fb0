"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_last_entry_name(spark: SparkSession, folder: str) -> str | None:
    """Return the last entry name in sort order, if any, without fetching the rest from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    # Unlike listStatus, globStatus returns sorted results.
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", hadoop_path.toString())
    entries = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(escaped_path, "*"))
    return entries[-1].getPath().getName() if entries else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and no relative components."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_metadata(
    spark: SparkSession, uris: Iterable[str]
) -> list[tuple[str, int, int]]:
    """Return ``(uri, size, modification_time)`` for each URI from ``DataFrame.inputFiles``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    file_metadata = []
    for uri in uris:
        hadoop_path = path_class(uri_class(uri))
        status = hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path)
        file_metadata.append((uri, status.getLen(), status.getModificationTime()))
    return file_metadata


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
