"""Helpers for small test tables. All texts, credentials and conversations are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staycast.session import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def write_documents(
    spark: SparkSession, data_dir: Path, rows: Iterable[Sequence]
) -> str:
    """Write ``(doc_id, text[, lang, source])`` rows as the documents table in ``data_dir``."""
    full_rows = [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows]
    create_small_df(spark, full_rows, DOCUMENT_SCHEMA).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def query_rows(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return connection.sql(sql).fetchall()


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def find_connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
