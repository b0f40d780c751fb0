"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return rows of ``documents``.

Usage: python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from staycast.llm import jobs, mixing, near_duplicates, packing, secret_ledger
from staycast.llm.language import LanguageIdentifier
from staycast.session import build_session, resolve_output_folder
from staycast.sources import files
from staycast.sources.store import Versions, read_published

_CHECKSUM_FILE = "input_files.sha256"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not mostly in a single known language."""
    return LanguageIdentifier.fit(docs.filter(~jobs.is_held_out())).keep_identified(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a password, key or token."""
    return secret_ledger.drop_leaking(
        docs, resolve_output_folder(spark, None, "secret_ledger")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving its ID."""
    mixture, _ = jobs.fit_source_mix(docs)
    return mixture.apply(docs, mixing.count_words())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    return packing.pack(
        jobs.tokenize_documents(docs), docs.count(), capacity=jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", drop_leaked_secrets),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    ``output`` defaults to a new folder in the shared folder. Rerunning with the same ``output``
    resumes after the last completed stage, or raises ``ValueError`` if the input has changed.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    file_metadata = files.get_file_metadata(spark, sorted(docs.inputFiles()))
    fingerprint = hashlib.sha256(repr(file_metadata).encode()).hexdigest()
    for name, stage in STAGES:
        store = Versions(spark, f"{output_dir}/{name}")
        if (latest_version := store.latest()) is None:
            with store.new() as version:
                stage(spark, docs, sf_dir).write.parquet(f"{version}/{name}")
                files.write_text(spark, f"{version}/{_CHECKSUM_FILE}", fingerprint)
        elif (
            files.read_text(spark, f"{latest_version}/{_CHECKSUM_FILE}") != fingerprint
        ):
            raise ValueError(
                f"{output_dir} holds a run on other documents; use a new folder"
            )
        docs = read_published(spark, store.root, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of every stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
