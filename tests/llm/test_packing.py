import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.llm import jobs, tokens
from staycast.llm.packing import OpenBins, assemble_sequences, pack
from staycast.session import create_small_df
from tests.llm.corpus import generate_text, read_rows, create_texts_df, write_documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ΟΔΟΣ é ́e İ a b c\x1cd\x85e 🙂 12,5",
    "a<|endoftext|>b <|startoftext|> \x01 x\x01 \x00",
    "word " * 2047,
    "word " * 2048,
    generate_text(random.Random(1), 30_000),
]


def get_tokenizer_path(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(rows, tokenizer_name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for key, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            yield key, chunk_index, start, len(ids[start:][:2048]), ids[start:][
                :2048
            ].tobytes()


def count_gapless_sequences(rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_corpus_packing_is_lossless_and_near_optimal(spark, corpus_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus_dir, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in compute_expected_chunks(docs)
    ]
    rows = jobs.sequence_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows) <= 1.005 * math.ceil(
        sum(r.length for r in rows) / 2048
    )


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_TEXT_BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(tokens, "_MOST_WORDS_REMEMBERED", 100)
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    docs_df = create_texts_df(spark, rows).coalesce(1).withColumn("piece", F.lit("own"))
    actual = tokens.tokenize_into_pieces(
        docs_df, get_tokenizer_path(name), by_word=by_word
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(compute_expected_chunks(rows, name))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packing_matches_list_based_best_fit(lengths, max_open_bins):
    bins, free_capacities = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit = min((free for free in free_capacities if free >= length), default=20)
        assert bins.place(length)[1] == 20 - best_fit
        if best_fit < 20:
            free_capacities.remove(best_fit)
        free_capacities = sorted(filter(None, [*free_capacities, best_fit - length]))[
            -max_open_bins:
        ]
        assert bins.open == len(free_capacities) <= max_open_bins


def test_sharded_packing_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, 0, min(100, 1 + int(rng.expovariate(1 / 30)))) for n in range(5_000)]
    chunks_df = create_small_df(
        spark, [*rows, (-1, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    single_partition_df, multi_partition_df = (
        pack(chunks_df.repartition(n), 5_000, capacity=100, open_bins=64)
        for n in (1, 7)
    )
    packed_rows = sorted(single_partition_df.collect())
    assert (
        packed_rows == sorted(multi_partition_df.collect())
        and [row[:3] for row in packed_rows] == rows
    )
    assert (
        count_gapless_sequences(packed_rows, 100)
        <= 1.02 * sum(row[2] for row in rows) / 100
    )


def test_null_keys_are_distributed_evenly_across_shards(spark):
    rows = [(None, 0, 1 + n % 2048) for n in range(8192)]
    chunks_df = create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack(chunks_df, len(rows), open_bins=256)
    shard_counts = packed_df.groupBy(F.col("sequence_id") % 8).count().collect()
    assert (
        len(shard_counts) == 8
        and max(row["count"] for row in shard_counts) < 1.25 * len(rows) / 8
    )


def test_sequences_include_token_ids_of_duplicate_rows_and_null_keys(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (2, None)]
    chunks_df = jobs.tokenize_documents(create_texts_df(spark, rows))
    colliding_columns_df = chunks_df.withColumns(
        dict.fromkeys(["offset", "shard", "row"], F.lit("own"))
    )
    (sequence,) = assemble_sequences(pack(colliding_columns_df, len(rows))).collect()
    assert (sequence["keys"], sequence.offsets) == ([1, 1, None, 2], [0, 3, 6, 8])
    assert sequence.token_ids == b"".join(
        chunk[4] for chunk in compute_expected_chunks(rows)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        jobs.sequence_packing(spark, write_documents(spark, tmp_path, [])).collect()
        == []
    )
