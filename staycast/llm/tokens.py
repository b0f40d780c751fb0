"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staycast.llm.arrays import (
    to_binary_array,
    concat_ranges,
    split_words,
    split_by_text_bytes,
)
from staycast.llm.batches import limit_arrow_batch_size

_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"
_TEXT_BYTES_AT_ONCE = 5 << 20
# The tokenizer needs on the order of a hundred bytes of memory per input byte.
_TOKENIZER_BATCH_BYTES = 16 << 10
_MOST_WORDS_REMEMBERED = 1_500_000
_DELIMITER = "\x01"


class _TextEncoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_few(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._one_by_one(texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_numpy(zero_copy_only=False)
        batches = [
            self._encode_few(strings[b])
            for b in split_by_text_bytes(texts, _TOKENIZER_BATCH_BYTES)
        ]
        ids, lengths = zip(*batches)
        return np.concatenate(ids), np.concatenate(lengths)


class _WordEncoder(_TextEncoder):
    """Caches token ids per word. Matches ``_TextEncoder`` for tokenizers that discard whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.divider_ids = self._one_by_one([_DELIMITER])[0]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.offsets = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _encode_few(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string, or separately if the delimiter is ambiguous."""
        ids, _ = self._one_by_one([f" {_DELIMITER} ".join([*texts, ""])])
        delimiter_indices = np.flatnonzero(np.isin(ids, self.divider_ids))
        if len(self.divider_ids) != 1 or len(delimiter_indices) != len(texts):
            return self._one_by_one(texts)
        return (
            np.delete(ids, delimiter_indices),
            np.diff(delimiter_indices, prepend=-1) - 1,
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        if len(self.words) > _MOST_WORDS_REMEMBERED:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
            ids, lengths = super().encode(words.take(cache_misses))
            self.words = pa.concat_arrays([self.words, words.take(cache_misses)])
            self.offsets = np.r_[self.offsets, len(self.ids) + np.cumsum(lengths)]
            self.ids = np.r_[self.ids, ids]
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, indices, counts = split_words(texts)
        cache_indices = self._look_up(words.cast(pa.string()))[indices]
        starts = self.offsets[cache_indices]
        lengths = self.offsets[cache_indices + 1] - starts
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
        return self.ids[concat_ranges(starts, lengths)], np.diff(ends, prepend=0)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into one ``(key, piece, start, length, token_ids)`` row per piece.

    Each document is encoded using a ``tokenizers`` JSON file and terminated with ``end_id``. Only
    documents longer than ``max_tokens`` are split, into full pieces and a remainder. ``start`` is
    the piece's token offset in its document, and ``token_ids`` holds little-endian uint32 values.
    ``by_word`` is several times faster, but is only correct for tokenizers that split on whitespace
    and discard it.

    Null or empty text produces the single token ``end_id``. Duplicate rows and rows with null keys
    are all encoded. Other columns are ignored, and empty input produces no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = docs.select(key, text)
    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = (_WordEncoder if by_word else _TextEncoder)(
                    state["definition"]
                )
            for block in split_by_text_bytes(batch[1], _TEXT_BYTES_AT_ONCE):
                ids, token_counts = state["encoder"].encode(batch[1][block])
                ids = np.insert(ids, np.cumsum(token_counts), end_id)
                piece_counts = token_counts // max_tokens + 1
                doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
                piece = concat_ranges(0, piece_counts)
                start = piece * max_tokens
                length = np.minimum(token_counts[doc_indices] + 1 - start, max_tokens)
                columns = [
                    piece.astype(np.int32),
                    start,
                    length,
                    to_binary_array(ids, length),
                ]
                yield pa.record_batch(
                    [batch[0][block].take(doc_indices), *columns], schema.names
                )

    return texts.mapInArrow(tokenize_partition, schema)
