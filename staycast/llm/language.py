"""Language identification with a byte-level convolutional network.

Each text is split into overlapping windows that cover all of it. The network classifies each
window, and the probabilities are averaged, weighted by each window's letter count. The score of the
predicted language is therefore roughly the fraction of the text written in that language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.draws import uniform
from staycast.llm.arrays import to_byte_buffer, concat_ranges
from staycast.llm.batches import limit_arrow_batch_size
from staycast.llm.byte_network import FILTER_WIDTHS, ByteNetwork, train_network
from staycast.llm.columns import restore_columns, stash_columns
from staycast.llm.model_files import load_arrays, save_arrays

UNDETERMINED = "und"

_STRIDE = 64
_WINDOW = _STRIDE + max(FILTER_WIDTHS) - 1
_WINDOW_BATCH_SIZE = 4096
_TRAINING_WINDOWS_PER_TEXT = 4
_LETTER = r"\p{L}"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a lowercased window at each start offset, space-padded past the end of its text."""
    positions = starts[:, None] + np.arange(_WINDOW)
    windows = _LOWER_CASE.take(data.take(positions, mode="clip"))
    windows[positions >= ends[:, None]] = ord(" ")
    return windows


def _predict_language_shares(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts.fill_null(""))
    window_counts = -(-np.diff(offsets) // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + _STRIDE * concat_ranges(0, window_counts)
    scores = np.zeros((len(texts), len(network.output_bias)))
    for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )
        n_letters = (
            ((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 127)
        ).sum(axis=1)
        np.add.at(
            scores,
            text_indices[batch],
            network.probabilities(windows) * n_letters[:, None],
        )
    return scores / np.maximum(scores.sum(axis=1, keepdims=True), 1e-9)


def _sample_training_windows(
    labelled: DataFrame, max_documents: int, max_languages: int, seed: int
) -> pa.Table:
    """Return evenly spaced windows from a sample of texts roughly balanced across languages."""
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    fractions = [
        (lang, max_documents / (len(counts) * count)) for lang, count in counts
    ]
    fraction_map = F.create_map(*(F.lit(item) for pair in fractions for item in pair))
    is_sampled = (
        uniform(["text"], seed, "language")
        < fraction_map.cast("map<string,double>")[F.col("lang")]
    )
    text_bytes = F.col("text").cast("binary")
    step = F.octet_length("text") / _TRAINING_WINDOWS_PER_TEXT
    starts = [(step * n).cast("int") + 1 for n in range(_TRAINING_WINDOWS_PER_TEXT)]
    windows = F.array(*(F.substring(text_bytes, start, _WINDOW) for start in starts))
    return (
        labelled.filter(is_sampled & F.col("text").rlike(_LETTER))
        .select("lang", F.explode(windows).alias("window"))
        .distinct()
        .orderBy(uniform(["window"], seed, "order"), "lang")
        .limit(max_documents * _TRAINING_WINDOWS_PER_TEXT)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier, consisting of its language labels and a trained network."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text: str = "text",
        lang: str = "lang",
        max_documents: int = 10_000,
        max_languages: int = 256,
        filters_per_width: int = 12,
        steps: int = 600,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on a sample of ``max_documents`` in the ``max_languages`` most frequent languages.

        Rows with a null language or no letters are skipped, and duplicate texts count once. If no
        training data remains, the model has no languages.
        """
        labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        labelled = labelled.filter(F.col("lang").isNotNull())
        sample = _sample_training_windows(labelled, max_documents, max_languages, seed)
        if not len(sample):
            return cls((), None)
        languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, offsets = to_byte_buffer(sample["window"].combine_chunks())
        windows = _extract_windows(data, offsets[:-1], offsets[1:])
        network = train_network(windows, classes, filters_per_width, steps, seed)
        return cls(tuple(languages), network)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        weights = self.network._asdict() if self.network else {}
        save_arrays(spark, folder, "language", {"languages": self.languages, **weights})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load the latest model version from ``folder``."""
        weights = load_arrays(spark, folder, "language")
        languages = tuple(weights.pop("languages").tolist())
        return cls(languages, ByteNetwork(**weights) if weights else None)

    def _classify(self, docs: DataFrame, text: str) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        network = self.network
        labels = list(self.languages)

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            shares = _predict_language_shares(network, texts)
            fields = [
                pa.array(labels).take(shares.argmax(axis=1)),
                shares.max(axis=1).round(4),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if labels:
            prediction = F.when(
                F.col(text).rlike(_LETTER), predict_language(text)
            ).otherwise(prediction)
        df = stash_columns(docs, verdict=prediction)
        return df.withColumns({"lang_pred": df.verdict.lang, "score": df.verdict.score})

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score`` between 0 and 1, replacing columns of those names.

        A text that is null or has no letter gets ``und`` and 0, as do all if no language was
        learned. Ties go to the first language by code point. Every row is read on its own and in
        full, however long it is and whether or not it repeats; an empty table stays empty.
        """
        return restore_columns(self._classify(docs, text), ["lang_pred", "score"])

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the input rows, unchanged, where a known language scores ``min_score`` or more."""
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return restore_columns(self._classify(docs, text).filter(is_identified))
