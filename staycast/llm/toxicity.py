"""Toxicity scoring with a string-kernel support vector machine.

Labels mark a sentence or document as toxic without identifying the toxic words. The model is
therefore trained as a multiple-instance SVM (Andrews et al., 2002): every word in a clean text is a
negative, and the words in a toxic text most strongly associated with the toxic label are positives.
A text is scored by its two highest margins, so that a long text does not dilute an insult. There is
no built-in word list.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    concat_ranges,
    find_runs,
    split_words,
    split_by_text_bytes,
)
from staycast.llm.batches import limit_arrow_batch_size
from staycast.llm.columns import restore_columns, stash_columns
from staycast.llm.model_files import load_arrays, save_arrays
from staycast.llm.samples import bounded_sample
from staycast.llm.string_kernel import WordSvm, train_svm
from staycast.operators.lookup import lookup_join
from staycast.session import checkpointed

_TEXT_BYTES_AT_ONCE = 8 << 20
# Longer words are split into sliding windows of this length with 50% overlap.
_MAX_WORD_LENGTH = 20
_MIN_SPACED_LETTERS = 4
_STEM_LENGTH = 5
_KEYWORDS_PER_TEXT = 6
# Minimum precision gain for a toxic term, as a fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.75
_MAX_CLEAN_WORDS = 200_000
_MINING_PASSES = 4
_SVM_COST = 10.0


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each token's alphabetic parts and their concatenation, with source token indices."""
    lowercased = pc.utf8_lower(tokens)
    trimmed = pc.ascii_trim(
        lowercased, "".join(c for c in map(chr, range(128)) if not c.isalpha())
    )
    mixed_indices = (
        pc.indices_nonzero(pc.invert(pc.utf8_is_alpha(trimmed)))
        .to_numpy()
        .astype(np.int64)
    )
    alpha_indices = np.delete(np.arange(len(tokens)), mixed_indices)
    parts = pc.split_pattern_regex(trimmed.take(mixed_indices), r"[^\p{L}\p{M}]+")
    joined = pc.binary_join(parts, pa.scalar("", tokens.type))
    words = pa.concat_arrays([trimmed.take(alpha_indices), joined, parts.flatten()])
    return (
        words,
        np.r_[
            alpha_indices,
            mixed_indices,
            mixed_indices[pc.list_parent_indices(parts).to_numpy()],
        ],
    )


def _expand_token_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tokens' distinct word variants and parallel arrays of token and word indices."""
    words, source_indices = _extract_words(tokens)
    lengths = pc.utf8_length(words).to_numpy()
    long_indices = np.flatnonzero(lengths > _MAX_WORD_LENGTH)
    stride = _MAX_WORD_LENGTH // 2
    windows = [
        word[start : start + _MAX_WORD_LENGTH]
        for word in words.take(long_indices).to_pylist()
        for start in range(0, len(word) - stride, stride)
    ]
    is_short = (lengths > 0) & (lengths <= _MAX_WORD_LENGTH)
    variants = pa.concat_arrays([words.filter(is_short), pa.array(windows, words.type)])
    encoded = variants.dictionary_encode()
    source_indices = np.r_[
        source_indices[is_short],
        np.repeat(source_indices[long_indices], (lengths[long_indices] - 1) // stride),
    ]
    return encoded.dictionary, source_indices, encoded.indices.to_numpy()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens and parallel arrays of text and token indices.

    Runs of spaced-out letters, such as "w o r d", are also joined into an extra token.
    """
    tokens, token_indices, counts = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    is_letter = pc.match_substring_regex(tokens, r"^\PL*\pL\PL*$").to_numpy(
        zero_copy_only=False
    )
    letter_positions = np.flatnonzero(is_letter[token_indices])
    starts, lengths = find_runs(
        letter_positions
        - np.arange(len(letter_positions))
        + text_indices[letter_positions]
    )
    meets_min_length = lengths >= _MIN_SPACED_LETTERS
    starts = letter_positions[starts[meets_min_length]]
    lengths = lengths[meets_min_length]
    spaced_letters = tokens.take(token_indices[concat_ranges(starts, lengths)])
    letter_runs = pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], spaced_letters)
    joined = pc.binary_join(letter_runs, pa.scalar("", tokens.type))
    joined_indices = np.arange(len(tokens), len(tokens) + len(joined), dtype=np.int32)
    return (
        pa.concat_arrays([tokens, joined]),
        np.r_[text_indices, text_indices[starts]],
        np.r_[token_indices, joined_indices],
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return the list of distinct words in each text."""
    word_lists = []
    for block in split_by_text_bytes(texts, _TEXT_BYTES_AT_ONCE // 4):
        tokens, text_indices, token_indices = _tokenize(texts[block])
        words, source_indices, variant_indices = _expand_token_variants(tokens)
        counts = np.bincount(source_indices, minlength=len(tokens))
        positions = concat_ranges(
            (np.cumsum(counts) - counts)[token_indices], counts[token_indices]
        )
        word_indices = variant_indices[np.argsort(source_indices)][positions]
        pairs = np.sort(
            np.repeat(text_indices, counts[token_indices]).astype(np.int64) << 32
            | word_indices
        )
        pairs = pairs[find_runs(pairs)[0]]
        offsets = np.searchsorted(pairs >> 32, np.arange(block.stop - block.start + 1))
        word_lists.append(
            pa.ListArray.from_arrays(offsets, words.take(pairs & 0xFFFFFFFF))
        )
    return pa.concat_arrays(word_lists)


def _top_margins(svm: WordSvm, texts: pa.Array) -> np.ndarray:
    """Return the two highest token margins for each text, clipped to [-1, 1]."""
    top_margins = np.full((2, len(texts)), -1, np.float32)
    for block in split_by_text_bytes(texts, _TEXT_BYTES_AT_ONCE):
        tokens, text_indices, token_indices = _tokenize(texts[block])
        words, source_indices, variant_indices = _expand_token_variants(tokens)
        margins = np.full(len(tokens), -1, np.float32)
        np.maximum.at(
            margins, source_indices, svm.margins(words.to_numpy(False))[variant_indices]
        )
        is_candidate = (margins > -1)[token_indices]
        text_indices = text_indices[is_candidate]
        margins = margins[token_indices[is_candidate]]
        order = np.lexsort((-margins, text_indices))
        rank = concat_ranges(0, find_runs(text_indices[order])[1])
        top_margins[rank[rank < 2], block.start + text_indices[order[rank < 2]]] = (
            margins[order[rank < 2]]
        )
    return np.minimum(top_margins.T, 1).astype(np.float64).round(4)


def _find_toxic_terms(terms: DataFrame) -> DataFrame:
    """Find words and stems that predict the toxic label and occur in more than one toxic text.

    ``evidence`` is the log-likelihood ratio against the base rate. To correct for multiple
    comparisons, it must exceed the highest value expected by chance among the terms tested.
    """
    toxic, occurrences = F.col("toxic"), F.col("uses")
    toxic_text = F.when(toxic == 1, F.col("text"))
    term_counts = terms.groupBy("form").agg(
        F.sum(toxic).alias("toxic"),
        F.count("*").alias("uses"),
        (F.min(toxic_text) < F.max(toxic_text)).alias("recurs"),
    )
    candidates = checkpointed(term_counts.filter(occurrences > 2))
    num_candidates, base_rate = candidates.agg(
        F.count("*"), F.sum(toxic) / F.sum(occurrences)
    ).first()
    precision = toxic / occurrences
    base_rate = F.lit(base_rate).cast("double")
    clean_evidence = F.zeroifnull(
        (occurrences - toxic) * F.log(F.try_divide(1 - precision, 1 - base_rate))
    )
    evidence = toxic * F.log(F.try_divide(precision, base_rate)) + clean_evidence
    return (
        candidates.filter(
            F.col("recurs") & (precision >= base_rate + _MIN_LIFT * (1 - base_rate))
        )
        .select("form", evidence.alias("evidence"))
        .filter(F.col("evidence") > math.log1p(num_candidates))
    )


def _select_toxic_keywords(words: DataFrame, limit: int) -> list[tuple[str, int]]:
    """Return the top toxic keywords, each with the number of texts it was selected from.

    A word can inherit its stem's evidence, so rare inflections of a toxic word are included.
    """
    word = F.col("word")
    prefix = F.substring("word", 1, _STEM_LENGTH)
    stem = F.when(F.length(word) >= _STEM_LENGTH, F.concat(prefix, F.lit("-")))
    terms = words.select(
        "*", F.explode(F.array_compact(F.array(word, stem))).alias("form")
    )
    rank_window = Window.partitionBy("text").orderBy(F.desc("evidence"), "word")
    keywords = (
        lookup_join(terms.filter(F.col("toxic") == 1), _find_toxic_terms(terms), "form")
        .groupBy("text", "word")
        .agg(F.max("evidence").alias("evidence"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _KEYWORDS_PER_TEXT)
    )
    return keywords.groupBy("word").count().orderBy(F.desc("count"), "word").take(limit)


def _train_with_hard_negatives(
    keywords: list[tuple[str, int]], clean_words: pa.Table, landmarks: int
) -> WordSvm:
    """Train with the most frequent clean words as negatives, adding hard negatives on each pass."""
    positives, positive_counts = map(np.array, zip(*keywords))
    clean_words = clean_words.filter(
        pc.invert(pc.is_in(clean_words["word"], pa.array(positives)))
    )
    negatives = clean_words["word"].to_numpy()
    negative_counts = clean_words["count"].to_numpy()
    selected_indices = hard_indices = np.arange(min(len(negatives), landmarks))
    for _ in range(_MINING_PASSES):
        labels = np.r_[np.ones(len(positives)), -np.ones(len(selected_indices))]
        costs = _SVM_COST * np.sqrt(
            np.r_[positive_counts, negative_counts[selected_indices]]
        )
        landmark_words = [
            *positives[: landmarks // 2],
            *negatives[hard_indices[:landmarks]],
        ][:landmarks]
        svm = train_svm(
            [*positives, *negatives[selected_indices]], labels, costs, landmark_words
        )
        hard_indices = np.argsort(-svm.margins(negatives), kind="stable")[
            : 2 * landmarks
        ]
        selected_indices = np.union1d(selected_indices, hard_indices)
    return svm


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: a lightly regularised logistic regression on two margins and an intercept."""
    features = np.c_[margins, np.ones(len(margins))]
    weights = np.zeros(3)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            np.eye(3) + (features.T * probabilities * (1 - probabilities)) @ features
        )
        weights -= np.linalg.solve(
            hessian, weights + features.T @ (probabilities - labels)
        )
    return weights


@dataclass(frozen=True)
class ToxicityScorer:
    """A word-level SVM with calibration weights that map a text's top two margins to log-odds."""

    machine: WordSvm | None
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_texts: int = 20_000,
        landmarks: int = 768,
        seed: int = 0,
    ) -> "ToxicityScorer":
        """Fit on a sample of at most ``max_texts`` sentences or documents labelled 0 or 1.

        Other labels, including nulls, are skipped, and texts are deduplicated. If a class is missing
        or no word predicts the toxic label, the model scores every text at the toxic base rate.
        """
        limit_arrow_batch_size(docs.sparkSession)
        valid_labels = labels.filter(F.col(label).isin(0, 1))
        valid_labels = valid_labels.select(
            F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")
        )
        sample = F.broadcast(
            bounded_sample(valid_labels, ["key"], max_texts, seed).distinct()
        )
        texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        texts = checkpointed(
            texts.join(sample, "key").select("text", "toxic").distinct()
        )
        num_texts, num_toxic = texts.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        baseline = cls(
            None,
            np.array([0, 0, math.log((num_toxic + 0.5) / (num_texts - num_toxic + 1))]),
        )
        if num_toxic in (0, num_texts):
            return baseline

        word_lists = F.arrow_udf(_distinct_words, "array<string>")("text").alias(
            "words"
        )
        words = checkpointed(
            texts.select(F.xxhash64("text").alias("text"), "toxic", word_lists)
        )
        words = words.select("text", "toxic", F.explode("words").alias("word"))
        keywords = _select_toxic_keywords(words, 4 * landmarks)
        if not keywords:
            return baseline
        clean_words = words.filter(F.col("toxic") == 0).groupBy("word").count()
        clean_words = clean_words.orderBy(F.desc("count"), F.xxhash64("word")).limit(
            _MAX_CLEAN_WORDS
        )
        svm = _train_with_hard_negatives(keywords, clean_words.toArrow(), landmarks)

        @F.arrow_udf("array<double>")
        def compute_margins(batch: pa.Array) -> pa.Array:
            return pa.array(list(_top_margins(svm, batch)))

        calibration_rows = sorted(
            texts.select(compute_margins("text"), "toxic").collect()
        )
        return cls(svm, _calibrate(*map(np.array, zip(*calibration_rows))))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        svm_params = self.machine._asdict() if self.machine else {}
        save_arrays(
            spark, folder, "toxicity", {"calibration": self.calibration, **svm_params}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityScorer":
        """Load the latest model version from ``folder``."""
        arrays = load_arrays(spark, folder, "toxicity")
        calibration = arrays.pop("calibration")
        svm = WordSvm(arrays["weights"], float(arrays["bias"])) if arrays else None
        return cls(svm, calibration)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability that the text is toxic.

        Text that is null or has no letters scores the same as fully clean text. Every row,
        including duplicates, is scored independently and without truncation. Empty input produces
        no rows.
        """
        limit_arrow_batch_size(docs.sparkSession)
        svm, (top_weight, second_weight, intercept) = (
            self.machine,
            self.calibration.tolist(),
        )

        @F.arrow_udf("double")
        def sum_weighted_margins(texts: pa.Array) -> pa.Array:
            top_margin, second_margin = _top_margins(svm, texts).T
            return pa.array(top_weight * top_margin + second_weight * second_margin)

        log_odds = intercept + (
            F.lit(0.0) if svm is None else sum_weighted_margins(text)
        )
        return restore_columns(
            stash_columns(docs, score=1 / (1 + F.exp(-log_odds))), ["score"]
        )
