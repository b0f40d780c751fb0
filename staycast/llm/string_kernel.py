"""A word-level support vector machine (SVM) with a gap-weighted subsequence kernel.

The kernel (Lodhi et al., 2002) compares two words by their common three-symbol subsequences,
applying a decay for each skipped symbol, and is normalised so that self-similarity is 1. This makes
it robust to character insertions, deletions and substitutions.

The SVM is trained on Nystrom features: whitened kernel values against a small set of landmark
words. Its decision function is a weighted sum of these values and reduces to one weight per
subsequence, so inference cost does not depend on the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

GAP_DECAY = 0.5

# The word boundary, a-z, and 37 buckets that all other characters map to by code point.
_ALPHABET_SIZE = 64
_SUBSEQUENCE_BATCH_SIZE = 1 << 17
_WORD_BATCH_SIZE = 256


def _position_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all strictly increasing position triples and their gap-decay weights."""
    precedes = np.arange(length)[:, None] < np.arange(length)
    triples = np.array(np.nonzero(precedes[:, :, None] & precedes))
    return triples, (GAP_DECAY ** (triples[2] - triples[0] - 2)).astype(np.float32)


def _kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Return the square root of each word's raw self-kernel, summed over matching middle symbols."""
    length = len(symbols)
    gaps = np.subtract.outer(*[np.arange(len(symbols))] * 2) - 1
    decay = np.tril(GAP_DECAY ** np.maximum(gaps, 0), -1).astype(np.float32)
    matches = (symbols[:, None] == symbols).astype(np.float32)
    prefix_scores, suffix_scores = (
        weights @ (weights @ matches.reshape(length, -1)).reshape(matches.shape)
        for weights in (decay, decay.T)
    )
    return np.sqrt((matches * prefix_scores * suffix_scores).sum(axis=(0, 1)))


def _iter_subsequences(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices, subsequence codes, gap weights and norms for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    encoded = np.where(
        is_ascii_lower,
        code_points - ord("a") + 1,
        27 + code_points % (_ALPHABET_SIZE - 27),
    )

    for length in np.unique(lengths[lengths > 0]):
        (first, second, third), weights = _position_triples(length + 2)
        word_indices = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            word_indices,
            -(-len(word_indices) * len(weights) // _SUBSEQUENCE_BATCH_SIZE),
        ):
            symbols = np.zeros((length + 2, len(rows)), np.int32)
            symbols[1:-1] = encoded[starts[rows] + np.arange(length)[:, None]]
            codes = (
                (symbols * _ALPHABET_SIZE**2)[first]
                + (symbols * _ALPHABET_SIZE)[second]
                + symbols[third]
            )
            yield rows, codes, weights, _kernel_norms(symbols)


def _build_features(words: Sequence[str], code_to_column: np.ndarray) -> np.ndarray:
    """Build unit-norm feature vectors, then drop the subsequences mapped to column 0."""
    features = np.zeros((len(words), code_to_column.max() + 1), np.float32)
    for rows, codes, weights, norms in _iter_subsequences(words):
        flat_indices = rows * features.shape[1] + code_to_column[codes]
        np.add.at(
            features.ravel(), flat_indices.ravel(), (weights[:, None] / norms).ravel()
        )
    return features[:, 1:]


class Landmarks:
    """Reference words for the Nystrom kernel approximation."""

    def __init__(self, words: Sequence[str]):
        self.codes = np.unique(
            np.concatenate([batch[1].ravel() for batch in _iter_subsequences(words)])
        )
        self.column_of = np.zeros(_ALPHABET_SIZE**3, np.int32)
        self.column_of[self.codes] = 1 + np.arange(len(self.codes))
        self.features = _build_features(words, self.column_of)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        self.whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        batches = (
            words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        values = [
            _build_features(batch, self.column_of) @ self.features.T
            for batch in batches
        ]
        return np.concatenate(values, dtype=np.float64)


class WordSvm(NamedTuple):
    """A trained SVM with one weight per subsequence and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value: roughly >= 1 for positives and <= -1 for negatives."""
        margins = np.full(len(words), self.bias, np.float32)
        for rows, codes, weights, norms in _iter_subsequences(words):
            margins[rows] += weights @ self.weights.take(codes) / norms
        return margins


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal linear SVM problem using Newton's method with step halving."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = labels * (features @ weights) < 1
        weighted_features = features[violates_margin].T * costs[violates_margin]
        hessian = np.eye(len(weights)) + weighted_features @ features[violates_margin]
        step = (
            np.linalg.solve(hessian, weighted_features @ labels[violates_margin])
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) > (1 - 1e-4) * objective(weights):
            return next_weights
        weights = next_weights


def train_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmark_words: Sequence[str],
) -> WordSvm:
    """Train an SVM on words labelled +1 or -1, weighting their squared hinge losses by ``costs``."""
    landmarks = Landmarks(landmark_words)
    features = np.c_[landmarks.kernel(words) @ landmarks.whitening, np.ones(len(words))]
    *coefficients, bias = _minimise_squared_hinge(features, labels, costs)
    weights = np.zeros(_ALPHABET_SIZE**3, np.float32)
    weights[landmarks.codes] = (landmarks.whitening @ coefficients).astype(
        "f4"
    ) @ landmarks.features
    return WordSvm(weights, float(bias))
