"""Vector validation, and NumPy conversion and normalisation helpers for executor tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_direction(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded to ``width`` (default: the longest vector)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding intermediate overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
