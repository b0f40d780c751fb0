"""Save and load fitted models as versioned single-row tables on any Spark-accessible file system.

Models are stored as plain NumPy arrays, so loading one cannot execute arbitrary code.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from staycast.session import create_small_df
from staycast.sources.store import publish, read_published


def save_arrays(
    spark: SparkSession,
    model_dir: str,
    model_type: str,
    arrays: Mapping[str, ArrayLike],
) -> None:
    """Publish a model's arrays as table ``model_type`` in a new version of ``model_dir``."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    publish(
        spark,
        model_dir,
        {model_type: create_small_df(spark, [(buffer.getvalue(),)], "npz binary")},
    )


def load_arrays(
    spark: SparkSession, model_dir: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load the arrays of the latest complete model version in ``model_dir``."""
    return dict(
        np.load(io.BytesIO(read_published(spark, model_dir, model_type).first().npz))
    )
