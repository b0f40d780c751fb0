"""Feature binning that defines the candidate splits for tree models.

The bins match those that Spark ML's trees choose for the same rows, partitions and seed, so a model
is the same whether Spark ML, ``boosting`` or ``bagging`` fitted it.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from staycast.operators.features import get_feature_values

_SAMPLE_ROWS = 10_000


def _sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    # PySpark's own samplers would not select the same rows as Spark ML.
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    # Sample the internal rows, since deserialising all of them would cost more than the scan.
    sample_rdd = rows._jdf.queryExecution().toRdd().sample(False, fraction, sample_seed)
    jdf = spark._jsparkSession.internalCreateDataFrame(
        sample_rdd, rows._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def _quantile_thresholds(
    sample: np.ndarray, expected_rows: float, num_bins: int
) -> list[float]:
    """Return midpoint cuts for equal-frequency bins, zero-padding to ``expected_rows`` values."""
    counts = Counter(sample[sample != 0].tolist())
    if expected_rows - counts.total() > 1e-9:
        counts[0.0] = expected_rows - counts.total()
    stride = expected_rows / num_bins
    cuts, cumsum, target = [], 0.0, stride
    for low, high in pairwise(sorted(counts)):
        cumsum += counts[low]
        if len(counts) <= num_bins or abs(cumsum - target) < abs(
            cumsum + counts[high] - target
        ):
            cuts.append((low + high) / 2)
            target += stride
    return cuts


def _category_counts(examples: DataFrame) -> dict[int, int]:
    attrs_by_type = examples.schema["features"].metadata["ml_attr"]["attrs"]
    return {attr["idx"]: 2 for attr in attrs_by_type.get("binary", ())} | {
        attr["idx"]: attr.get("num_vals") or len(attr["vals"])
        for attr in attrs_by_type.get("nominal", ())
    }


@dataclass(frozen=True)
class Bins:
    """Per-feature bin boundaries. A value's bin index is the number of cut points below it.

    Attributes:
        cuts: The ascending cut points of each feature in the vector.
        categories: The cardinality of each categorical feature, by index; one bin per category.
    """

    cuts: Sequence[Sequence[float]]
    categories: Mapping[int, int]

    @classmethod
    def fit(cls, examples: DataFrame, rows: int, num_bins: int, seed: int) -> "Bins":
        """Fit about ``num_bins`` bins per continuous feature. ``rows`` is the table's row count."""
        fraction = min(max(num_bins**2, _SAMPLE_ROWS) / rows, 1.0)
        sample_df = _sample(
            examples.select(get_feature_values(examples).alias("values")),
            fraction,
            seed,
        )
        vectors = sample_df.toArrow()[0].combine_chunks()
        categories = _category_counts(examples)
        cuts = [
            (
                [value + 0.5 for value in range(categories[i] - 1)]
                if i in categories
                else _quantile_thresholds(sample, fraction * rows, num_bins)
            )
            for i, sample in enumerate(
                vectors.flatten().to_numpy().reshape(len(vectors), -1).T
            )
        ]
        return cls(cuts, categories)

    @property
    def most(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.cuts)) + 1

    def stored_split(self, feature: int, left_bins: Sequence[int]) -> dict:
        """Convert a feature index and its ``left_bins`` to Spark ML's saved split format."""
        left = (
            list(map(float, left_bins))
            if feature in self.categories
            else [self.cuts[feature][max(left_bins)]]
        )
        arity = self.categories.get(feature, -1)
        return {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": left,
            "numCategories": arity,
        }

    def split_of(self, split: Mapping) -> tuple[int, list[int]]:
        """Return a saved split's feature index and left bins; the inverse of ``stored_split``."""
        feature = split["featureIndex"]
        left = split["leftCategoriesOrThreshold"]
        left_bins = (
            map(int, left)
            if feature in self.categories
            else range(bisect(self.cuts[feature], left[0]))
        )
        return feature, list(left_bins)
