"""Feature encoding, vector assembly and category indexing for raw labelled data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.encoding import encode_flag, encode_label, indicator
from staycast.functions.numeric import finite, is_finite_non_negative
from staycast.operators.ordering import with_running_totals, slice_by_order
from staycast.session import create_small_df
from staycast.spec import FeatureSpec

# Marks a column as binary for Spark ML, so tree models treat it as categorical and no extra pass
# is needed to count its classes.
_BINARY_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_label(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``label`` to raw rows: 1.0 where the outcome is true, else 0.0."""
    return df.withColumn("label", encode_label(df.schema[spec.label]))


def prepare_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Drop unused columns and replace the flags and label with their encoded values.

    The transformation is stateless, so it behaves the same on any batch or streaming input. The
    label column is optional, since it is absent at inference time.
    """
    encoded_cols = {name: encode_flag(name) for name in spec.flags}
    if spec.label in df.columns:
        encoded_cols[spec.label] = encode_label(df.schema[spec.label])
    return df.drop(*spec.dropped).withColumns(encoded_cols)


def has_valid_features(spec: FeatureSpec) -> Column:
    """Return a predicate checking that every measurement is non-null, finite and non-negative."""
    return is_finite_non_negative(*spec.measurements)


def find_first_invalid_feature(spec: FeatureSpec) -> Column:
    """Return the name of each row's first invalid feature, or null if all are valid."""
    invalid_names = (
        F.when(is_finite_non_negative(name), None).otherwise(name)
        for name in spec.measurements
    )
    return F.coalesce(*invalid_names, F.lit(None).cast("string"))


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns``, in order, into a Spark ML ``features`` vector. Nulls raise an error."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def get_feature_names(examples: DataFrame) -> list[str]:
    """Return the input column names of the ``features`` vector, in order."""
    attrs_by_type = examples.schema["features"].metadata["ml_attr"]["attrs"]
    indexed_names = sorted(
        (attr["idx"], attr["name"])
        for attrs in attrs_by_type.values()
        for attr in attrs
    )
    return [name for _, name in indexed_names]


def get_feature_values(examples: DataFrame) -> Column:
    """Return ``features`` as an array of doubles, with nulls replaced by NaN.

    Reads the scalar feature columns when available to avoid building the vector.
    """
    names = (
        get_feature_names(examples)
        if "ml_attr" in examples.schema["features"].metadata
        else []
    )
    if not names or not set(names) <= set(examples.columns):
        return vector_to_array(F.col("features"))
    return F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(math.nan)) for name in names)
    )


def to_examples(prepared_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Convert the valid rows of a prepared DataFrame into examples for training and scoring.

    The target column, if present, is renamed to ``label``. Features are kept as scalar columns and
    also assembled into ``features``; column pruning skips whichever form a query does not read.
    """
    binary_aliases = {name: name for name in spec.flags} | {spec.label: "label"}
    columns = [
        (
            F.col(name).alias(binary_aliases[name], metadata=_BINARY_METADATA)
            if name in binary_aliases
            else name
        )
        for name in prepared_df.columns
    ]
    return assemble_features(
        prepared_df.filter(has_valid_features(spec)).select(*columns), spec.features
    )


def build_frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then by string value.

    Returns ``(column_name, category, row_count, value_index)``. The vocabulary stays distributed,
    so this scales to high-cardinality columns such as free text.
    """
    exploded_values = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in columns))
    )
    vocabulary_df = (
        df.select(exploded_values.alias("slot", "category"))
        .filter(F.col("category").isNotNull())
        .groupBy("slot", "category")
        .agg(F.count("*").alias("row_count"), F.lit(1).alias("values"))
    )
    order_cols = [F.desc("row_count"), "category"]
    sliced_df = slice_by_order(vocabulary_df, ["slot", *order_cols])
    return with_running_totals(sliced_df, ["slot"], order_cols, ["values"]).select(
        F.get(F.lit(list(columns)), "slot").alias("column_name"),
        "category",
        "row_count",
        (F.col("running_values") - 1).cast("int").alias("value_index"),
    )


def _scan_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int, extra_agg: Column
) -> tuple[dict[str, list[float]], object]:
    """Return the ``find_categories`` result and the value of ``extra_agg`` from the same passes."""
    finite_df = df.withColumns({name: finite(name) for name in columns})
    seen: dict[str, set[float]] = {name: set() for name in columns}

    def mask_seen_values(name: str) -> Column | str:
        return (
            F.when(~finite_df[name].isin(*seen[name]), finite_df[name])
            if seen[name]
            else name
        )

    pending_cols, extra_value = list(columns), None
    while pending_cols:
        min_max_aggs = [
            F.array(F.min(value), F.max(value))
            for value in map(mask_seen_values, pending_cols)
        ]
        extra_value, *ranges = finite_df.agg(extra_agg, *min_max_aggs).first()
        ranges_by_column = dict(zip(pending_cols, ranges, strict=True))
        pending_cols = []
        for name, (low, high) in ranges_by_column.items():
            seen[name] |= {low, high} - {None}
            if low != high and len(seen[name]) <= max_categories:
                pending_cols.append(name)
    return {
        c: sorted(values) for c, values in seen.items() if len(values) <= max_categories
    }, extra_value


def find_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = 2
) -> dict[str, list[float]]:
    """Return the sorted distinct finite values of columns that have at most ``max_categories``.

    Each pass finds the min and max of the values not yet seen. The result is exact, and no task
    has to hold all distinct values of a continuous column.
    """
    return _scan_categories(df, columns, max_categories, F.lit(None))[0]


def build_feature_catalog(
    examples: DataFrame, features: Sequence[str], max_categories: int = 2
) -> DataFrame:
    """Describe each feature in the vector as ``(feature_index, feature_name, kind, categories)``."""
    categories = find_categories(examples, features, max_categories)
    feature_types = dict.fromkeys(features, "continuous") | dict.fromkeys(
        categories, "categorical"
    )
    return create_small_df(
        examples.sparkSession,
        (
            (index, name, feature_types[name], categories.get(name))
            for index, name in enumerate(features)
        ),
        "feature_index int, feature_name string, kind string, categories array<double>",
    )


def _build_nominal_metadata(values: Sequence[float | str]) -> dict:
    return {"ml_attr": {"type": "nominal", "vals": [str(value) for value in values]}}


@dataclass(frozen=True)
class VectorIndex:
    """Index mappings for the categorical features and the label, fitted on training data only."""

    features: Sequence[str]
    categories: Mapping[str, Sequence[float]]
    frequent_label: float

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], max_categories: int = 2
    ) -> "VectorIndex":
        """Fit the index mappings on ``examples``. On a tie, label 0 is the majority class."""
        class_diff_agg = F.count_if(F.col("label") == 1) - F.count_if(
            F.col("label") == 0
        )
        categories, class_diff = _scan_categories(
            examples, features, max_categories, class_diff_agg
        )
        return cls(features, categories, float(class_diff > 0))

    def transform(self, examples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(*keep, features, label, indexed_features, indexed_label)``.

        Vectors are returned as arrays. Each category maps to its index in the sorted training
        values, and unseen categories map to the number of known categories.
        """
        return examples.select(
            *keep,
            F.array(*(F.col(name).cast("double") for name in self.features)).alias(
                "features"
            ),
            "label",
            F.array(*map(self._indexed, self.features)).alias("indexed_features"),
            indicator(F.col("label") != self.frequent_label).alias("indexed_label"),
        )

    def index_features(self, examples: DataFrame) -> DataFrame:
        """Index the categorical features in both the scalar columns and the ``features`` vector.

        The vector metadata includes all feature names and categories, so any Spark ML estimator
        can consume it directly.
        """
        indexed_cols = [
            (
                self._indexed(name).alias(
                    name,
                    metadata=_build_nominal_metadata(
                        [*self.categories[name], "unseen"]
                    ),
                )
                if name in self.categories
                else name
            )
            for name in examples.drop("features").columns
        ]
        return assemble_features(examples.select(*indexed_cols), self.features)

    def index_label(self, examples: DataFrame) -> DataFrame:
        """Re-encode ``label`` as 0 for the majority class and 1 for the minority class."""
        indexed_df = examples.withColumn(
            "label", indicator(F.col("label") != self.frequent_label)
        )
        labels = [self.frequent_label, 1 - self.frequent_label]
        return indexed_df.withMetadata("label", _build_nominal_metadata(labels))

    def _indexed(self, name: str) -> Column:
        value = F.col(name).cast("double")
        if name not in self.categories:
            return value
        known_categories = self.categories[name]
        index_exprs = (
            F.when(value == category, float(index))
            for index, category in enumerate(known_categories)
        )
        return F.coalesce(*index_exprs, F.lit(float(len(known_categories))))
