import pytest
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.sql import functions as F

from staycast import FeatureSpec
from staycast.operators import features, profile
from staycast.operators.columns import numeric_columns
from staycast.plans import preparation
from staycast.session import create_small_df
from staycast.sources.store import read_published
from staycast.sources.tables import read_subscribers
from tests import tables

GYM_SPEC = FeatureSpec(
    "Left", ("Visits", "Has locker"), flags=("Has locker",), dropped=("City",)
)


def _create_members_df(spark, rows):
    schema = (
        "`Member id` bigint, City string, Visits int, `Has locker` string, Left string"
    )
    return create_small_df(spark, rows, schema)


def test_prepare_features_supports_custom_schema(spark):
    flags = ["Yes", "No", "yes", None]
    labels = ["true", "True", "false", None]
    members = _create_members_df(
        spark, [(n, "X", 4, *pair) for n, pair in enumerate(zip(flags, labels))]
    )
    prepared = features.prepare_features(members, GYM_SPEC)
    assert prepared.columns == ["Member id", "Visits", "Has locker", "Left"]
    assert prepared.collect() == [
        (0, 4, 1, 1),
        (1, 4, 0, 1),
        (2, 4, 0, 0),
        (3, 4, 0, 0),
    ]


def test_to_examples_drops_invalid_rows_and_marks_flags_as_nominal(spark):
    members = _create_members_df(
        spark, [(1, "X", visits, "Yes", "true") for visits in (7, -1, None)]
    )
    examples = features.to_examples(
        features.prepare_features(members, GYM_SPEC), GYM_SPEC
    )
    assert [(row.label, list(row.features)) for row in examples.collect()] == [
        (1, [7, 1])
    ]
    nominal_attrs = examples.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [(attr["idx"], attr["num_vals"]) for attr in nominal_attrs] == [(1, 2)]


def test_numeric_label_is_rejected_instead_of_zeroed(spark):
    members = _create_members_df(spark, [(1, "X", 4, "Yes", "true")]).withColumn(
        "Left", F.lit(1)
    )
    with pytest.raises(TypeError, match="not boolean or string"):
        features.prepare_features(members, GYM_SPEC)


def test_rejects_inconsistent_feature_spec():
    with pytest.raises(ValueError, match="flags must be features"):
        FeatureSpec("left", ("a",), flags=("b",))
    with pytest.raises(ValueError, match="cannot be the key"):
        FeatureSpec("left", ("a", "left"))


def test_numeric_columns_includes_all_numeric_types(spark):
    df = spark.sql(
        "SELECT 1L AS id, 1L AS a, 1Y AS b, 1F AS c, 1.5 AS d, '1' AS e, true AS f"
    )
    assert numeric_columns(df, exclude=["id"]) == ["a", "b", "c", "d"]


def test_transposed_preview_casts_mixed_types_to_string(spark):
    members = _create_members_df(
        spark, [(2, "Y", 5, "No", None), (1, "X", 4, "Yes", None)]
    )
    transposed = profile.preview_sideways(members, ["City", "Visits"], rows=3)
    assert transposed.collect() == [
        ("City", 0, "X", "Y", None),
        ("Visits", 1, "4", "5", None),
    ]


@pytest.mark.parametrize("most", [1, 2, 3, 4])
def test_find_categories_returns_exact_values_up_to_max_cardinality(spark, most):
    df = spark.range(60).select(
        [(F.col("id") % n).alias(f"of_{n}") for n in range(1, 7)]
    )
    expected = {f"of_{n}": list(range(n)) for n in range(1, most + 1)}
    assert features.find_categories(df, df.columns, most) == expected


def test_feature_and_label_indexes_match_spark_ml(spark):
    def make_examples(rows):
        df = create_small_df(spark, rows, "label double, a int, b int, c int, d int")
        return features.assemble_features(df, list("abcd"))

    train = make_examples([(1.0, 3, 5, 1, 7), (1.0, 0, 9, 2, 7), (0.0, 0, 5, 3, 7)])
    test = make_examples([(0.0, 3, 6, 9, 7), (0.0, 1, 9, 2, 8), (1.0, 0, 5, 3, 7)])
    indexed = features.VectorIndex.fit(train, list("abcd")).transform(test).collect()

    vec_indexer = VectorIndexer(
        inputCol="features", outputCol="v", maxCategories=2, handleInvalid="keep"
    )
    label_indexer = StringIndexer(inputCol="label", outputCol="l")
    expected = (
        label_indexer.fit(train)
        .transform(vec_indexer.fit(train).transform(test))
        .collect()
    )
    assert [(row.indexed_features, row.indexed_label) for row in indexed] == [
        (list(row.v), row.l) for row in expected
    ]


def test_prepare_tables_rejects_schema_mismatch(spark, tiny_dir, tmp_path):
    train, test = read_subscribers(spark, tiny_dir).values()
    train.write.parquet(f"{tmp_path}/subscribers_train.parquet")
    mismatched_df = test.withColumn("area_code", F.col("area_code").cast("string"))
    mismatched_df.write.parquet(f"{tmp_path}/subscribers_test.parquet")
    with pytest.raises(ValueError, match="area_code"):
        preparation.prepare_tables(spark, str(tmp_path))


def test_vectorize_tables_reports_dropped_row_counts(spark, tmp_path):
    rows = [
        tables.make_customer(n, total_day_calls=calls)
        for n, calls in enumerate([4, 5, -1, None])
    ]
    rows_by_table = {"subscribers_train": rows, "subscribers_test": rows[:3]}
    output = str(tmp_path / "out")
    preparation.vectorize_tables(
        spark, tables.write_tables(tmp_path, rows_by_table), output
    )
    dropped_counts = read_published(spark, output, "unused").collect()
    assert sorted(dropped_counts) == [("test", 3, 1), ("train", 4, 2)]
