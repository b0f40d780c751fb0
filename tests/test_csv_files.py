"""Tests for reading and writing CSV files. All data, including malformed lines, is synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError

from staycast.session import create_small_df
from staycast.sources import csv_files
from staycast.telecom import CUSTOMER_SCHEMA
from tests import tables


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, small_blocks):
    lines = ["é" * (n % 23) for n in range(1, 300)] + ["x" * 2000, "last"]
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes(
        ("\r\n".join(lines) + "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    text_df = csv_files.read_text(spark, {"train": [str(tmp_path)]})
    assert text_df.rdd.getNumPartitions() > 20
    by_file = (
        csv_files.number_lines(text_df)
        .toPandas()
        .sort_values("line_no")
        .groupby("file_id")
    )
    assert len(by_file) == 3
    for _, file_lines in by_file:
        assert list(zip(file_lines.line_no, file_lines.line_text)) == list(
            enumerate(lines, 1)
        )


def test_trusted_files_are_read_with_inferred_schema(spark, tmp_path):
    path = tmp_path / "a.csv"
    lines = [
        "Customer id,State,Day minutes,Churn",
        '7000000001,"A ""B""",1.5,True',
        "2,,3,False",
    ]
    path.write_text("\n".join(lines))
    df = csv_files.read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert df.columns == ["Customer id", "State", "Day minutes", "Churn"]
    assert df.collect() == [(7000000001, 'A "B"', 1.5, True), (2, None, 3.0, False)]


def test_explicit_schema_must_match_header(spark, tmp_path):
    row = tables.make_customer(1)
    (tmp_path / "right.csv").write_text(f"{','.join(row)}\n{tables.to_csv_record(row)}")
    (tmp_path / "wrong.csv").write_text(
        f"{','.join(reversed(row))}\n{tables.to_csv_record(row)}"
    )
    valid_df = csv_files.read_csv(spark, f"{tmp_path}/right.csv", CUSTOMER_SCHEMA)
    assert valid_df.first().asDict() == row
    with pytest.raises(Py4JJavaError, match="header"):
        csv_files.read_csv(spark, f"{tmp_path}/wrong.csv", CUSTOMER_SCHEMA).collect()


def test_large_file_stays_splittable_alongside_multiline_records(
    spark, tmp_path, small_blocks
):
    rows = [(2**40 + n, f' "{n}", x', n / 4, n % 2 == 0) for n in range(500)]
    rows += [(1, "two\nlines", None, None), (2, None, None, None)]
    df = create_small_df(
        spark, rows, "id bigint, remark string, minutes double, churn boolean"
    )
    paths, multiline_paths = csv_files.write_csv(df.coalesce(1), f"{tmp_path}/out")
    loaded_df = csv_files.read_csv(spark, paths, multiline_paths=multiline_paths)
    assert len(loaded_df.inputFiles()) == 2 and loaded_df.rdd.getNumPartitions() > 20
    assert loaded_df.dtypes == df.dtypes and sorted(loaded_df.collect()) == sorted(rows)


def test_empty_table_writes_header_only(spark, tmp_path):
    paths, multiline_paths = csv_files.write_csv(spark.range(0), f"{tmp_path}/out")
    loaded_df = csv_files.read_csv(spark, paths, multiline_paths=multiline_paths)
    assert (loaded_df.columns, loaded_df.collect()) == (["id"], [])
