"""Test CSV validation against a character-by-character reference parser on randomly generated lines."""

import random
import re

import pytest
from pyspark.sql.types import StructType

from staycast.operators import records
from staycast.session import create_small_df

SCHEMA = "id int, note string, amount double, paid boolean"
CSV_FRAGMENTS = [
    ",",
    ",",
    '"',
    '""',
    "",
    "7",
    "-",
    ".",
    "2147483647",
    "TRUE",
    "a",
    " ",
    "\n",
    "é",
]


def _split(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def _validate_line(line, key):
    """Return ((reason, column), None) for an invalid line, or (None, typed values) for a valid one."""
    fields = _split(line)
    if fields is None or len(fields) != 4:
        return ("quotes" if fields is None else "field_count", None), None
    raw_id, note, amount, paid = fields
    if not {"id": raw_id, "note": note}[key]:
        return ("no_id", None), None
    type_checks = {
        "id": not raw_id
        or (re.fullmatch("-?[0-9]+", raw_id) and -(2**31) <= int(raw_id) < 2**31),
        "amount": re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", amount),
        "paid": paid.lower() in ("", "true", "false"),
    }
    if invalid_columns := [
        name for name, is_valid in type_checks.items() if not is_valid
    ]:
        return ("bad_value", invalid_columns[0]), None
    parsers = int, str, float, lambda text: text.lower() == "true"
    return None, tuple(
        parse(text) if text else None for parse, text in zip(parsers, fields)
    )


def _make_random_line(rng):
    fields = [rng.choice([text, f'"{text}"']) for text in ("12", "x", "-1.5", "false")]
    for index in rng.sample(range(4), rng.randrange(3)):
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))
        fields[index] = rng.choice([text, f'"{text}"'])
    return ",".join(fields)


def _lines(spark, lines):
    rows = [
        (1, n, "train", line)
        for n, line in enumerate(["Id,Note,Amount,Paid", *lines], 1)
    ]
    schema = "file_id bigint, line_no bigint, split_name string, line_text string"
    return create_small_df(spark, rows, schema)


@pytest.mark.parametrize("key", ["id", "note"])
def test_validation_and_casting_match_reference_parser(spark, key):
    rng = random.Random(3)
    lines = [_make_random_line(rng) for _ in range(6000)]
    expected = {
        line_no: _validate_line(line, key) for line_no, line in enumerate(lines, 2)
    }
    expected_errors = {
        line_no: error for line_no, (error, _) in expected.items() if error
    }
    assert len({reason for reason, _ in expected_errors.values()}) == 4

    lines_df = _lines(spark, lines)
    schema = StructType.fromDDL(SCHEMA)
    validated = records.validate_records(lines_df, schema, key).collect()
    assert {
        row.line_no: (row.reason, row.column_name) for row in validated if row.reason
    } == expected_errors
    assert {row.line_no: row[3:7] for row in validated if not row.reason} == {
        line_no: values for line_no, (_, values) in expected.items() if values
    }


def test_large_quoted_field_is_not_truncated(spark):
    note = 'a"b,' * 250_000
    escaped = note.replace('"', '""')
    lines_df = _lines(spark, [f'1,"{escaped}",,', f'2,"{escaped},,'])
    schema = StructType.fromDDL(SCHEMA)
    valid_row, unclosed_row = sorted(
        records.validate_records(lines_df, schema, "id").collect()
    )
    assert (valid_row.note, unclosed_row.reason) == (note, "quotes")
