"""Small telecom test tables. All values, including the invalid ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.telecom import CUSTOMER_SCHEMA, TABLE_SCHEMAS

HEADER = ",".join(name.replace("_", " ").capitalize() for name in CUSTOMER_SCHEMA.names)
START = datetime(2025, 2, 1)

_EDGE_CASE_VALUES = {
    "int": [None, -1, 0, 2**31 - 1],
    "double": [None, math.nan, math.inf, -math.inf, -12.5, -0.0, 0.0, 1e7],
    "string": [
        None,
        "",
        "yes",
        "Yes ",
        "Ｙes",
        "ab",
        "AB\n",
        "ÉÉ",
        "😀",
        "￿",
        'a,"b"',
        "x" * 9000,
    ],
    "boolean": [None],
}
_EDGE_CASE_STRINGS = [
    *(
        "",
        '""',
        "N/A",
        "1e2",
        "88.0",
        "1.",
        ".5",
        "+7",
        "-",
        "-0",
        " 7",
        "7 ",
        "7\n",
        "٣",
        "NaN",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "0" * 30 + "7",
        '"12"',
        '"181,4"',
    ),
    *(
        "TRUE",
        "fAlSe",
        "True.",
        "falſe",
        "t",
        '"',
        'a"b',
        '"a"b',
        '"a""b"',
        '""""',
        "1,2",
    ),
]


def make_customer(customer_id: int, **values) -> dict:
    """Build a default non-churned customer record, with overrides from ``values``."""
    defaults = {
        "int": 3,
        "double": 25.5,
        "string": "No",
        "boolean": False,
        "bigint": customer_id,
    }
    row = {
        field.name: defaults[field.dataType.simpleString()] for field in CUSTOMER_SCHEMA
    }
    return row | {"state": "AB"} | values


def update(update_id: int, hours: float, row: dict) -> dict:
    """Build a change event that upserts ``row``, timestamped ``hours`` after ``START``."""
    timestamp = START + timedelta(hours=hours)
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
    } | row


def make_log_entry(
    score_id: int, hours: float, label: float, score: float, **values
) -> dict:
    """Build a score log entry, with overrides from ``values``."""
    return {
        "score_id": score_id,
        "customer_id": score_id,
        "model_name": "m",
        "split_name": "train",
        "scored_at": START + timedelta(hours=hours),
        "label": label,
        "prediction": float(score > 0.5),
        "probability": [1 - score, score],
    } | values


def csv_field(value: object, quoted: bool = False) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"' if quoted or set(text) & set(',"') else text
    )


def to_csv_record(row: dict) -> str:
    return ",".join(map(csv_field, row.values()))


def make_file_lines(
    file_id: int, lines: list[str], split: str = "train", first: int = 1
) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "split_name": split, "line_text": text}
        for line_no, text in enumerate(lines, first)
    ]


def make_random_customer(rng: random.Random, customer_id: int) -> dict:
    """Build a valid random customer. High day usage or many service calls make churn likely."""
    row = make_customer(customer_id, state=rng.choice(["AB", "AB", "CD", "EF"]))
    for field in CUSTOMER_SCHEMA[2:]:
        dtype = field.dataType.simpleString()
        values_by_type = {
            "int": rng.randrange(8),
            "double": round(rng.uniform(0, 300), 1),
            "string": rng.choice(["Yes", "No", "No"]),
        }
        row[field.name] = values_by_type.get(dtype)
    at_risk = row["total_day_minutes"] > 260 or row["customer_service_calls"] > 6
    return row | {"churn": at_risk != (rng.random() < 0.04)}


def _make_edge_case_customer(rng: random.Random) -> dict:
    row = make_random_customer(
        rng, 7 if rng.random() < 1 / 3 else rng.randrange(-5, 400)
    )
    for field in CUSTOMER_SCHEMA[1:]:
        if rng.random() < 0.04:
            row[field.name] = rng.choice(
                _EDGE_CASE_VALUES[field.dataType.simpleString()]
            )
    minutes = row["total_day_minutes"]
    return row | {
        "total_day_charge": None if minutes is None else -0.17 * minutes,
        "total_eve_charge": 0.1,
        "total_night_charge": None,
        "total_intl_charge": 1e6 + rng.random(),
        "total_intl_calls": rng.choice([2, 5]),
        # Constant only across rows where total_day_minutes is not null.
        "area_code": 415 if minutes is not None else rng.randrange(1000),
    }


def _make_edge_case_log(rng: random.Random) -> list[dict]:
    models = {
        "spread": rng.random,
        "Spread ": lambda: round(rng.random(), 1),
        "clustered": lambda: 0.5 + rng.random() * 1e-12,
        "constant": lambda: 0.25,
        "zeros 😀": lambda: rng.choice([0.0, -0.0, 5e-324, 1.0]),
        "no churners ￿": rng.random,
    }
    invalid_probabilities = [
        None,
        [],
        [0.2],
        [0.5, None],
        [0.0, math.nan],
        [20.0, 80.0],
        [2.0, -1.0],
    ]
    entries = []
    for score_id in range(1500):
        model = rng.choice(list(models))
        score = models[model]()
        label = float(rng.random() < score and not model.startswith("no churners"))
        entry = make_log_entry(
            score_id, rng.randrange(40) * 12 - 0.25, label, score, model_name=model
        )
        entry["split_name"] = rng.choice(["train", "train", "test", "Test"])
        entry["customer_id"] = rng.choice([7, None, *rng.sample(range(450), 4)])
        for name in ("label", "prediction", "probability"):
            invalid_values = (
                invalid_probabilities
                if name == "probability"
                else [None, -1.0, math.nan, math.inf]
            )
            if rng.random() < 0.04:
                entry[name] = rng.choice(invalid_values)
        entries.append(entry)
    small_group = [
        make_log_entry(2**62 + n, n, float(n > 0), n / 4, model_name="")
        for n in range(3)
    ]
    live_only_entry = make_log_entry(
        -1, 0, 1.0, 0.9, model_name="live only", split_name="live"
    )
    duplicates = [make_log_entry(700_000, 5, 1.0, 0.25, model_name="constant")] * 750
    return [*entries, *entries[:30], *small_group, live_only_entry, *duplicates]


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    def make_records(count: int, columns: list[str], quoted: bool = False) -> list[str]:
        lines = []
        for _ in range(count):
            row = make_random_customer(rng, rng.randrange(2**40)) | {
                "notes": 'said "no", twice' * 400
            }
            fields = [csv_field(row.get(name), quoted) for name in columns]
            if rng.random() < 0.4:
                fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_STRINGS)
            lines.append(",".join(fields))
        return lines

    names = CUSTOMER_SCHEMA.names
    shuffled_names = rng.sample([*names, "notes", "notes", ""], len(names) + 3)
    edge_case_records = [
        ",".join(
            text if name == column else csv_field(v)
            for name, v in make_customer(1).items()
        )
        for column in (
            "customer_id",
            "state",
            "account_length",
            "total_day_minutes",
            "churn",
        )
        for text in _EDGE_CASE_STRINGS
    ]
    files = [
        (
            "train",
            [
                HEADER,
                *make_records(300, names),
                "",
                " ",
                HEADER,
                "," * 20,
                *edge_case_records,
            ],
        ),
        (
            "test",
            [
                ",".join(csv_field(n.upper(), True) for n in names),
                *make_records(30, names, True),
            ],
        ),
        ("", [",".join(shuffled_names), *make_records(30, shuffled_names)]),
        ("Test/é 007" * 40, [HEADER, *make_records(5, names)]),
        ("other", [HEADER, *make_records(5, names)]),
        ("train", [HEADER.removesuffix(",Churn"), *make_records(9, names[:-1])]),
        ("train", [HEADER + ",state", *make_records(3, [*names, "state"])]),
        ("train", [HEADER.replace("State", "ſtate"), *make_records(3, names)]),
        ("train", ['"' + HEADER, *make_records(3, names)]),
        ("train", ["", *make_records(3, names)]),
        ("train", make_records(3, names)),
        ("test", [HEADER]),
        ("test", ['""', "1", '""', "3000000000"]),
        ("test", ["a,b,c,d", "1,true,1,-0", "1.5,1,99999999999999999999,"]),
    ]
    lines = [
        row
        for n, (split, text) in enumerate(files)
        for row in make_file_lines(n, text, split)
    ]
    return lines + make_file_lines(99, make_records(3, names), first=2)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, NaN, infinities, constant columns, malformed CSV, duplicates and hot keys."""
    rng = random.Random(1)
    train = [_make_edge_case_customer(rng) for _ in range(500)]
    test = [
        _make_edge_case_customer(rng) | {"total_intl_calls": n % 4} for n in range(150)
    ]
    updates = [
        update(n, rng.randrange(30) * 12 - 0.25, _make_edge_case_customer(rng))
        for n in range(300)
    ]
    rows = {
        "subscribers_train": train + train[:20],
        "subscribers_test": test,
        "subscriber_updates": updates + updates[:25] + updates[:1] * 150,
        "score_log": _make_edge_case_log(rng),
        "export_lines": _make_edge_case_files(rng),
    }
    return {name: rng.sample(table, len(table)) for name, table in rows.items()}


def add_part_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to a table atomically, since a streaming query may be reading it."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    staging_path = data_dir / "_arriving"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        staging_path,
    )
    staging_path.rename(part_path)


def write_tables(data_dir: Path, rows: dict[str, list[dict]], parts: int = 1) -> str:
    """Write all tables to ``data_dir``. Tables missing from ``rows`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        for part in range(parts):
            add_part_file(data_dir, table_name, rows.get(table_name, [])[part::parts])
    return str(data_dir)
