"""Table schemas and churn feature specifications for the telecom dataset."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from staycast.spec import FeatureSpec


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CUSTOMER_COLUMNS = {
    "customer_id": LongType(),
    "state": StringType(),
    "account_length": IntegerType(),
    "area_code": IntegerType(),
    "international_plan": StringType(),
    "voice_mail_plan": StringType(),
    "number_vmail_messages": IntegerType(),
    "total_day_minutes": DoubleType(),
    "total_day_calls": IntegerType(),
    "total_day_charge": DoubleType(),
    "total_eve_minutes": DoubleType(),
    "total_eve_calls": IntegerType(),
    "total_eve_charge": DoubleType(),
    "total_night_minutes": DoubleType(),
    "total_night_calls": IntegerType(),
    "total_night_charge": DoubleType(),
    "total_intl_minutes": DoubleType(),
    "total_intl_calls": IntegerType(),
    "total_intl_charge": DoubleType(),
    "customer_service_calls": IntegerType(),
    "churn": BooleanType(),
}

CUSTOMER_SCHEMA = _schema(**_CUSTOMER_COLUMNS)

TABLE_SCHEMAS = {
    "subscribers_train": CUSTOMER_SCHEMA,
    "subscribers_test": CUSTOMER_SCHEMA,
    "subscriber_updates": _schema(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **_CUSTOMER_COLUMNS,
    ),
    "export_lines": _schema(
        file_id=LongType(),
        line_no=LongType(),
        split_name=StringType(),
        line_text=StringType(),
    ),
    "score_log": _schema(
        score_id=LongType(),
        customer_id=LongType(),
        model_name=StringType(),
        split_name=StringType(),
        scored_at=TimestampNTZType(),
        label=DoubleType(),
        prediction=DoubleType(),
        probability=ArrayType(DoubleType()),
    ),
}

# Location is a weak predictor of churn, and each charge is redundant (fixed rate times minutes).
_DROPPED_COLUMNS = (
    "state",
    "area_code",
    "total_day_charge",
    "total_eve_charge",
    "total_night_charge",
    "total_intl_charge",
)

CHURN = FeatureSpec(
    key="customer_id",
    label="churn",
    features=tuple(
        c
        for c in _CUSTOMER_COLUMNS
        if c not in ("customer_id", "churn", *_DROPPED_COLUMNS)
    ),
    flags=("international_plan", "voice_mail_plan"),
    dropped=_DROPPED_COLUMNS,
)

# For files where the customer ID is optional. If present, it is treated as an extra column.
CHURN_WITHOUT_ID = replace(CHURN, key=None)

# Sort keys for updates and logged scores: event time, with the ID as a tiebreaker.
UPDATE_ORDER = ("changed_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")


def get_record_schema(spec: FeatureSpec) -> StructType:
    """Return the required CSV schema: the customer columns, minus the ID if ``spec`` has no key."""
    return StructType(
        [field for field in CUSTOMER_SCHEMA if spec.key or field.name != CHURN.key]
    )
