"""Strict CSV parsing.

Spark's CSV reader repairs stray quotes and accepts values such as ``1e2`` or ``+7``. Reporting
malformed input to data producers requires stricter rules: fields are comma-delimited, a field
either has no double quotes or is fully quoted with inner quotes doubled, and nothing is trimmed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_BEFORE_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

# Accepted formats for each data type.
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_PATTERN_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}


def parse_header(line: Column) -> Column:
    """Split a header or data line into fields without outer quotes; return null if malformed.

    Inner quotes stay escaped, since only string values can contain them; see ``unescape``.
    """
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_TEXT_BEFORE_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), extracted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``parse_header``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def header_fields(line: Column) -> Column:
    """Return the unnormalised header names, or null if the line is empty or malformed."""
    return F.when(line != "", F.transform(parse_header(line), unescape))


def column_name(written: Column) -> Column:
    """Normalise a header name: lowercase ASCII letters and replace spaces with underscores."""
    return F.translate(written, ascii_uppercase + " ", ascii_lowercase + "_")


def parse_value(field: Column, data_type: DataType) -> Column:
    """Parse a non-empty field as ``data_type``; return null if malformed or out of range."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return unescape(field)
    if type_name not in _PATTERN_BY_TYPE:
        raise TypeError(f"CSV columns cannot have type {type_name}")
    return F.when(field.rlike(_PATTERN_BY_TYPE[type_name]), field.try_cast(type_name))
